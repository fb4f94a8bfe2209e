"""The wide match table: one row per regular-season match with both teams' pre-match
features, calendar fields and labels. It is the training input and the scoring input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.params import RULES
from fulltime.functions import outcomes
from fulltime.plans.ladder import ladder_frame, season_ends, season_rows, with_previous_match
from fulltime.plans.matches import ingest_match_results, number_matches, regular_season

TEAM_FEATURES = [
    "team", "odds", "rest", "total_points", "total_for", "total_against", "total_diff",
    "total_for_per_game", "total_against_per_game", "total_diff_per_game",
    "wins_in_a_row", "losses_in_a_row",
    "time_from_last_win", "time_from_last_loss", "time_from_last_draw", "time_from_last_extra_time_game",
    "position", "ranking_quantile",
    "previous_result", "previous_opp_ranking_quantile", "previous_result_ranking",
]

# Where fixture ids start inside a plan that also holds match ids.
FIXTURE_IDS = 1 << 62

MATCH_FIELDS = ["match_ts", "day_of_week", "night_game", "extra_time", "match_no"]

FEATURE_COLUMNS = (
    ["match_id", "competition_id", "season", "match_ts", "day_of_week", "night_game", "hour", "extra_time",
     "game_id_season", "first_round", "second_round", "rest_spread"]
    + [f"home_{c}" for c in TEAM_FEATURES]
    + [f"away_{c}" for c in TEAM_FEATURES]
    + ["home_score", "away_score", "home_win", "winner", "margin"]
)


def round_flags(match_no: F.Column, per_round: int = RULES.matches_per_round) -> dict[str, F.Column]:
    return {
        "first_round": F.when(match_no <= per_round, 1).otherwise(0),
        "second_round": F.when((match_no > per_round) & (match_no <= 2 * per_round), 1).otherwise(0),
    }


def labels(home_score: F.Column, away_score: F.Column) -> dict[str, F.Column]:
    """home_win (null for a draw), winner class and margin; all null when unplayed."""
    played = home_score.isNotNull() & away_score.isNotNull()
    return {
        "home_win": F.when(home_score > away_score, 1).when(home_score < away_score, 0),
        "winner": F.when(~played, F.lit(None).cast("string"))
        .when(home_score > away_score, "home")
        .when(home_score < away_score, "away")
        .otherwise("draw"),
        "margin": F.when(played, home_score - away_score),
    }


def match_table(team_frame: DataFrame, extra: list[str] | None = None,
                features: list[str] = TEAM_FEATURES) -> DataFrame:
    """Pivot team rows (two per match) back to one row per match.

    A single hash aggregate by match picks each side's feature struct, instead of joining the
    home rows to the away rows. ``extra`` names further match-level columns to carry;
    ``features`` the team columns to pivot, ``rest`` among them.
    """
    extra = extra or []
    home = F.struct(*[F.col(c) for c in MATCH_FIELDS + features + ["score"] + extra])
    away = F.struct(*[F.col(c) for c in features + ["score"]])
    wide = team_frame.groupBy("competition_id", "season", "match_id").agg(
        F.max(F.when(F.col("side") == "home", home)).alias("h"),
        F.max(F.when(F.col("side") == "away", away)).alias("a"),
    )
    hs, as_ = F.col("h.score"), F.col("a.score")
    lab = labels(hs, as_)
    flags = round_flags(F.col("h.match_no"))
    return wide.select(
        "match_id", "competition_id", "season",
        F.col("h.match_ts").alias("match_ts"),
        F.col("h.day_of_week").alias("day_of_week"),
        F.col("h.night_game").alias("night_game"),
        F.hour(F.col("h.match_ts")).alias("hour"),
        F.col("h.extra_time").alias("extra_time"),
        F.col("h.match_no").alias("game_id_season"),
        flags["first_round"].alias("first_round"),
        flags["second_round"].alias("second_round"),
        (F.col("h.rest") - F.col("a.rest")).alias("rest_spread"),
        *[F.col(f"h.{c}").alias(f"home_{c}") for c in features],
        *[F.col(f"a.{c}").alias(f"away_{c}") for c in features],
        hs.alias("home_score"), as_.alias("away_score"),
        lab["home_win"].alias("home_win"), lab["winner"].alias("winner"), lab["margin"].alias("margin"),
        *[F.col(f"h.{c}").alias(c) for c in extra],
    )


def build_match_features(spark: SparkSession, root: str) -> DataFrame:
    """Per regular-season match: home and away features before kick-off, calendar and labels."""
    return match_table(ladder_frame(spark, root))


def season_ends_of(features: DataFrame) -> DataFrame:
    """The last match of each team in each season, from a match feature table."""
    def side(own: str, other: str) -> F.Column:
        return F.struct(F.col(f"{own}_team").alias("team"), F.col(f"{other}_position").alias("opp_position"),
                        F.col(f"{own}_score").alias("score"), F.col(f"{other}_score").alias("opp_score"))

    rows = features.select("competition_id", "season", "match_ts", "match_id", F.inline(F.array(side("home", "away"), side("away", "home"))))
    return season_ends(rows.withColumns({"result": outcomes.result(F.col("score"), F.col("opp_score")),
                                         "points": outcomes.points(F.col("score"), F.col("opp_score"))}))


def coming_features(regular: DataFrame, coming: DataFrame, ends: DataFrame, now: F.Column) -> DataFrame:
    """The feature rows of ``coming`` matches, in the schema of the match feature table.

    ``regular`` are regular-season matches, of which only those of the running season and before
    ``now`` are read: what a coming match needs from earlier seasons is in their ``ends``.
    Fixture ids and match ids are separate number ranges, so inside the plan fixture ids are
    moved above all match ids, which keeps their order among fixtures that kick off together.
    """
    running = F.year(now)
    past = regular.where((F.col("season") >= running) & (F.col("match_ts") < now)).withColumn("is_future", F.lit(False))
    moved = coming.withColumn("match_id", F.col("match_id") + FIXTURE_IDS).withColumn("is_future", F.lit(True))
    rows = season_rows(past.select(*moved.columns).unionByName(moved))
    table = match_table(with_previous_match(rows, ends.where(F.col("season") < running)), extra=["is_future"])
    return table.where("is_future").drop("is_future").withColumn("match_id", F.col("match_id") - FIXTURE_IDS)


def write_match_features(features: DataFrame, path: str) -> None:
    """Write the table partitioned by competition and season.

    Dynamic partition overwrite replaces exactly the (competition, season) partitions present
    in ``features``; other seasons stay untouched and a rebuild never duplicates rows. The
    rebalancing shuffle clusters rows by partition and lets AQE split a large season over
    several writer tasks.
    """
    (features.hint("rebalance", "competition_id", "season")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("competition_id", "season")
     .parquet(path))


def season_match_number(spark: SparkSession, root: str) -> DataFrame:
    """Number of each regular-season match within its season, and the round flags."""
    numbered = number_matches(regular_season(ingest_match_results(spark, root)))
    flags = round_flags(F.col("match_no"))
    return numbered.select(
        "match_id", "competition_id", "season", F.col("match_no").alias("game_id_season"),
        flags["first_round"].alias("first_round"), flags["second_round"].alias("second_round"),
    )


def match_labels(spark: SparkSession, root: str) -> DataFrame:
    """home_win, winner and margin per regular-season match."""
    regular = regular_season(ingest_match_results(spark, root))
    lab = labels(F.col("home_score"), F.col("away_score"))
    return regular.select("match_id", *[v.alias(k) for k, v in lab.items()])
