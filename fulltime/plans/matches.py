"""Clean matches and team rows.

The results feed publishes a match again when it corrects it, and older seasons list clubs
under former names. ``clean_matches`` canonicalises the names, keeps the latest published
version of every natural match (competition, home, away, day) and derives the match flags;
``team_rows`` turns each regular-season match into one row per side, the shape every
season feature is computed on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from fulltime.functions import calendar, outcomes
from fulltime.functions.names import canonicalise
from fulltime.operators.latest import keep_greatest
from fulltime.operators.quality import split_valid
from fulltime.sources import tables
from fulltime.sources.schemas import REQUIRED

NATURAL_KEY = ["competition_id", "home_team", "away_team", "match_date"]

CLEAN_COLUMNS = [
    "match_id", "competition_id", "season", "match_date", "match_ts", "home_team", "away_team",
    "home_odds", "away_odds", "home_score", "away_score", "is_play_off", "extra_time", "night_game",
    "day_of_week", "played",
]


def valid_results(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with every required field, quarantined rows with a reason)."""
    return split_valid(results, REQUIRED["match_results"])


def latest_versions(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical names, then the latest version (updated_at, then match_id) per natural match."""
    named = canonicalise(results, aliases, ["home_team", "away_team"])
    return keep_greatest(named, NATURAL_KEY, [F.col("updated_at"), F.col("match_id")])


def derive_match_fields(versions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Season, kick-off time and flags of clean result rows (plus the ``keep`` columns)."""
    return versions.select(
        "match_id",
        "competition_id",
        F.year("match_date").cast("int").alias("season"),
        "match_date",
        F.coalesce("kickoff_local", "match_date").alias("match_ts"),
        "home_team",
        "away_team",
        "home_odds",
        "away_odds",
        "home_score",
        "away_score",
        F.col("play_off").eqNullSafe(F.lit("Y")).alias("is_play_off"),
        calendar.flag_set(F.col("over_time")).alias("extra_time"),
        calendar.night_game(F.col("kickoff_local")).alias("night_game"),
        calendar.day_of_week(F.col("match_date")).alias("day_of_week"),
        outcomes.played(F.col("home_score"), F.col("away_score")).alias("played"),
        *keep,
    )


def clean_matches(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """The clean matches table from raw result versions (invalid rows left out)."""
    good, _ = valid_results(results)
    return derive_match_fields(latest_versions(good, aliases))


def ingest_match_results(spark: SparkSession, root: str) -> DataFrame:
    """Clean matches: one row per natural match holding its latest published version."""
    return clean_matches(tables.match_results(spark, root), tables.team_aliases(spark, root))


def regular_season(clean: DataFrame) -> DataFrame:
    return clean.where(~F.col("is_play_off"))


def regular_season_matches(spark: SparkSession, root: str) -> DataFrame:
    """Clean matches outside the finals series."""
    return regular_season(ingest_match_results(spark, root)).select(
        "match_id", "competition_id", "season", "match_ts", "home_team", "away_team",
        "home_score", "away_score", "played",
    )


def number_matches(regular: DataFrame) -> DataFrame:
    """Add ``match_no`` (1, 2, ... per (competition_id, season) by (match_ts, match_id)) and
    ``season_matches``, the number of matches of that season."""
    season = Window.partitionBy("competition_id", "season")
    return regular.select(
        "*",
        F.row_number().over(season.orderBy("match_ts", "match_id")).alias("match_no"),
        F.count(F.lit(1)).over(season).cast("int").alias("season_matches"),
    )


def team_rows(matches: DataFrame) -> DataFrame:
    """Two rows per match, one per side, with that side's outcome.

    One generator over an array of two structs: the matches are scanned once, not once per
    side and then unioned.
    """
    shared = [c for c in matches.columns if c not in (
        "home_team", "away_team", "home_score", "away_score", "home_odds", "away_odds")]

    def side(name: str, own: str, other: str):
        return F.struct(
            F.lit(name).alias("side"),
            F.col(f"{own}_team").alias("team"),
            F.col(f"{other}_team").alias("opp_team"),
            F.col(f"{own}_score").alias("score"),
            F.col(f"{other}_score").alias("opp_score"),
            F.col(f"{own}_odds").alias("odds"),
            F.col(f"{other}_odds").alias("opp_odds"),
        )

    rows = matches.select(*shared, F.inline(F.array(side("home", "home", "away"), side("away", "away", "home"))))
    s, o = F.col("score"), F.col("opp_score")
    return rows.select(
        "*",
        outcomes.win(s, o).alias("win"),
        outcomes.loss(s, o).alias("loss"),
        outcomes.draw(s, o).alias("draw"),
        outcomes.points(s, o).alias("points"),
        outcomes.result(s, o).alias("result"),
    )


def numbered_team_rows(spark: SparkSession, root: str) -> DataFrame:
    """Team rows of the regular season, each carrying the match's number in its season."""
    return team_rows(number_matches(regular_season(ingest_match_results(spark, root))))


TEAM_GAMES_COLUMNS = [
    "match_id", "side", "competition_id", "season", "match_ts", "match_date", "team", "opp_team",
    "score", "opp_score", "odds", "opp_odds", "day_of_week", "night_game", "extra_time",
    "win", "loss", "draw", "points", "result",
]


def team_games(spark: SparkSession, root: str) -> DataFrame:
    """Two team rows per clean regular-season match."""
    regular = regular_season(ingest_match_results(spark, root))
    return team_rows(regular).select(*TEAM_GAMES_COLUMNS)


def canonical_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Every raw team name seen in results, odds and fixtures with its canonical club name."""
    names = None
    for name in ("match_results", "odds_snapshots", "fixtures"):
        df = tables.read_table(spark, root, name)
        sides = df.select(
            "competition_id", F.explode(F.array("home_team", "away_team")).alias("raw_name")
        )
        names = sides if names is None else names.unionByName(sides)
    distinct = names.where(F.col("raw_name").isNotNull() & F.col("competition_id").isNotNull()).distinct()
    mapped = canonicalise(
        distinct.withColumn("team_name", F.col("raw_name")), tables.team_aliases(spark, root),
        ["team_name"], keep_flags=True,
    )
    return mapped.select(
        "competition_id", "raw_name", "team_name", F.col("team_name_is_alias").alias("is_alias")
    )
