"""League-table positions and the features derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulltime.operators.ladder import table_snapshots, team_states
from fulltime.plans.matches import number_matches, numbered_team_rows, team_rows
from fulltime.plans.season import season_frame, with_season_features

GROUP = ("competition_id", "season")
KEY = ["match_id", "side", "team"]


def with_position(season_rows: DataFrame, after_match: bool = False, name: str = "position") -> DataFrame:
    """Attach the team's place in the season table before (or after) each match."""
    states = team_states(season_rows, "points_after_game", "diff_after_game")
    snaps = table_snapshots(states, after_match=after_match).select(
        *[F.col(c).alias(f"__s_{c}") for c in GROUP],
        F.col("qgo").alias("__s_qgo"),
        F.col("team").alias("__s_team"),
        F.col("position").alias(name),
    )
    cond = (
        (season_rows["competition_id"] == snaps["__s_competition_id"])
        & (season_rows["season"] == snaps["__s_season"])
        & (season_rows["match_no"] == snaps["__s_qgo"])
        & (season_rows["team"] == snaps["__s_team"])
    )
    return season_rows.join(snaps, cond, "left").drop(*[c for c in snaps.columns if c.startswith("__s_")])


def with_opponent_position(rows: DataFrame) -> DataFrame:
    """``opp_position``: the position on the other row of the same match."""
    match = Window.partitionBy("competition_id", "season", "match_id")
    home_pos = F.max(F.when(F.col("side") == "home", F.col("position"))).over(match)
    away_pos = F.max(F.when(F.col("side") == "away", F.col("position"))).over(match)
    return rows.withColumn("opp_position", F.when(F.col("side") == "home", away_pos).otherwise(home_pos))


def quantile(position: F.Column) -> F.Column:
    """Quarter of a 16-team table: ceil(position / 4); missing stays missing."""
    return F.ceil(position / F.lit(4)).cast("int")


def season_ends(rows: DataFrame) -> DataFrame:
    """What each team's next season looks back at: ``last``, its last row of each season."""
    row = F.struct("opp_position", "result", "points")
    return rows.groupBy(*GROUP, "team").agg(F.max_by(row, F.struct("match_ts", "match_id")).alias("last"))


def with_previous_match(rows: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """The team's previous row in the competition (across seasons): its opponent's position,
    result and points, and the points weighted by the opponent's band.

    ``ends`` holds the :func:`season_ends` of seasons that ``rows`` lacks. The first row of a
    season then looks back at the end of the team's season before it.
    """
    previous = F.struct("opp_position", "result", "points")
    if ends is None:
        career = Window.partitionBy("competition_id", "team").orderBy("match_ts", "match_id")
        rows = rows.withColumn("__previous", F.lag(previous).over(career))
    else:
        seasons = Window.partitionBy("competition_id", "team").orderBy("season")
        before = season_ends(rows).unionByName(ends).select(*GROUP, "team", F.lag("last").over(seasons).alias("__before"))
        season = Window.partitionBy(*GROUP, "team").orderBy("match_ts", "match_id")
        rows = rows.join(before, [*GROUP, "team"], "left").withColumn(
            "__previous", F.coalesce(F.lag(previous).over(season), F.col("__before"))).drop("__before")
    return rows.withColumns({
        "previous_opp_position": F.col("__previous.opp_position"),
        "previous_result": F.col("__previous.result"),
        "previous_points": F.col("__previous.points"),
    }).drop("__previous").withColumns({
        "previous_opp_ranking_quantile": quantile(F.col("previous_opp_position")),
        "previous_result_ranking": (F.col("previous_points") * quantile(F.col("previous_opp_position"))).cast("int"),
        "ranking_quantile": quantile(F.col("position")),
        "opp_ranking_quantile": quantile(F.col("opp_position")),
    })


def season_rows(regular: DataFrame) -> DataFrame:
    """Every pre-match team feature that needs no other season, over regular-season matches."""
    return with_opponent_position(with_position(with_season_features(team_rows(number_matches(regular)))))


def ladder_frame(spark: SparkSession, root: str) -> DataFrame:
    """Season rows with pre-match position, opponent position and previous-match features."""
    return with_previous_match(with_opponent_position(with_position(season_frame(spark, root))))


def ladder_position(spark: SparkSession, root: str) -> DataFrame:
    """Each team's place in its season table just before each regular-season match."""
    return with_position(season_frame(spark, root)).select(*KEY, "match_no", "position")


def ladder_after_game(spark: SparkSession, root: str) -> DataFrame:
    """Each team's place right after each match, that match counted."""
    return with_position(season_frame(spark, root), after_match=True, name="position_after_game").select(
        *KEY, "match_no", "position_after_game"
    )


def opponent_position(spark: SparkSession, root: str) -> DataFrame:
    return with_opponent_position(with_position(season_frame(spark, root))).select(*KEY, "position", "opp_position")


def ranking_quantile(spark: SparkSession, root: str) -> DataFrame:
    return ladder_frame(spark, root).select(
        *KEY, "ranking_quantile", "opp_ranking_quantile", "previous_opp_ranking_quantile"
    )


def previous_match(spark: SparkSession, root: str) -> DataFrame:
    return ladder_frame(spark, root).select(
        *KEY, "previous_opp_position", "previous_result", "previous_points", "previous_result_ranking"
    )


def final_table(team_rows: DataFrame) -> DataFrame:
    """The table after the last played regular-season match of each season."""
    played = team_rows.where(F.col("score").isNotNull() & F.col("opp_score").isNotNull())
    totals = played.groupBy("competition_id", "season", "team").agg(
        F.count(F.lit(1)).cast("int").alias("played"),
        F.sum("win").cast("int").alias("wins"),
        F.sum("draw").cast("int").alias("draws"),
        F.sum("loss").cast("int").alias("losses"),
        F.sum("points").cast("bigint").alias("points"),
        F.sum("score").alias("points_for"),
        F.sum("opp_score").alias("points_against"),
        F.max("match_no").alias("__last_no"),
    ).withColumn("diff", F.col("points_for") - F.col("points_against"))
    order = Window.partitionBy("competition_id", "season").orderBy(
        F.col("points").desc(), F.col("diff").desc(), F.col("__last_no").desc(), F.col("team").asc()
    )
    return totals.select(
        "competition_id", "season", "team", F.row_number().over(order).cast("int").alias("position"),
        "played", "wins", "draws", "losses", "points", "points_for", "points_against", "diff",
    )


def final_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season table of every competition season after its last played match."""
    return final_table(numbered_team_rows(spark, root))
