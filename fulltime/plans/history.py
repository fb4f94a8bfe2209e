"""Head-to-head history of two clubs.

Before each match, how a team fared against the same opponent in earlier seasons of the
same competition. The team rows are first reduced to one row per (competition, team,
opponent, season) by a hash aggregate (partial in every task before the shuffle, so a
pairing that meets very often is reduced where it is read); the running totals over earlier
seasons are a window over those few rows per pairing; the totals go back onto the team rows
by an equi-join on the four keys, which the planner broadcasts when the per-season table is
small and otherwise shuffles (AQE splits a hot key of the large side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulltime.plans.matches import team_games

PAIR_SEASON = ["competition_id", "team", "opp_team", "season"]

HEAD_TO_HEAD_COLUMNS = [
    "match_id", "side", "competition_id", "season", "match_ts", "team", "opp_team",
    "h2h_games", "h2h_wins", "h2h_losses", "h2h_draws", "h2h_win_rate",
]


def head_to_head(rows: DataFrame) -> DataFrame:
    """Add earlier-season totals against the same opponent to team rows.

    ``rows`` are team rows (``win``, ``loss``, ``draw`` null for an unplayed match). Only
    played matches count; matches of the row's own season are left out, so a result never
    leaks into a row of the same season.
    """
    per_season = rows.groupBy(*PAIR_SEASON).agg(
        F.count("win").alias("__g"), F.sum("win").alias("__w"),
        F.sum("loss").alias("__l"), F.sum("draw").alias("__d"),
    )
    earlier = (Window.partitionBy("competition_id", "team", "opp_team").orderBy("season")
               .rowsBetween(Window.unboundedPreceding, -1))
    running = per_season.select(
        *PAIR_SEASON,
        *[F.coalesce(F.sum(f"__{k}").over(earlier), F.lit(0)).cast("bigint").alias(name)
          for k, name in (("g", "h2h_games"), ("w", "h2h_wins"), ("l", "h2h_losses"), ("d", "h2h_draws"))],
    )
    joined = rows.join(running, PAIR_SEASON, "left")
    return joined.withColumn(
        "h2h_win_rate", F.when(F.col("h2h_games") > 0, F.col("h2h_wins") / F.col("h2h_games")))


def head_to_head_record(spark: SparkSession, root: str) -> DataFrame:
    """Each team's wins, losses and draws against the same opponent in earlier seasons,
    on every regular-season team row."""
    return head_to_head(team_games(spark, root)).select(*HEAD_TO_HEAD_COLUMNS)
