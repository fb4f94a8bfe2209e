"""Running team-season features.

All features of a team row look only at the team's earlier rows of the same competition
season, ordered by (match_ts, match_id). They are window functions over one partitioning,
(competition_id, team, season), with ROWS frames, so a single shuffle and sort serve every
feature and two matches on one day never see each other's result. The streak counters need
the running count of played matches first, so they take a second window pass over the
already sorted rows (no further shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulltime.functions import calendar, outcomes
from fulltime.plans.matches import numbered_team_rows



def season_windows():
    """(in order, earlier rows, rows up to and including this one) of a team's season.

    A team season holds a few dozen matches however large the data grows, so these windows
    never put an unbounded group in one task.
    """
    season = Window.partitionBy("competition_id", "team", "season").orderBy("match_ts", "match_id")
    return (season, season.rowsBetween(Window.unboundedPreceding, -1),
            season.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _played() -> F.Column:
    return F.col("score").isNotNull() & F.col("opp_score").isNotNull()


def with_season_features(rows: DataFrame) -> DataFrame:
    """Add rest, season-to-date and after-game totals, per-game rates, records, streaks and
    days since the last win, loss, draw and extra-time match."""
    SEASON, BEFORE, UP_TO = season_windows()
    played = _played()
    pts = F.when(played, F.col("points"))
    pf = F.when(played, F.col("score"))
    pa = F.when(played, F.col("opp_score"))
    one = F.when(played, F.lit(1))

    first = rows.select(
        "*",
        played.alias("played_row"),
        F.datediff(F.to_date("match_date"), F.to_date(F.lag("match_date").over(SEASON))).alias("rest"),
        F.count(one).over(BEFORE).alias("played_before"),
        F.count(one).over(UP_TO).alias("played_seq"),
        F.coalesce(F.sum(pts).over(BEFORE), F.lit(0)).cast("bigint").alias("total_points"),
        F.coalesce(F.sum(pf).over(BEFORE), F.lit(0.0)).alias("total_for"),
        F.coalesce(F.sum(pa).over(BEFORE), F.lit(0.0)).alias("total_against"),
        F.coalesce(F.sum(pts).over(UP_TO), F.lit(0)).cast("bigint").alias("points_after_game"),
        F.coalesce(F.sum(pf).over(UP_TO), F.lit(0.0)).alias("for_after_game"),
        F.coalesce(F.sum(pa).over(UP_TO), F.lit(0.0)).alias("against_after_game"),
        F.concat_ws("", F.collect_list(outcomes.record_letter(F.col("score"), F.col("opp_score"))).over(UP_TO)).alias("record"),
        F.collect_list("match_ts").over(UP_TO).alias("record_dates"),
        F.collect_list("extra_time").over(UP_TO).alias("record_extra_time"),
        F.max(F.when(F.col("win") == 1, F.col("match_ts"))).over(BEFORE).alias("__last_win"),
        F.max(F.when(F.col("loss") == 1, F.col("match_ts"))).over(BEFORE).alias("__last_loss"),
        F.max(F.when(F.col("draw") == 1, F.col("match_ts"))).over(BEFORE).alias("__last_draw"),
        F.max(F.when(F.col("extra_time") == 1, F.col("match_ts"))).over(BEFORE).alias("__last_extra"),
    )
    # Index (among played rows) of the latest earlier non-win / non-loss: the streak is the
    # number of played rows after it.
    second = first.select(
        "*",
        F.max(F.when(F.col("played_row") & (F.col("win") == 0), F.col("played_seq"))).over(BEFORE).alias("__last_non_win"),
        F.max(F.when(F.col("played_row") & (F.col("loss") == 0), F.col("played_seq"))).over(BEFORE).alias("__last_non_loss"),
    )
    n = F.col("played_before")
    return second.select(
        *[c for c in second.columns if not c.startswith("__")],
        (F.col("total_for") - F.col("total_against")).alias("total_diff"),
        (F.col("for_after_game") - F.col("against_after_game")).alias("diff_after_game"),
        F.try_divide(F.col("total_for"), n).alias("total_for_per_game"),
        F.try_divide(F.col("total_against"), n).alias("total_against_per_game"),
        F.try_divide(F.col("total_for") - F.col("total_against"), n).alias("total_diff_per_game"),
        F.when(n > 0, (n - F.coalesce(F.col("__last_non_win"), F.lit(0))).cast("int")).alias("wins_in_a_row"),
        F.when(n > 0, (n - F.coalesce(F.col("__last_non_loss"), F.lit(0))).cast("int")).alias("losses_in_a_row"),
        calendar.days_between(F.col("__last_win"), F.col("match_ts")).alias("time_from_last_win"),
        calendar.days_between(F.col("__last_loss"), F.col("match_ts")).alias("time_from_last_loss"),
        calendar.days_between(F.col("__last_draw"), F.col("match_ts")).alias("time_from_last_draw"),
        calendar.days_between(F.col("__last_extra"), F.col("match_ts")).alias("time_from_last_extra_time_game"),
    )


def season_frame(spark: SparkSession, root: str) -> DataFrame:
    """Numbered regular-season team rows with every running season feature."""
    return with_season_features(numbered_team_rows(spark, root))


KEY = ["match_id", "side", "team"]


def rest_days(spark: SparkSession, root: str) -> DataFrame:
    """Whole days since the team's previous match of the season (null for its first)."""
    return season_frame(spark, root).select(*KEY, "rest")


def season_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Points, points for, against and difference over the team's earlier played rows."""
    return season_frame(spark, root).select(*KEY, "total_points", "total_for", "total_against", "total_diff")


def season_to_date_after(spark: SparkSession, root: str) -> DataFrame:
    """The same totals with the current match included."""
    return season_frame(spark, root).select(
        *KEY, "points_after_game", "for_after_game", "against_after_game", "diff_after_game"
    )


def per_game_rates(spark: SparkSession, root: str) -> DataFrame:
    """Season totals divided by the number of earlier played matches (null before any)."""
    return season_frame(spark, root).select(
        *KEY, "total_for_per_game", "total_against_per_game", "total_diff_per_game"
    )


def running_record(spark: SparkSession, root: str) -> DataFrame:
    """W/L/D/- letters, dates and extra-time flags of the season up to each row."""
    return season_frame(spark, root).select(*KEY, "record", "record_dates", "record_extra_time")


def streaks(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive wins and losses entering each match."""
    return season_frame(spark, root).select(*KEY, "wins_in_a_row", "losses_in_a_row")


def days_since_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Fractional days since the team's last win, loss, draw and extra-time match."""
    return season_frame(spark, root).select(
        *KEY, "time_from_last_win", "time_from_last_loss", "time_from_last_draw", "time_from_last_extra_time_game"
    )
