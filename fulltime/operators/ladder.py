"""League-table snapshots over a season, as windows instead of a per-match walk.

For every match number ``m`` of a season the table lists each team's totals after its
latest played match before ``m`` (or up to and including ``m`` for the after-match table).
A team's totals after its played match ``g`` stay current until its next played match, so
each state row is valid for a contiguous range of match numbers. Expanding every state row
over its range gives exactly one row per (match number, team in the table), with no join of
matches against intervals, and the table for one match number is a small window partition
(at most the teams of one competition). Rows for match numbers at or below the gate are
never produced, because no position is shown there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulltime.params import RULES


def table_snapshots(
    states: DataFrame,
    after_match: bool,
    table_size: int = RULES.table_size,
    gate: int = RULES.table_gate,
    group: tuple[str, ...] = ("competition_id", "season"),
) -> DataFrame:
    """Positions of every team in every table of a season.

    ``states`` has one row per played team row: the ``group`` columns, ``team``, ``go`` (its
    match number), ``next_go`` (the team's next played match number, null for the last),
    ``last_go`` (the last match number of the season), ``points`` and ``diff`` after the
    match. Returns ``group``, ``qgo`` (the match number the table belongs to), ``team`` and
    ``position``. Order: points desc, diff desc, latest match number desc, team asc; when
    more than ``table_size`` teams qualify, the ones seen most recently are kept.
    """
    go, nxt, last = F.col("go"), F.col("next_go"), F.col("last_go")
    if after_match:
        start = F.greatest(go, F.lit(gate + 1))
        end = F.coalesce(nxt - 1, last)
    else:
        start = F.greatest(go + 1, F.lit(gate + 1))
        end = F.coalesce(nxt, last)
    expanded = (
        states.select(*group, "team", "go", "points", "diff", start.alias("__start"), end.alias("__end"))
        .where(F.col("__start") <= F.col("__end"))
        .select(*group, "team", "go", "points", "diff",
                F.explode(F.sequence(F.col("__start"), F.col("__end"))).alias("qgo"))
    )
    table = Window.partitionBy(*group, "qgo")
    recent = F.row_number().over(table.orderBy(F.col("go").desc(), F.col("team").desc()))
    capped = expanded.withColumn("__recent", recent).where(F.col("__recent") <= table_size)
    order = table.orderBy(F.col("points").desc(), F.col("diff").desc(), F.col("go").desc(), F.col("team").asc())
    return capped.select(*group, "qgo", "team", F.row_number().over(order).cast("int").alias("position"))


def team_states(season_rows: DataFrame, points: str, diff: str, group: tuple[str, ...] = ("competition_id", "season")) -> DataFrame:
    """State rows for :func:`table_snapshots` from played, numbered team rows."""
    team_season = Window.partitionBy(*group, "team").orderBy("match_no")
    played = season_rows.where(F.col("played_row"))
    return played.select(
        *group,
        "team",
        F.col("match_no").alias("go"),
        F.lead("match_no").over(team_season).alias("next_go"),
        F.col("season_matches").alias("last_go"),
        F.col(points).alias("points"),
        F.col(diff).alias("diff"),
    )
