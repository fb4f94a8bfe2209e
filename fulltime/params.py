"""Domain parameters shared by the plans.

The values follow the competition rules the features are defined for: 2 points for a win,
1 for a draw, none for a loss; a 16-team table shown only after the first round of eight
matches; night games kick off at 17:00 or later; odds older than 14 days are stale.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LeagueRules:
    """Points per result, table size and gate, and round length."""

    win_points: int = 2
    draw_points: int = 1
    loss_points: int = 0
    table_size: int = 16
    table_gate: int = 8
    matches_per_round: int = 8
    night_hour: int = 17


RULES = LeagueRules()

# Snapshots scraped within this many days before the run time count as recent odds.
ODDS_WINDOW_DAYS = 14

RUN_TIME_CONF = "fulltime.run_time"
RUN_TIME_ENV = "FULLTIME_RUN_TIME"


def run_time(spark: SparkSession, as_of: datetime | str | None = None) -> Column:
    """The logical run time of a job as a timestamp_ntz literal.

    An explicit ``as_of`` wins; otherwise the session setting ``fulltime.run_time``, then the
    environment variable ``FULLTIME_RUN_TIME`` (the scheduler's logical date, so a backfill or
    a re-run sees the same clock); otherwise the current local time.
    """
    value = as_of
    if value is None:
        value = spark.conf.get(RUN_TIME_CONF, None) or os.environ.get(RUN_TIME_ENV) or None
    if value is None:
        return F.localtimestamp()
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")
