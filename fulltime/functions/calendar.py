"""Calendar fields of a match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fulltime.params import RULES


def day_of_week(day: Column) -> Column:
    """English three-letter weekday ('Mon'..'Sun')."""
    return F.date_format(day, "E")


def night_game(kickoff: Column, night_hour: int = RULES.night_hour) -> Column:
    """1 when the kick-off hour is ``night_hour`` or later; 0 otherwise or when unknown."""
    return F.when(F.hour(kickoff) >= night_hour, F.lit(1)).otherwise(F.lit(0))


def flag_set(flag: Column) -> Column:
    """1 when a Y/N flag column holds 'Y', else 0 (missing counts as not set)."""
    return F.when(flag.eqNullSafe(F.lit("Y")), F.lit(1)).otherwise(F.lit(0))


def days_between(earlier: Column, later: Column) -> Column:
    """Fractional days from ``earlier`` to ``later`` (microseconds / 86,400,000,000)."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(86_400_000_000.0)
