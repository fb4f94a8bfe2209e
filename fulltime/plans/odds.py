"""Recent bookmaker odds per pairing, and their join to coming fixtures.

The snapshot table is the largest input and one competition holds a large share of it.
Everything here is a hash aggregate keyed by pairing (competition, home, away): ``max_by``
and ``avg`` aggregate partially in each task before the shuffle, so a hot pairing or a hot
competition never lands whole in one task. The window filter on ``scrape_date`` is applied
before the name lookup so it reaches the parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.functions import calendar
from fulltime.functions.names import canonicalise
from fulltime.operators.latest import keep_greatest, keep_least
from fulltime.params import ODDS_WINDOW_DAYS, run_time
from fulltime.plans.matches import ingest_match_results, regular_season
from fulltime.sources import tables

PAIRING = ["competition_id", "home_team", "away_team"]
SNAPSHOT_COLUMNS = ["scrape_date", "competition_id", "game_date", "home_team", "away_team", "home_odds",
                    "draw_odds", "away_odds", "home_score", "away_score", "margin", "ingested_at"]


def recent_snapshots(odds: DataFrame, aliases: DataFrame, as_of: F.Column, days: int = ODDS_WINDOW_DAYS,
                     repeats: bool = False) -> DataFrame:
    """Snapshots scraped in [as_of - days, as_of], names canonical; exact repeats count once
    unless ``repeats``, which saves a shuffle where only the latest row matters."""
    window = (F.col("scrape_date") >= as_of - F.make_dt_interval(F.lit(days))) & (F.col("scrape_date") <= as_of)
    recent = odds.where(window)
    return canonicalise(recent if repeats else recent.distinct(), aliases, ["home_team", "away_team"])


def latest_order() -> list[F.Column]:
    """Latest scrape first, then later load, later kick-off, lower home odds (missing last)."""
    return [F.col("scrape_date"), F.col("ingested_at"), F.col("game_date"),
            -F.coalesce(F.col("home_odds"), F.lit(float("inf")))]


def latest_from(recent: DataFrame) -> DataFrame:
    columns = [*PAIRING, "scrape_date", "ingested_at", "game_date", "home_odds", "draw_odds", "away_odds"]
    return keep_greatest(recent.select(*columns), PAIRING, latest_order()).drop("ingested_at")


def mean_from(recent: DataFrame) -> DataFrame:
    return recent.groupBy(*PAIRING).agg(
        F.avg("home_odds").alias("mean_home_odds"),
        F.avg("away_odds").alias("mean_away_odds"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )


def latest_and_mean(recent: DataFrame) -> DataFrame:
    """Latest snapshot, means and count per pairing in one aggregate."""
    row = F.struct(*[F.col(c) for c in ["scrape_date", "game_date", "home_odds", "draw_odds", "away_odds"]])
    agg = recent.groupBy(*PAIRING).agg(
        F.max_by(row, F.struct(*latest_order())).alias("__l"),
        F.avg("home_odds").alias("mean_home_odds"),
        F.avg("away_odds").alias("mean_away_odds"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )
    return agg.select(*PAIRING, *[F.col(f"__l.{c}").alias(c) for c in
                                  ["scrape_date", "game_date", "home_odds", "draw_odds", "away_odds"]],
                      "mean_home_odds", "mean_away_odds", "n_snapshots")


def _odds_tie_breaks(sign: int) -> list[F.Column]:
    """Lower odds first among otherwise equal snapshots (missing odds last); ``sign`` -1
    turns them around for a ``max_by`` ordering."""
    inf = F.lit(float("inf"))
    return [F.lit(sign) * F.coalesce(F.col(c), inf) for c in ("home_odds", "draw_odds", "away_odds")]


DRIFT_ODDS = ["home_odds", "draw_odds", "away_odds"]


def drift_from(recent: DataFrame) -> DataFrame:
    """First and latest snapshot per pairing and the change of each odds between them.

    One hash aggregate: ``min_by`` and ``max_by`` keep a running best row in each task, so a
    pairing scraped millions of times is reduced before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in ["scrape_date", *DRIFT_ODDS]])
    first_key = F.struct(F.col("scrape_date"), F.col("ingested_at"), F.col("game_date"), *_odds_tie_breaks(1))
    latest_key = F.struct(*latest_order()[:3], *_odds_tie_breaks(-1))
    agg = recent.groupBy(*PAIRING).agg(
        F.min_by(row, first_key).alias("__f"), F.max_by(row, latest_key).alias("__l"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )
    changes = []
    for c in DRIFT_ODDS:
        changes += [F.col(f"__f.{c}").alias(f"first_{c}"), F.col(f"__l.{c}").alias(f"latest_{c}"),
                    (F.col(f"__l.{c}") - F.col(f"__f.{c}")).alias(f"{c.removesuffix('_odds')}_odds_change")]
    return agg.select(*PAIRING, F.col("__f.scrape_date").alias("first_scrape_date"),
                      F.col("__l.scrape_date").alias("latest_scrape_date"), *changes, "n_snapshots")


def _recent(spark: SparkSession, root: str, as_of, repeats: bool = False) -> DataFrame:
    return recent_snapshots(tables.odds_snapshots(spark, root), tables.team_aliases(spark, root),
                            run_time(spark, as_of), repeats=repeats)


def latest_odds(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Most recent snapshot per pairing among those scraped in the last 14 days."""
    return latest_from(_recent(spark, root, as_of, repeats=True))


def mean_odds(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Mean home and away odds per pairing over the last 14 days of distinct snapshots."""
    return mean_from(_recent(spark, root, as_of))


def odds_drift(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per pairing, how its odds moved between the first and the latest distinct snapshot
    scraped in the last 14 days: late market moves before kick-off."""
    return drift_from(_recent(spark, root, as_of))


def coming_fixtures(fixtures: DataFrame, aliases: DataFrame, as_of: F.Column) -> DataFrame:
    """Latest listing per canonical pairing, kept when it kicks off at or after ``as_of``."""
    named = canonicalise(fixtures, aliases, ["home_team", "away_team"])
    latest = keep_greatest(named, PAIRING, [F.col("listed_at"), F.col("fixture_id")])
    return latest.where(F.col("fixture_date") >= as_of)


def odds_fixture_report(spark: SparkSession, root: str, as_of: datetime | str | None = None,
                        odds: DataFrame | None = None) -> DataFrame:
    """Coming fixtures with their latest and mean recent odds, stamped with the run time.
    ``odds`` is a stored odds table; without one the landed snapshots are read."""
    now = run_time(spark, as_of)
    aliases = tables.team_aliases(spark, root)
    coming = coming_fixtures(tables.fixtures(spark, root), aliases, now).select(*PAIRING, "fixture_id", "fixture_date")
    recent = latest_and_mean(recent_snapshots(odds if odds is not None else tables.odds_snapshots(spark, root), aliases, now))
    joined = coming.join(recent, PAIRING, "inner")
    return joined.select(
        *PAIRING, "fixture_id", "fixture_date", "scrape_date", "game_date", "home_odds", "draw_odds", "away_odds",
        "mean_home_odds", "mean_away_odds", now.alias("report_date"),
    )


def write_odds_fixture_report(report: DataFrame, path: str) -> None:
    """Append a run's report; the table is partitioned by report_date, so a re-run with the
    same run time replaces its own partition instead of adding copies."""
    from fulltime.sinks.writers import replace_partitions

    replace_partitions(report, path, ["report_date"])


def coming_match_odds(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """First snapshot of every coming pairing, in the results schema."""
    now = run_time(spark, as_of)
    odds = tables.odds_snapshots(spark, root).where(F.col("game_date") >= now)
    named = canonicalise(odds, tables.team_aliases(spark, root), ["home_team", "away_team"])
    first = keep_least(named.select(*SNAPSHOT_COLUMNS), PAIRING,
                       [F.col("scrape_date"), F.col("ingested_at"),
                        F.coalesce(F.col("home_odds"), F.lit(float("inf")))])
    return first.select(
        *PAIRING, F.col("game_date").alias("match_ts"), "home_odds", "draw_odds", "away_odds",
        F.lit(None).cast("double").alias("home_score"), F.lit(None).cast("double").alias("away_score"),
    )


UNION_COLUMNS = ["match_id", "competition_id", "season", "match_ts", "home_team", "away_team", "home_odds",
                 "away_odds", "home_score", "away_score", "night_game", "day_of_week", "extra_time", "is_future"]


def newest_prices(odds: DataFrame, aliases: DataFrame, now: F.Column) -> DataFrame:
    """Home and away odds of each pairing's latest landed snapshot in the window."""
    return latest_from(recent_snapshots(odds, aliases, now, repeats=True)).select(
        *PAIRING, "home_odds", "away_odds", F.col("scrape_date").alias("odds_scraped_at"))


def loaded_prices(odds: DataFrame, now: F.Column) -> DataFrame:
    """The same from an odds table, whichever source loaded the quote. Of quotes scraped at one
    time the later kick-off, then the lower odds count, missing ones last."""
    window = F.col("scrape_date").between(now - F.make_dt_interval(F.lit(ODDS_WINDOW_DAYS)), now)
    order = [F.col("scrape_date"), F.col("game_date"), *_odds_tie_breaks(-1)[::2]]
    columns = [*PAIRING, "scrape_date", "game_date", "home_odds", "away_odds"]
    latest = keep_greatest(odds.where(window).select(*columns), PAIRING, order)
    return latest.select(*PAIRING, "home_odds", "away_odds", F.col("scrape_date").alias("odds_scraped_at"))


def coming_matches(fixtures: DataFrame, prices: DataFrame, aliases: DataFrame, now: F.Column) -> DataFrame:
    """Coming pairings with their prices, as matches that are not played yet."""
    return coming_fixtures(fixtures, aliases, now).join(prices, PAIRING, "left").select(
        F.col("fixture_id").alias("match_id"),
        "competition_id",
        F.year("fixture_date").cast("int").alias("season"),
        F.col("fixture_date").alias("match_ts"),
        "home_team", "away_team", "home_odds", "away_odds",
        F.lit(None).cast("double").alias("home_score"), F.lit(None).cast("double").alias("away_score"),
        calendar.night_game(F.col("fixture_date")).alias("night_game"),
        calendar.day_of_week(F.col("fixture_date")).alias("day_of_week"),
        F.lit(0).alias("extra_time"),
        F.date_trunc("day", F.col("fixture_date")).cast("timestamp_ntz").alias("match_date"),
    )


def union_future_history(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Clean regular-season history before the run time plus coming fixtures with odds."""
    now = run_time(spark, as_of)
    aliases = tables.team_aliases(spark, root)
    history = regular_season(ingest_match_results(spark, root)).where(F.col("match_ts") < now)
    coming = coming_matches(tables.fixtures(spark, root), newest_prices(tables.odds_snapshots(spark, root), aliases, now),
                            aliases, now)
    return history.withColumn("is_future", F.lit(False)).select(*UNION_COLUMNS).unionByName(
        coming.withColumn("is_future", F.lit(True)).select(*UNION_COLUMNS))
