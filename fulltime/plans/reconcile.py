"""Jobs that hold results and scraped odds against each other, and ratings from the results."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.functions.names import canonicalise
from fulltime.plans.matches import ingest_match_results, regular_season
from fulltime.sources import tables

MATCH_DAY = ["competition_id", "home_team", "away_team", "match_day"]
PRICES = ["home_odds", "draw_odds", "away_odds"]
# Share of the largest singular value below which one counts as zero.
RANK_CUTOFF = 1e-10


def named_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Odds snapshots with canonical names and the calendar day of the match."""
    quotes = canonicalise(tables.odds_snapshots(spark, root), tables.team_aliases(spark, root), ["home_team", "away_team"])
    return quotes.withColumn("match_day", F.to_date("game_date"))


def is_price(odds: Column) -> Column:
    """Whether decimal odds are a price at all: 1 and less, NaN and null stand for none."""
    return F.coalesce((odds > 1) & ~F.isnan(odds), F.lit(False))


def last_prices(quotes: DataFrame) -> DataFrame:
    """Per match the last home, draw and away price quoted before kick-off, each on its own;
    ties go to the later load, then the lower price."""
    def last(price: str) -> Column:
        quote = F.struct("scrape_date", "ingested_at", (-F.col(price)).alias("minus"))
        return (-F.max(F.when(is_price(F.col(price)), quote))["minus"]).alias(f"scraped_{price}")

    return quotes.where(F.col("scrape_date") < F.col("game_date")).groupBy(*MATCH_DAY).agg(*map(last, PRICES))


def backfill_match_odds(spark: SparkSession, root: str) -> DataFrame:
    """Every match with its own odds where it has them, else the last scraped ones, and the
    scraped draw price."""
    matches = ingest_match_results(spark, root).withColumn("match_day", F.to_date("match_date"))
    joined = matches.join(last_prices(named_quotes(spark, root)), MATCH_DAY, "left")
    own = {side: is_price(F.col(f"{side}_odds")) for side in ("home", "away")}
    odds = {side: F.when(own[side], F.col(f"{side}_odds")).otherwise(F.col(f"scraped_{side}_odds")) for side in own}
    filled = {side: ~own[side] & F.col(f"scraped_{side}_odds").isNotNull() for side in own}
    return joined.select("match_id", "competition_id", odds["home"].alias("home_odds"),
                         F.col("scraped_draw_odds").alias("draw_odds"), odds["away"].alias("away_odds"),
                         filled["home"].alias("home_filled"), filled["away"].alias("away_filled"))


def reconcile_scores(spark: SparkSession, root: str) -> DataFrame:
    """Final scores in the results next to those scraped with the odds, by match and day."""
    scores = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()

    def latest(rows: DataFrame, order: list[str]) -> DataFrame:
        last = F.max(F.struct(*order, *[c for c in ("home_score", "away_score") if c not in order]))
        return rows.where(scores & F.col("match_day").isNotNull()).groupBy(*MATCH_DAY).agg(last.alias("last"))

    results = latest(ingest_match_results(spark, root).withColumn("match_day", F.to_date("match_date")),
                     ["match_ts", "match_id"]).select(*MATCH_DAY, "last.home_score", "last.away_score")
    scraped = latest(named_quotes(spark, root), ["scrape_date", "ingested_at"]).select(
        *MATCH_DAY, F.col("last.home_score").alias("scraped_home_score"), F.col("last.away_score").alias("scraped_away_score"))
    equal = ((F.col("home_score") == F.col("scraped_home_score")) & (F.col("away_score") == F.col("scraped_away_score")))
    status = (F.when(F.col("scraped_home_score").isNull(), "results only").when(F.col("home_score").isNull(), "scraped only")
              .when(equal, "agree").otherwise("differ"))
    return results.join(scraped, MATCH_DAY, "full").select(
        *MATCH_DAY, status.alias("status"), "home_score", "away_score", "scraped_home_score", "scraped_away_score")


def season_ratings(matches: pd.DataFrame) -> pd.DataFrame:
    """Least-squares ratings of one season: margin = home advantage + home rating - away rating.
    Of equally good ratings the ones with the smallest squares are taken, which sum to zero.

    The equations never have full rank, so singular values that are zero but for rounding are
    cut off."""
    teams = sorted({*matches.home_team, *matches.away_team})
    sides = np.zeros((len(matches), len(teams)))
    rows = np.arange(len(matches))
    sides[rows, [teams.index(t) for t in matches.home_team]] += 1
    sides[rows, [teams.index(t) for t in matches.away_team]] -= 1
    margin = matches.margin.to_numpy(dtype=float)
    ratings = np.linalg.pinv(sides - sides.mean(axis=0), rcond=RANK_CUTOFF) @ (margin - margin.mean())
    return pd.DataFrame({
        "competition_id": matches.competition_id.iloc[0], "season": matches.season.iloc[0], "team": teams,
        "games": np.abs(sides).sum(axis=0).astype(int), "rating": ratings,
        "home_advantage": (margin - sides @ ratings).mean()})


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every team of a season rated in points, adjusted for opponents and home advantage. A
    group is one season of one competition, a few hundred matches at most."""
    played = regular_season(ingest_match_results(spark, root)).where("played and home_team != away_team")
    margins = played.select("competition_id", "season", "home_team", "away_team",
                            (F.col("home_score") - F.col("away_score")).alias("margin"))
    return margins.groupBy("competition_id", "season").applyInPandas(
        season_ratings, "competition_id bigint, season int, team string, games bigint, rating double, home_advantage double")
