"""Chances held against bookmakers' prices: scoring with loaded odds, and what betting on the
model would have brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.ml.backtest import walk_forward_backtest
from fulltime.ml.datasets import training_rows
from fulltime.ml.training import (
    fit_glm, landed_coming_features, predictions_of, serving_model, store_dir, write_predictions,
)
from fulltime.params import run_time
from fulltime.plans.features import build_match_features
from fulltime.plans.odds import PAIRING, loaded_prices
from fulltime.plans.pages import load_odds_sources
from fulltime.plans.reconcile import backfill_match_odds
from fulltime.session import run_dir, stored
from fulltime.sinks.writers import replace_partitions

# In the order that ties are decided.
OUTCOMES = ["home", "away", "draw"]


def score_loaded_odds(spark: SparkSession, root: str, as_of=None, work: str | None = None, store: str | None = None,
                      model_id: str | None = None, table: str | None = None, features: DataFrame | None = None) -> DataFrame:
    """Load landed snapshots and odds pages into the odds table of ``work``, then score coming
    matches with each pairing's newest price there, whichever source it came from.

    The saved model is ``model_id``, else the one chosen for serving; one is fitted beforehand
    only if the store has neither. Returns the predictions as stored, with the time of the price.
    """
    work, store, now = work or run_dir(spark, "loaded_odds"), store_dir(spark, store), run_time(spark, as_of)
    prices = stored(loaded_prices(load_odds_sources(spark, root, work), now), "loaded-prices")
    if features is None:
        features = stored(build_match_features(spark, root), "match-features")
    model_id = model_id or serving_model(spark, store) or fit_glm(training_rows(spark, root, features=features), store)
    table = table or f"{work}/predictions"
    write_predictions(landed_coming_features(spark, root, now, features, prices), f"{store}/models/{model_id}", table, now)
    scored = predictions_of(spark, table, F.to_date(now)).join(prices.select(*PAIRING, "odds_scraped_at"), PAIRING, "left")
    return scored.select(*PAIRING, "match_ts", "home_odds", "away_odds", "odds_scraped_at", "p_home", "p_draw", "p_away",
                         "predicted_winner", "prediction_date")


def with_bets(rows: DataFrame) -> DataFrame:
    """Add ``bet``, the outcome whose chance times its price is largest if that is above one, and
    ``profit`` per unit put on it."""
    def outcome(name: str) -> F.Column:
        edge = F.col(f"p_{name}") * F.col(f"{name}_odds") - 1
        return F.struct(edge.alias("edge"), F.lit(-OUTCOMES.index(name)).alias("place"), F.lit(name).alias("bet"),
                        F.col(f"{name}_odds").alias("price"))

    worth = F.filter(F.array(*map(outcome, OUTCOMES)), lambda o: o["edge"] > 0)
    profit = F.when(F.col("_best.bet") == F.col("winner"), F.col("_best.price") - 1).when(F.col("_best").isNotNull(), -1.0)
    return rows.withColumn("_best", F.array_max(worth)).withColumns({"bet": F.col("_best.bet"), "profit": profit}).drop("_best")


def bet_backtest(spark: SparkSession, root: str, store: str | None = None, features: DataFrame | None = None) -> DataFrame:
    """One unit bet on every past match where a model of earlier seasons finds a price worth
    taking. Bets, profit and profit per bet of each season go to ``<store>/bet_seasons``."""
    store = store_dir(spark, store)
    chances = walk_forward_backtest(spark, root, store, features)
    odds = backfill_match_odds(spark, root).select("match_id", "home_odds", "draw_odds", "away_odds")
    bets = stored(with_bets(chances.join(odds, "match_id", "left")), "bets")
    seasons = bets.groupBy("season").agg(F.count("bet").alias("n_bets"), F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"),
                                         F.avg("profit").alias("profit_per_bet"))
    replace_partitions(seasons, f"{store}/bet_seasons", ["season"])
    return bets.select("match_id", "season", "winner", "home_odds", "draw_odds", "away_odds", "p_home", "p_draw", "p_away",
                       "bet", "profit")
