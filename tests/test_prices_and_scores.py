"""Bets decided by hand, expected scores at the maximum of the likelihood, and scoring with the
prices of a loaded odds table."""

from __future__ import annotations

import numpy as np
import pytest

from fulltime.ml import prices
from fulltime.plans import features, odds
from fulltime.session import stored
from tests.conftest import data_dir

ROOT = data_dir("sf0.001")


def test_bets_go_to_the_largest_edge(spark):
    # Made up for the test: chances, prices and winner, then the bet and its profit.
    cases = [((0.5, 0.2, 0.3), (2.5, 3.0, 3.0), "home", "home", 1.5), ((0.5, 0.2, 0.3), (2.5, 3.0, 3.0), "draw", "home", -1.0),
             ((0.5, 0.25, 0.25), (1.9, 3.0, 3.9), "home", None, None), ((0.5, 0.25, 0.25), (None, 8.0, 8.0), "draw", "away", -1.0),
             ((0.5, 0.25, 0.25), (4.0, 8.0, 8.0), "home", "home", 3.0), ((0.2, 0.6, 0.2), (None, None, None), "draw", None, None),
             ((0.5, 0.25, 0.25), (2.0, 4.0, 4.0), "home", None, None)]
    rows = spark.createDataFrame([(i, *p, *o, w) for i, (p, o, w, *_) in enumerate(cases)],
                                 "id int, p_home double, p_draw double, p_away double, home_odds double, draw_odds double, "
                                 "away_odds double, winner string")
    got = {r.id: (r.bet, r.profit) for r in prices.with_bets(rows).collect()}
    assert got == {i: (bet, profit) for i, (*_, bet, profit) in enumerate(cases)}


def test_season_totals_of_the_bets(spark, scratch):
    table = stored(features.build_match_features(spark, ROOT), "features-test")
    bets = prices.bet_backtest(spark, ROOT, scratch, table).toPandas()
    assert len(bets) and bets.match_id.is_unique and bets.bet.notna().any() and (bets.profit.dropna() >= -1).all()
    own = bets.groupby("season").agg(n_bets=("bet", "count"), profit=("profit", "sum"))
    kept = spark.read.parquet(f"{scratch}/bet_seasons").toPandas().set_index("season").sort_index()
    assert kept.n_bets.tolist() == own.n_bets.tolist() and kept.profit.tolist() == pytest.approx(own.profit.tolist())
