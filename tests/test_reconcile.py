"""Odds and scores of both sources against a direct pass in Python, merges in two deliveries,
and ratings worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from fulltime.ml import datasets, training
from fulltime.plans import matches, reconcile
from tests.compare import diff
from tests.conftest import SNAPSHOT_TIME, data_dir

ROOT = data_dir("odd")


@pytest.fixture(scope="module")
def quotes(spark):
    by_match: dict = {}
    for q in reconcile.named_quotes(spark, ROOT).collect():
        by_match.setdefault((q.competition_id, q.home_team, q.away_team, q.match_day), []).append(q)
    return by_match


def test_missing_odds_come_from_the_last_quote_before_kick_off(spark, quotes):
    def price(value):
        return value if value is not None and not math.isnan(value) and value > 1 else None

    def scraped(key, column):
        own = [(q.scrape_date, q.ingested_at, -q[column]) for q in quotes.get(key, ())
               if price(q[column]) and q.scrape_date < q.game_date]
        return -max(own)[2] if own else None

    got = {r.match_id: r for r in reconcile.backfill_match_odds(spark, ROOT).collect()}
    clean = matches.ingest_match_results(spark, ROOT).collect()
    assert len(got) == len(clean)
    for m in clean:
        key, r = (m.competition_id, m.home_team, m.away_team, m.match_date.date()), got[m.match_id]
        assert r.draw_odds == scraped(key, "draw_odds")
        for side in ("home", "away"):
            own, other = price(m[f"{side}_odds"]), scraped(key, f"{side}_odds")
            assert (r[f"{side}_odds"], r[f"{side}_filled"]) == (own or other, own is None and other is not None)


def test_scores_of_both_sources_side_by_side(spark, quotes):
    scraped = {}
    for key, own in quotes.items():
        scored = [(q.scrape_date, q.ingested_at, q.home_score, q.away_score) for q in own
                  if None not in (q.home_score, q.away_score, key[3])]
        if scored:
            scraped[key] = max(scored)[2:]
    ours = {(m.competition_id, m.home_team, m.away_team, m.match_date.date()): (m.home_score, m.away_score)
            for m in matches.ingest_match_results(spark, ROOT).where("played").orderBy("match_ts", "match_id").collect()}
    got = {tuple(r)[:4]: r for r in reconcile.reconcile_scores(spark, ROOT).collect()}
    assert set(got) == set(ours) | set(scraped)
    for key, r in got.items():
        a, b = ours.get(key), scraped.get(key)
        assert (r.home_score, r.away_score) == (a or (None, None))
        assert r.status == ("results only" if b is None else "scraped only" if a is None else "agree" if a == b else "differ")


def test_ratings_of_two_matches():
    # A beats B by 10 at home and loses by 4 at B.
    two = pd.DataFrame({"competition_id": 1, "season": 2020, "home_team": ["A", "B"], "away_team": ["B", "A"], "margin": [10.0, 4.0]})
    got = reconcile.season_ratings(two)
    assert got.rating.tolist() == pytest.approx([1.5, -1.5]) and got.home_advantage.tolist() == pytest.approx([7, 7])
    assert got.games.tolist() == [2, 2]


def test_ratings_are_the_smallest_least_squares_solution():
    random = np.random.default_rng(5)
    for n_teams, groups in [(16, 1), (16, 2), (7, 3), (2, 1)] * 10:
        # Made-up seasons; teams of different groups never meet.
        pairs = [(f"T{a:02}", f"T{b:02}") for a in range(n_teams) for b in range(n_teams) if a != b and a % groups == b % groups]
        chosen = [pairs[i] for i in random.integers(0, len(pairs), random.integers(1, 200))]
        season = pd.DataFrame(chosen, columns=["home_team", "away_team"]).assign(
            competition_id=1, season=2020, margin=random.integers(-40, 41, len(chosen)).astype(float))
        got = reconcile.season_ratings(season)
        teams = got.team.tolist()
        # At the least squares the errors of each team's matches sum to zero, and so do all errors; the
        # smallest solution sums to zero within every group of teams that meet.
        rating = dict(zip(teams, got.rating))
        error = season.margin - got.home_advantage[0] - season.home_team.map(rating) + season.away_team.map(rating)
        assert abs(error.sum()) < 1e-6 and got.rating.abs().max() < 1000
        for team in teams:
            assert abs(error[season.home_team == team].sum() - error[season.away_team == team].sum()) < 1e-6
        group = {t: t for t in teams}
        for _ in teams:
            for a, b in chosen:
                group[a] = group[b] = min(group[a], group[b])
        sums = got.rating.groupby(got.team.map(group)).sum()
        assert sums.abs().max() < 1e-6


def test_two_scoring_runs_share_a_model(spark, scratch):
    model_id = training.fit_glm(datasets.training_rows(spark, data_dir("sf0.001")), scratch)
    got = training.compare_scoring_runs(spark, data_dir("sf0.001"), store=scratch, model_id=model_id).collect()
    assert len({tuple(r)[:3] for r in got}) == len(got) > 0
    both = [r for r in got if r.change_home is not None]
    assert both and all(abs(r.change_home + r.change_draw + r.change_away) < 1e-8 for r in both)
    dates = spark.read.parquet(f"{scratch}/predictions").select("prediction_date").distinct().collect()
    assert sorted(str(r[0]) for r in dates) == ["2026-07-08", SNAPSHOT_TIME[:10]]
