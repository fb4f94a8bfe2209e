"""The season projection against every possible outcome, and the backtest's separation of
training and tested seasons."""

from __future__ import annotations

from itertools import product

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fulltime.ml import backtest, projection
from fulltime.plans import features, odds
from fulltime.session import stored
from tests.conftest import data_dir


def test_place_chances_equal_those_over_all_outcomes():
    # Made up for the test: five teams, three of them level on points.
    teams = pd.DataFrame({"competition_id": 1, "team": list("ABCDE"), "points_now": [4, 4, 4, 2, 0],
                          "matches_left": 2, "expected_points": 0.0, "diff": [0.0, 7.0, 0.0, 3.0, -10.0]})
    coming = pd.DataFrame([("A", "B", 0.5, 0.2, 0.3), ("C", "D", 0.1, 0.1, 0.8), ("E", "A", 0.4, 0.0, 0.6), ("D", "B", 0.3, 0.3, 0.4)],
                          columns=["home_team", "away_team", "p_home", "p_draw", "p_away"])
    first, top4 = dict.fromkeys("ABCDE", 0.0), dict.fromkeys("ABCDE", 0.0)
    for outcome in product([("p_home", 2, 0), ("p_draw", 1, 1), ("p_away", 0, 2)], repeat=len(coming)):
        points, chance = dict(zip(teams.team, teams.points_now)), 1.0
        for match, (column, home, away) in zip(coming.to_dict("records"), outcome):
            points[match["home_team"]] += home
            points[match["away_team"]] += away
            chance *= match[column]
        places = sorted(teams.itertuples(), key=lambda t: (-points[t.team], -t.diff, t.team))
        first[places[0].team] += chance
        for team in places[:4]:
            top4[team.team] += chance
    got = projection.place_chances(teams, coming).set_index("team")
    assert got.p_first.to_dict() == pytest.approx(first, abs=0.01)
    assert got.p_top4.to_dict() == pytest.approx(top4, abs=0.01)


def test_a_season_without_matches_left_is_decided():
    teams = pd.DataFrame({"team": ["A", "B"], "points_now": [2, 2], "diff": [1.0, 5.0]})
    none = pd.DataFrame(columns=["home_team", "away_team", "p_home", "p_draw", "p_away"])
    assert projection.place_chances(teams, none).set_index("team").p_first.to_dict() == {"A": 0.0, "B": 1.0}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_projected_points_add_up(spark, monkeypatch, folder):
    coming = odds.union_future_history(spark, data_dir(folder)).where("is_future").withColumns(
        {"p_home": F.lit(0.5), "p_draw": F.lit(0.125), "p_away": F.lit(0.375)})
    monkeypatch.setattr(projection, "score_coming_matches", lambda *args, **kwargs: coming)
    got = projection.project_final_ladder(spark, data_dir(folder)).toPandas()
    assert len(got) and not got.duplicated(["competition_id", "team"]).any() and got.matches_left.sum() > 0
    sums = got.groupby("competition_id").sum(numeric_only=True)
    assert sums.p_first.tolist() == pytest.approx([1.0] * len(sums))
    assert sums.expected_points.tolist() == pytest.approx((sums.points_now + sums.matches_left).tolist())


def test_a_season_is_predicted_from_earlier_seasons_only(spark, scratch):
    table = stored(features.build_match_features(spark, data_dir("sf0.001")), "features-test")
    before = backtest.walk_forward_backtest(spark, "", scratch, table).toPandas().set_index("match_id").sort_index()
    played = table.where("winner is not null").groupBy("season").count().toPandas().set_index("season")["count"].sort_index()
    assert len(before) == played.iloc[1:].sum()
    for season, n in before.groupby("season").trained_matches.unique().items():
        assert n.tolist() == [played[played.index < season].sum()]
    assert (before.p_home + before.p_draw + before.p_away).tolist() == pytest.approx([1.0] * len(before), abs=1e-9)
    assert spark.read.parquet(f"{scratch}/runs").count() == len(played) - 1

    # Other winners in the last season change no chance.
    last = int(played.index[-1])
    turned = table.withColumn("winner", F.when((F.col("season") == last) & F.col("winner").isNotNull(), "away").otherwise(F.col("winner")))
    after = backtest.walk_forward_backtest(spark, "", scratch, stored(turned, "features-test")).toPandas().set_index("match_id").sort_index()
    assert after.p_home.tolist() == pytest.approx(before.p_home.tolist(), abs=1e-9)
    assert set(after[after.season == last].winner) == {"away"}
