"""Queries without SQL, checked against a brute-force pandas or numpy version over the same
rows, on the tables with nulls, repeated rows and repeated keys, and on small frames built
here with edge cases."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fulltime.ml import datasets
from fulltime.plans import features, matches, season, summary
from tests.compare import spark_pandas
from tests.conftest import data_dir

ROOT = data_dir("odd")


@pytest.fixture(scope="module")
def team_games(spark):
    return spark_pandas(matches.team_games(spark, ROOT))


def test_running_record(spark, team_games):
    got = spark_pandas(season.running_record(spark, ROOT)).set_index(["match_id", "side"])
    rows = team_games.sort_values(["match_ts", "match_id"])
    for _, g in rows.groupby(["competition_id", "team", "season"], dropna=False):
        letters, dates = "", []
        for r in g.itertuples():
            if pd.isna(r.score) or pd.isna(r.opp_score):
                letters += "-"
            else:
                letters += "W" if r.score > r.opp_score else "L" if r.score < r.opp_score else "D"
            dates.append(pd.Timestamp(r.match_ts))
            row = got.loc[(r.match_id, r.side)]
            assert row["record"] == letters
            assert [pd.Timestamp(d) for d in row["record_dates"]] == dates


def test_margin_crosstab_teams_holds_the_pair_means(spark):
    pairs = {(r.competition_id, r.home_team, r.away_team): r.mean_margin for r in summary.margin_by_pair(spark, ROOT).collect()}
    clubs = {c: {a for k, _, a in pairs if k == c} for c, _, _ in pairs}
    got = {(r.competition_id, r.home_team): r.margins for r in summary.margin_crosstab_teams(spark, ROOT).collect()}
    assert set(got) == {(c, h) for c, h, _ in pairs}
    for (competition, home), margins in got.items():
        assert margins == pytest.approx({a: pairs.get((competition, home, a), 0.0) for a in clubs[competition]})


def test_margin_crosstab_positions_fills_gaps_with_zero(spark):
    long = spark_pandas(summary.margin_by_position(spark, ROOT))
    got = spark_pandas(summary.margin_crosstab_positions(spark, ROOT)).set_index("home_position")
    assert list(got.columns) == [f"away_{p}" for p in range(1, 17)]
    for home, row in got.iterrows():
        for p in range(1, 17):
            cell = long[(long.home_position == home) & (long.away_position == p)]
            expected = float(cell.mean_margin.iloc[0]) if len(cell) else 0.0
            assert math.isclose(row[f"away_{p}"], expected, abs_tol=1e-9)


def test_score_regression_matches_least_squares(spark):
    feats = spark_pandas(features.build_match_features(spark, ROOT))
    feats = feats[feats.home_score.notna() & feats.away_score.notna()]
    got = spark_pandas(summary.score_regression(spark, ROOT)).set_index(["x", "y"])
    for x, y in summary.REGRESSION_PAIRS:
        both = feats[[x, y]].dropna().astype(float)
        slope, intercept = np.polyfit(both[x], both[y], 1)
        r = np.corrcoef(both[x], both[y])[0, 1]
        row = got.loc[(x, y)]
        assert row["n"] == len(both)
        assert math.isclose(row["slope"], slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(row["intercept"], intercept, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(row["r2"], r * r, rel_tol=1e-6, abs_tol=1e-9)


def test_collinear_screen_drops_copies_only(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=200)
    pdf = pd.DataFrame({"x": x, "copy": 3 * x + 1, "noise": rng.normal(size=200), "neg": -x})
    screened = datasets.collinear_screen(spark.createDataFrame(pdf), ["x", "copy", "noise", "neg"])
    assert screened == [("x", True, None), ("copy", False, "x"), ("noise", True, None), ("neg", False, "x")]


def test_random_split_is_seeded_and_partition_independent(spark):
    rows = spark.range(5000).withColumnRenamed("id", "match_id")
    a = spark_pandas(datasets.random_split(rows.repartition(7), 0.75, 42)).sort_values("match_id")
    b = spark_pandas(datasets.random_split(rows.coalesce(1), 0.75, 42)).sort_values("match_id")
    c = spark_pandas(datasets.random_split(rows, 0.75, 43)).sort_values("match_id")
    assert list(a.split) == list(b.split)
    assert list(a.split) != list(c.split)
    assert abs((a.split == "train").mean() - 0.75) < 0.03


def test_chronological_split_takes_the_earliest_rows(spark):
    pdf = pd.DataFrame({"match_id": range(40, 0, -1),
                        "match_ts": pd.to_datetime("2024-01-01") + pd.to_timedelta(np.arange(40) // 2, unit="D")})
    got = spark_pandas(datasets.chronological_split(spark.createDataFrame(pdf).repartition(5), 0.75))
    ordered = got.sort_values(["match_ts", "match_id"])
    cut = int(0.75 * 40) + 1
    assert list(ordered.split) == ["train"] * cut + ["test"] * (40 - cut)


def test_class_weights_balance_the_classes(spark):
    train = spark.createDataFrame([("home",)] * 6 + [("away",)] * 3 + [("draw",)], "winner string")
    got = {r["winner"]: r["weight"] for r in datasets.class_weight_table(train).collect()}
    assert got == pytest.approx({"home": 10 / 18, "away": 10 / 9, "draw": 10 / 3})


def test_team_crosstab_keeps_names_with_dots_and_spaces(spark):
    pairs = spark.createDataFrame(
        [(1, "St. George", "Manly", 4.0), (1, "Manly", "St. George", -2.5), (2, "Wests", "St. George", 1.0)],
        "competition_id long, home_team string, away_team string, mean_margin double")
    got = {(r.competition_id, r.home_team): r.margins for r in summary.team_crosstab(pairs).collect()}
    assert got == {(1, "St. George"): {"Manly": 4.0, "St. George": 0.0}, (1, "Manly"): {"Manly": 0.0, "St. George": -2.5},
                   (2, "Wests"): {"St. George": 1.0}}


def test_summaries_over_a_stored_feature_table_equal_the_built_one(spark, scratch):
    from tests.compare import diff, rows_of

    path = f"{scratch}/match_features"
    features.write_match_features(features.build_match_features(spark, ROOT), path)
    stored = spark.read.parquet(path)
    for report in (summary.margin_by_position, summary.rest_spread_win_ci):
        built = spark_pandas(report(spark, ROOT))
        again = spark_pandas(report(spark, ROOT, features=stored))
        cols = list(built.columns)
        assert diff(rows_of(again, cols), rows_of(built, cols)) is None
