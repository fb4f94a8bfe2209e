"""The outcome models learn a signal: fitted on rows built here, where the class follows two
predictors and a category, they classify held-out rows well; probabilities sum to one and
the predicted winner is the most probable class."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import functions as F

from fulltime.ml import datasets, training
from fulltime.ml.datasets import class_weight, class_weight_table
from fulltime.ml.models import (
    TreeParams, boosted_pipeline, class_probabilities, fit_components, glm_pipeline, predicted_winner, rank_of,
)
from fulltime.session import stored
from tests.compare import spark_pandas
from tests.conftest import SNAPSHOT_TIME, data_dir

CLASSES = ["home", "away", "draw"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(11)
    n = 900
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    day_of_week = rng.choice(["Sat", "Sun"], size=n)
    score = np.stack([2 * x1 + (day_of_week == "Sat"), -2 * x1 + x2, 1.5 * np.abs(x2) - 1.0], axis=1)
    label = (score + rng.gumbel(scale=0.3, size=score.shape)).argmax(axis=1)
    pdf = pd.DataFrame({"x1": x1, "x2": x2, "day_of_week": day_of_week, "label": label.astype(float),
                        "winner": [CLASSES[i] for i in label],
                        "split": np.where(np.arange(n) < 600, "train", "test")})
    pdf.loc[::37, "x2"] = np.nan  # some predictors missing
    return spark.createDataFrame(pdf)


def held_out_accuracy(model, rows):
    test = rows.where(F.col("split") == "test")
    scored = class_probabilities(model, model.transform(test))
    checked = scored.select(
        (F.abs(F.col("p_home") + F.col("p_away") + F.col("p_draw") - 1.0) < 1e-9).alias("sums"),
        (predicted_winner() == F.col("winner")).alias("right"),
    ).toPandas()
    assert checked.sums.all()
    return checked.right.mean()


def test_multinomial_logistic_model_generalises(rows):
    train = rows.where(F.col("split") == "train")
    weights = {r.winner: r.weight for r in class_weight_table(train).collect()}
    inputs = fit_components(train, ["x1", "x2"], ["day_of_week"])
    turned = inputs.transform(train.withColumn("weight", class_weight(weights)))
    assert rank_of(inputs) == 3  # two numbers and one of two weekdays
    model = PipelineModel([*inputs.stages, *glm_pipeline(3, weights).fit(turned).stages])
    assert held_out_accuracy(model, rows) > 0.75


def test_boosted_trees_generalise(rows):
    params = TreeParams(max_depth=3, trees=20, min_rows=8, sample_rate=1.0, learn_rate=0.2, col_sample_rate=1.0,
                        min_split_gain=0.0)
    model = boosted_pipeline(["x1", "x2"], ["day_of_week"], params, seed=5).fit(rows.where(F.col("split") == "train"))
    assert held_out_accuracy(model, rows) > 0.7


def test_newest_predictions_is_a_sorted_head(spark):
    from fulltime.ml.training import newest_predictions

    rows = []
    for day in (1, 2, 3):
        for k in range(6):
            # two pairings share a kick-off, so the pairing decides between them
            rows.append((f"2026-07-0{day}", f"2026-07-1{k // 2} 19:00:00", k % 2 + 1, f"H{k}", f"A{k}",
                         0.5, 0.3, 0.2, 1.8, 2.1, "home"))
    schema = ("prediction_date string, match_ts string, competition_id long, home_team string, away_team string, "
              "p_home double, p_away double, p_draw double, home_odds double, away_odds double, predicted_winner string")
    df = spark.createDataFrame(rows, schema).select(
        F.to_date("prediction_date").alias("prediction_date"), F.to_timestamp("match_ts").alias("match_ts"),
        *[c for c in schema.split(", ")[2:] for c in [c.split(" ")[0]]])
    got = spark_pandas(newest_predictions(df, 7)).sort_values("rank")
    want = spark_pandas(df).sort_values(["prediction_date", "match_ts", "competition_id", "home_team", "away_team"],
                                        ascending=[False, False, True, True, True]).head(7)
    assert got["rank"].tolist() == list(range(1, 8))
    assert got["home_team"].tolist() == want["home_team"].tolist()
    assert got["prediction_date"].astype(str).tolist() == want["prediction_date"].astype(str).tolist()


@pytest.mark.parametrize(("n", "train"), [(0, 0), (1, 1), (2, 2), (8, 7), (300_000, 225_001)])
def test_chronological_split_is_exact(spark, n, train):
    time = F.expr("timestamp_ntz'2010-01-01' + make_dt_interval(cast(id * 7919 % 5000 AS int), cast(id % 24 AS int))")
    rows = stored(spark.range(0, n, 1, 40).select(F.col("id").alias("match_id"), time.alias("match_ts")), "split-test")
    place = F.struct("match_ts", "match_id")
    parts = {r.split: r for r in datasets.chronological_split(rows).groupBy("split").agg(
        F.count("*").alias("n"), F.min(place).alias("first"), F.max(place).alias("last")).collect()}
    assert sum(r.n for r in parts.values()) == n and (parts["train"].n if n else 0) == train
    assert "test" not in parts or tuple(parts["train"].last) < tuple(parts["test"].first)


def test_categories_are_the_weekday_and_fifteen_seeded_predictors():
    chosen = datasets.categorical_predictors(7)
    assert chosen == datasets.categorical_predictors(7) != datasets.categorical_predictors(8)
    assert len(set(chosen)) == 16 and set(chosen) <= {"day_of_week", *datasets.numeric_predictors()}
    assert "season" in datasets.numeric_predictors()


@pytest.fixture(scope="module")
def matches(spark):
    return datasets.training_rows(spark, data_dir("sf0.01"))


def values(metrics) -> dict:
    return {(r.split, r.metric): r.value for r in metrics.collect()}


def test_linear_model_beats_the_class_shares_and_its_coefficients_give_its_probabilities(spark, matches, scratch):
    model_id = training.fit_glm(matches, scratch)
    model = training.PipelineModel.load(f"{scratch}/models/{model_id}")
    scored = training.score(model, matches)
    bar = values(training.split_metrics(training.class_shares(matches.where("split = 'train'"), matches)))
    assert values(training.split_metrics(scored))["test", "logloss"] < bar["test", "logloss"]

    table = spark.read.parquet(f"{scratch}/coefficients/{model_id}").collect()
    terms = [t for t in dict.fromkeys(r.term for r in table) if t != "intercept"]
    by_class = {c: {r.term: r.coefficient for r in table if r["class"] == c} for c in CLASSES}
    names = [training.clean_term(n) for n in training.feature_names(scored)]
    assert sorted(names) == sorted(terms)
    for r in scored.select("features", "p_home", "p_away", "p_draw").limit(200).collect():
        sums = [by_class[c]["intercept"] + sum(by_class[c][t] * x for t, x in zip(names, r.features.toArray())) for c in CLASSES]
        total = sum(math.exp(s - max(sums)) for s in sums)
        assert [math.exp(s - max(sums)) / total for s in sums] == pytest.approx([r.p_home, r.p_away, r.p_draw], abs=1e-6)


def test_more_iterations_change_no_coefficient_of_the_linear_model(spark, matches, scratch, monkeypatch):
    tables = []
    for turns in (100, 200):
        monkeypatch.setattr(training, "glm_pipeline", partial(glm_pipeline, turns=turns))
        model_id = training.fit_glm(matches, f"{scratch}/{turns}")
        table = spark.read.parquet(f"{scratch}/{turns}/coefficients/{model_id}").collect()
        tables.append({(r["class"], r.term): r.standardized_coefficient for r in table})
    assert tables[0] == pytest.approx(tables[1], abs=1e-4)


def test_a_sweep_resumes_after_a_stop_and_its_models_beat_the_class_shares(spark, matches, scratch, monkeypatch):
    monkeypatch.setattr(training, "training_rows", lambda *args, **kwargs: matches)
    log_run = training.log_run

    def stop(*args):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(training, "log_run", stop)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        training.training_seed_sweep(spark, "", 1, 1, scratch)
    monkeypatch.setattr(training, "log_run", log_run)
    got = training.training_seed_sweep(spark, "", 1, 1, scratch)
    found = values(got)
    assert got.count() == 6 and found == values(training.training_seed_sweep(spark, "", 1, 1, scratch))
    assert spark.read.parquet(f"{scratch}/runs").count() == 1

    # Neither measuring its models, however often, nor training the seed again adds rows.
    for model in training.saved_models(spark, scratch).collect() * 2:
        training.measure(matches, scratch, model.model_id)
    training.train_boosted(matches, scratch, 1)
    again = training.training_seed_sweep(spark, "", 1, 1, scratch)
    assert again.count() == 6 and found == values(again)
    bar = values(training.split_metrics(training.class_shares(matches.where("split = 'train'"), matches)))
    assert found["test", "mse"] < bar["test", "mse"]


def test_the_best_saved_model_is_served(spark, matches, scratch):
    features = matches.drop("split", "label")
    first = training.choose_serving_model(spark, "", store=scratch, features=features).collect()
    assert {r.kind for r in first} == {"boosted", "multinomial"} and len(first) == 3 and len({r.n for r in first}) == 1
    assert [(r["rank"], r.is_serving) for r in first] == [(1, True), (2, False), (3, False)]
    assert [r.mse for r in first] == sorted(r.mse for r in first)
    assert training.choose_serving_model(spark, "", store=scratch, features=features).collect() == first
    assert training.serving_model(spark, scratch) == first[0].model_id and spark.read.parquet(f"{scratch}/serving").count() == 1
    training.serve_model(spark, scratch, first[1].model_id)
    assert training.serving_model(spark, scratch) == first[1].model_id


def test_a_saved_model_scores_into_one_partition_a_day(spark, matches, scratch):
    root, table = data_dir("sf0.001"), f"{scratch}/predictions"
    model_id = training.fit_glm(matches, scratch)
    scored = [training.score_coming_matches(spark, root, as_of=day, store=scratch, model_id=model_id, table=table).count()
              for day in (SNAPSHOT_TIME, SNAPSHOT_TIME, "2026-07-16 00:00:00")]
    assert scored[0] == scored[1] and spark.read.parquet(table).count() == scored[0] + scored[2]
    for day, n in (("2026-07-15", scored[0]), ("2026-07-16", scored[2]), ("2026-07-17", 0)):
        assert training.prediction_partition_read(spark, root, day, table=table).count() == n
    measured = training.model_metrics(spark, root, store=scratch, model_id=model_id, features=matches.drop("split", "label"))
    assert measured.count() == 10
    assert spark.read.parquet(f"{scratch}/metrics").select("run_id").distinct().count() == 1


def test_a_search_encodes_its_predictors_once_and_saves_whole_models(spark, matches, scratch, monkeypatch):
    encoded, fit = [], QuantileDiscretizer.fit

    def counted(self, *args):
        encoded.append(self)
        return fit(self, *args)

    monkeypatch.setattr(QuantileDiscretizer, "fit", counted)
    logged = training.train_boosted(matches, scratch, 2, candidates=1, keep=1).collect()
    assert len(encoded) == 1
    model = PipelineModel.load(f"{scratch}/models/{logged[0].model_id}")
    found = training.split_metrics(training.score(model, matches), with_logloss=False).collect()
    assert {(r.split, r.metric): r.value for r in found} == pytest.approx({(r.split, r.metric): r.value for r in logged})


def test_boosted_models_are_fitted_together_only_while_cores_are_free(spark):
    cores = spark.sparkContext.defaultParallelism
    at_once = [training.boosted_fits_at_once(spark.range(0, 1000, 1, parts)) for parts in (1, cores, 3 * cores)]
    assert at_once == [min(cores, training.FITS_AT_ONCE), 1, 1]
