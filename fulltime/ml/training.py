"""Training, evaluation, model store and scoring jobs.

A model store is a folder with ``models/<model_id>`` (saved pipelines) and the parquet tables
``runs`` (one row per training run with its models, parameters and predictors), ``metrics``,
``importance``, ``coefficients`` and ``serving`` (which model scoring loads, the latest row
counts). A run's row is written last, so a run that was stopped does not count. Metrics have one
value per run, model, split and metric from training, and one from measuring the saved model
later, which a repeat replaces.

Training is one job and using a model another: every function that needs a model, a feature
table or a prediction table takes a stored one, and makes its own only if none is given.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import replace
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulltime.ml.datasets import (
    CLASSES, categorical_predictors, chronological_split, class_weight, class_weight_table, collinear_screen,
    numeric_predictors, training_rows,
)
from fulltime.ml.models import (
    TreeParams, boosted_trees, class_probabilities, clean_term, feature_names, fit_components, glm_pipeline,
    predicted_winner, rank_of, sample_tree_params, term_coefficients, tree_encoder,
)
from fulltime.params import run_time
from fulltime.plans.features import build_match_features, coming_features, season_ends_of
from fulltime.plans.matches import clean_matches, regular_season
from fulltime.plans.odds import PAIRING, coming_matches, newest_prices
from fulltime.session import run_dir, stored
from fulltime.sources import tables
from fulltime.sinks.writers import append, read_if_exists, replace_partitions

# Boosted candidates are first fitted with few trees; only the best get all.
BOOSTED_CANDIDATES = 8
FIRST_TREES = 4
# Most models that are fitted at the same time.
FITS_AT_ONCE = 4
METRICS = ["mse", "rmse", "r2"]
# Principal components that the linear model may use; the last part of the training rows chooses.
GLM_COMPONENTS = [2, 4, 8, 16, 32, 64]
RUN_SCHEMA = ("run_id string, kind string, seed int, models array<struct<model_id:string,rank:int,"
              "params:map<string,string>>>, predictors array<string>, categorical array<string>")
METRIC_SCHEMA = ("rank int, split string, metric string, value double, run_id string, model_id string, measured boolean")


def store_dir(spark: SparkSession, store: str | None) -> str:
    return store or run_dir(spark, "model_store")


def split_metrics(scored: DataFrame, with_logloss: bool = True, with_n: bool = False) -> DataFrame:
    """(split, metric, value) from rows with ``label``, ``split`` and class probabilities. A
    winner that was given probability zero makes the log loss infinite."""
    p_true = F.element_at(F.array("p_home", "p_away", "p_draw"), F.col("label").cast("int") + 1)
    agg = scored.groupBy("split").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.avg((F.lit(1.0) - p_true) ** 2).alias("mse"),
        F.var_pop("label").alias("__var"),
        F.avg(F.when(p_true > 0, -F.log(p_true)).otherwise(F.lit(math.inf))).alias("logloss"),
    )
    agg = agg.withColumn("rmse", F.sqrt("mse")).withColumn(
        "r2", F.when(F.col("__var") > 0, F.lit(1.0) - F.col("mse") / F.col("__var")))
    names = (["n"] if with_n else []) + METRICS + (["logloss"] if with_logloss else [])
    return agg.select("split", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names])))


def class_shares(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the training class shares as probabilities: what a model has to beat."""
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    shares = [counts.get(float(i), 0) / sum(counts.values()) for i in range(len(CLASSES))]
    return rows.withColumns({f"p_{c}": F.lit(s) for c, s in zip(CLASSES, shares)})


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return class_probabilities(model, model.transform(rows))


def log_metrics(metrics: DataFrame, store: str, run_id: str, model_id: str, rank: int = 1, measured: bool = False) -> None:
    """Store a model's metrics under its run: those of its training, or ``measured`` later."""
    key = {"run_id": F.lit(run_id), "model_id": F.lit(model_id), "measured": F.lit(measured)}
    replace_partitions(metrics.select(F.lit(rank).alias("rank"), "split", "metric", "value").withColumns(key),
                       f"{store}/metrics", list(key))


def training_metrics(spark: SparkSession, store: str) -> DataFrame:
    """The metrics that training runs logged."""
    return spark.read.schema(METRIC_SCHEMA).parquet(f"{store}/metrics").where(~F.col("measured"))


def log_run(spark: SparkSession, store: str, run_id: str, kind: str, seed: int | None, models: list[tuple],
             predictors: list[str], categorical: list[str]) -> None:
    models = [(model_id, rank, {k: str(v) for k, v in params.items()}) for model_id, rank, params in models]
    run = spark.createDataFrame([(run_id, kind, seed, models, predictors, categorical)], RUN_SCHEMA)
    append(run.withColumn("logged_at", F.localtimestamp()), f"{store}/runs")


def saved_models(spark: SparkSession, store: str) -> DataFrame:
    """model_id, run_id, kind and rank of every saved model, from the latest run that saved it."""
    runs = read_if_exists(spark, f"{store}/runs")
    if runs is None:
        return spark.createDataFrame([], "model_id string, run_id string, kind string, rank int")
    saved = runs.select("run_id", "kind", "logged_at", F.inline("models"))
    latest = saved.groupBy("model_id").agg(F.max_by(F.struct("run_id", "kind", "rank"), "logged_at").alias("_run"))
    return latest.select("model_id", "_run.*")


def serve_model(spark: SparkSession, store: str, model_id: str) -> None:
    """Make ``model_id`` the model that scoring loads; nothing is written if it is already."""
    if serving_model(spark, store) != model_id:
        append(spark.createDataFrame([(model_id,)], "model_id string").withColumn("chosen_at", F.localtimestamp()),
               f"{store}/serving")


def serving_model(spark: SparkSession, store: str) -> str | None:
    """The model chosen last, if one was."""
    chosen = read_if_exists(spark, f"{store}/serving")
    return None if chosen is None else chosen.agg(F.max_by("model_id", "chosen_at")).first()[0]


def boosted_fits_at_once(train: DataFrame) -> int:
    """How many boosted models to fit at the same time: as many as it takes to give every core a
    partition, at most ``FITS_AT_ONCE``.

    Every fit keeps a copy of the training rows in memory for each class. A table that keeps the
    cores busy by itself gains nothing from more fits, which would push each other's rows to disk.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    return min(FITS_AT_ONCE, math.ceil(cores / max(1, train.rdd.getNumPartitions())))


def train_boosted(rows: DataFrame, store: str, seed: int, candidates: int = BOOSTED_CANDIDATES,
                  keep: int = 2) -> DataFrame:
    """Random search over boosted-tree parameters: all candidates are compared on few trees, the
    ``keep`` best are fitted whole, saved, logged and ranked by test R2. Returns their metrics
    with their rank.

    All candidates take the same predictors, so these are encoded once and kept for every fit.
    """
    spark = rows.sparkSession
    categorical = categorical_predictors(seed)
    numeric = [c for c in numeric_predictors() if c not in categorical]
    encoder = tree_encoder(numeric, categorical).fit(rows.where(F.col("split") == "train"))
    encoded = encoder.transform(rows).select("label", "split", "features")
    train, test = [encoded.where(F.col("split") == part).cache() for part in ("train", "test")]
    at_once = boosted_fits_at_once(train)

    def best_first(tried: list[tuple[int, TreeParams]], measured: DataFrame) -> list[tuple]:
        def fitted(candidate: tuple[int, TreeParams]) -> tuple:
            i, params = candidate
            trees = boosted_trees(params, seed).fit(train)
            model = PipelineModel([*encoder.stages, trees])
            metrics = split_metrics(class_probabilities(model, trees.transform(measured)), with_logloss=False).collect()
            test_r2 = next((r["value"] for r in metrics if (r["split"], r["metric"]) == ("test", "r2")), None)
            return -math.inf if test_r2 is None else test_r2, i, params, model, metrics

        with ThreadPool(at_once) as pool:
            return sorted(pool.map(inheritable_thread_target(spark)(fitted), tried), key=lambda r: (-r[0], r[1]))

    every = list(enumerate(sample_tree_params(seed, candidates)))
    first = best_first([(i, replace(p, trees=min(p.trees, FIRST_TREES))) for i, p in every], test)
    results = best_first([every[i] for _, i, *_ in first[:keep]], train.unionByName(test))
    train.unpersist()
    test.unpersist()
    run_id = uuid.uuid4().hex
    kept, models = [], []
    for rank, (_, i, params, model, metrics) in enumerate(results, start=1):
        model_id = f"gbt-{seed}-{i}"
        model.write().overwrite().save(f"{store}/models/{model_id}")
        importance_table(model, rows).write.mode("overwrite").parquet(f"{store}/importance/{model_id}")
        kept += [(model_id, rank, r["split"], r["metric"], r["value"]) for r in metrics]
        models.append((model_id, rank, params.as_dict()))
        log_metrics(spark.createDataFrame(metrics, "split string, metric string, value double"), store, run_id,
                     model_id, rank)
    log_run(spark, store, run_id, "boosted", seed, models, numeric + categorical, categorical)
    return spark.createDataFrame(kept, "model_id string, rank int, split string, metric string, value double")


def importance_table(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Relative, scaled and percentage importance per predictor of a boosted model: the mean
    of the per-class trees' importances (each tree model's importances sum to one)."""
    trees = [m.featureImportances.toArray() for m in model.stages[-1].models]
    names = [clean_term(n) for n in feature_names(model.transform(rows.limit(1)))]
    means = [float(sum(t[j] for t in trees)) / len(trees) for j in range(len(names))]
    df = rows.sparkSession.createDataFrame(list(zip(names, means)), "predictor string, relative_importance double")
    everything = Window.partitionBy(F.lit(1))
    relative = F.col("relative_importance")
    return df.select("predictor", "relative_importance",
                     F.try_divide(relative, F.max(relative).over(everything)).alias("scaled_importance"),
                     F.try_divide(relative, F.sum(relative).over(everything)).alias("percentage"))


def train_boosted_grid(spark: SparkSession, root: str, seed: int = 1234, store: str | None = None,
                       features: DataFrame | None = None) -> DataFrame:
    """Metrics of the two best boosted-tree models of a seeded random search."""
    return train_boosted(training_rows(spark, root, features=features), store_dir(spark, store), seed)


def variable_importance(spark: SparkSession, root: str, seed: int = 1234, store: str | None = None,
                        model_id: str | None = None) -> DataFrame:
    """Importance of each predictor in a saved boosted-tree model, by default the best of a new
    search."""
    store = store_dir(spark, store)
    if model_id is None:
        metrics = train_boosted(training_rows(spark, root), store, seed)
        model_id = metrics.where(F.col("rank") == 1).first()["model_id"]
    return spark.read.parquet(f"{store}/importance/{model_id}")


def training_seed_sweep(spark: SparkSession, root: str, first_seed: int = 1, last_seed: int = 2,
                        store: str | None = None, features: DataFrame | None = None) -> DataFrame:
    """Best boosted model's metrics per seed. Seeds with a run in ``store`` are skipped, so a
    stopped sweep resumes where it stopped."""
    store = store_dir(spark, store)
    runs = read_if_exists(spark, f"{store}/runs")
    done = set() if runs is None else {r["seed"] for r in runs.where("kind = 'boosted'").select("seed").distinct().collect()}
    missing = [seed for seed in range(first_seed, last_seed + 1) if seed not in done]
    if missing:
        rows = training_rows(spark, root, features=features)
        for seed in missing:
            train_boosted(rows, store, seed)
    # A seed trained more than once counts with its latest run.
    runs = spark.read.parquet(f"{store}/runs").where((F.col("kind") == "boosted") & F.col("seed").between(first_seed, last_seed))
    latest = runs.groupBy("seed").agg(F.max_by("run_id", "logged_at").alias("run_id"))
    best = training_metrics(spark, store).where("rank = 1")
    return best.join(latest, "run_id").select("seed", "model_id", "split", "metric", "value")


def _fit_linear(train: DataFrame, components: int) -> PipelineModel:
    weights = {r["winner"]: r["weight"] for r in class_weight_table(train).collect()}
    return glm_pipeline(components, weights).fit(train.withColumn("weight", class_weight(weights)))


def fit_glm(rows: DataFrame, store: str, seed: int = 1234) -> str:
    """Fit the class-balanced multinomial logistic model on training rows, save and log it;
    returns its id.

    Without a penalty, many predictors fit few matches of a rare class too well. The model
    therefore uses the number of principal components that predicts the last quarter of the
    training rows best when fitted on the earlier ones, and is fitted until it converges.
    """
    spark = rows.sparkSession
    train = rows.where(F.col("split") == "train").cache()
    categorical = categorical_predictors(seed)
    numeric = [name for name, kept, _ in collinear_screen(train, numeric_predictors()) if kept and name not in categorical]
    inputs = fit_components(train, numeric, categorical)
    turned = inputs.transform(train).select("match_id", "match_ts", "winner", "label", "components").cache()
    inner = chronological_split(turned)

    def held_out_loss(components: int) -> float:
        trial = _fit_linear(inner.where(F.col("split") == "train"), components)
        loss = split_metrics(score(trial, inner)).where("split = 'test' and metric = 'logloss'").first()
        return loss["value"] if loss else 0.0

    choices = [k for k in GLM_COMPONENTS if k <= rank_of(inputs)] or [1]
    with ThreadPool(FITS_AT_ONCE) as pool:
        losses = pool.map(inheritable_thread_target(spark)(held_out_loss), choices)
    components = choices[losses.index(min(losses))]
    model = PipelineModel([*inputs.stages, *_fit_linear(turned, components).stages])

    model_id, run_id = f"glm-{seed}", uuid.uuid4().hex
    model.write().overwrite().save(f"{store}/models/{model_id}")
    coefficient_frame(model, train).write.mode("overwrite").parquet(f"{store}/coefficients/{model_id}")
    log_metrics(split_metrics(score(model, rows)), store, run_id, model_id)
    params = {"regParam": 0.0, "standardization": True, "components": components}
    log_run(spark, store, run_id, "glm", seed, [(model_id, 1, params)], numeric + categorical, categorical)
    turned.unpersist()
    train.unpersist()
    return model_id


def coefficient_frame(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Coefficients per (class, term) on the original scale, and on the standardised scale
    (times the term's standard deviation over training rows; the intercept as if every
    term were centred). The intercepts hold the correction for the class weights, so a softmax
    of the class sums gives the model's probabilities. ``rows`` only lend their columns."""
    terms = [*[clean_term(n) for n in feature_names(model.transform(rows))], "intercept"]
    original, intercepts, standardised, centred = term_coefficients(model)
    table = [(name, term, float(raw), float(scaled)) for c, name in enumerate(CLASSES[:len(original)])
             for term, raw, scaled in zip(terms, [*original[c], intercepts[c]], [*standardised[c], centred[c]])]
    return rows.sparkSession.createDataFrame(
        table, "class string, term string, coefficient double, standardized_coefficient double")


def saved_or_new_glm(spark: SparkSession, root: str, store: str, model_id: str | None, seed: int = 1234) -> str:
    """``model_id``, or the id of a model fitted now when it is None."""
    return model_id or fit_glm(training_rows(spark, root), store, seed)


def train_multinomial_glm(spark: SparkSession, root: str, seed: int = 1234, store: str | None = None,
                          features: DataFrame | None = None) -> DataFrame:
    """Train and test metrics (mse, rmse, r2, logloss) of the multinomial logistic model."""
    store = store_dir(spark, store)
    model_id = fit_glm(training_rows(spark, root, features=features), store, seed)
    run = saved_models(spark, store).where(F.col("model_id") == model_id).select("run_id")
    return training_metrics(spark, store).join(run, "run_id").select("split", "metric", "value")


def coefficient_table(spark: SparkSession, root: str, seed: int = 1234, store: str | None = None,
                      model_id: str | None = None) -> DataFrame:
    """Coefficients of a multinomial logistic model per class and term."""
    store = store_dir(spark, store)
    return spark.read.parquet(f"{store}/coefficients/{saved_or_new_glm(spark, root, store, model_id, seed)}")


def measure(rows: DataFrame, store: str, model_id: str) -> list:
    """Measure a saved model on each split of ``rows`` and log that under the run that saved it."""
    spark = rows.sparkSession
    values = split_metrics(score(PipelineModel.load(f"{store}/models/{model_id}"), rows), with_n=True).collect()
    run = saved_models(spark, store).where(F.col("model_id") == model_id).first()
    log_metrics(spark.createDataFrame(values, "split string, metric string, value double"), store, run["run_id"], model_id,
                run["rank"], measured=True)
    return values


def model_metrics(spark: SparkSession, root: str, seed: int = 1234, store: str | None = None,
                  model_id: str | None = None, features: DataFrame | None = None) -> DataFrame:
    """n, mse, rmse, r2 and logloss of a saved model on each split, logged under the run that
    saved the model. Measuring again replaces the values."""
    store = store_dir(spark, store)
    rows = training_rows(spark, root, features=features)
    values = measure(rows, store, model_id or fit_glm(rows, store, seed))
    return spark.createDataFrame(values, "split string, metric string, value double")


def choose_serving_model(spark: SparkSession, root: str, seed: int = 1234, store: str | None = None,
                         features: DataFrame | None = None) -> DataFrame:
    """Measure every saved outcome model on the same test matches and let scoring load the best.

    A store that has no boosted or no linear model yet gets one first. All models stay saved, so
    :func:`serve_model` can restore an earlier choice.
    """
    store = store_dir(spark, store)
    rows = stored(training_rows(spark, root, features=features), "training-rows")
    kinds = {r["kind"] for r in saved_models(spark, store).select("kind").distinct().collect()}
    if "boosted" not in kinds:
        train_boosted(rows, store, seed)
    if "glm" not in kinds:
        fit_glm(rows, store, seed)
    test, measured = rows.where("split = 'test'"), []
    for model in saved_models(spark, store).where("kind in ('boosted', 'glm')").collect():
        values = {r["metric"]: r["value"] for r in measure(test, store, model["model_id"])}
        kind = "multinomial" if model["kind"] == "glm" else "boosted"
        measured.append((model["model_id"], kind, int(values.get("n", 0)), *[values.get(m) for m in ("mse", "r2", "logloss")]))
    measured.sort(key=lambda m: (-math.inf if m[4] is None else -m[4], m[0]))
    serve_model(spark, store, measured[0][0])
    return spark.createDataFrame(
        [(*m, rank, rank == 1) for rank, m in enumerate(measured, start=1)],
        "model_id string, kind string, n bigint, mse double, r2 double, logloss double, rank int, is_serving boolean")


PREDICTION_COLUMNS = ["competition_id", "home_team", "away_team", "match_ts", "home_odds", "away_odds", "p_home",
                      "p_draw", "p_away", "predicted_winner", "report_date", "start_date", "prediction_date"]


def landed_coming_features(spark: SparkSession, root: str, now: Column, features: DataFrame,
                           prices: DataFrame | None = None) -> DataFrame:
    """Features of the coming matches in the landed fixture list, with ``prices`` or else those of
    landed odds. Of the landed results only the running season's are read; ``features`` tell how
    earlier seasons ended."""
    aliases = tables.team_aliases(spark, root)
    running = tables.match_results(spark, root).where(F.col("match_date") >= F.trunc(F.to_date(now), "year"))
    if prices is None:
        prices = newest_prices(tables.odds_snapshots(spark, root), aliases, now)
    return coming_features(regular_season(clean_matches(running, aliases)),
                           coming_matches(tables.fixtures(spark, root), prices, aliases, now), season_ends_of(features), now)


def write_predictions(coming: DataFrame, model_path: str, table: str, now: Column) -> None:
    """Score the features of coming matches by a saved model into the prediction table, which is
    partitioned by prediction date; a re-run on the same day replaces that day."""
    scored = score(PipelineModel.load(model_path), coming).select(
        *PAIRING, "match_ts", "home_odds", "away_odds",
        "p_home", "p_draw", "p_away", predicted_winner().alias("predicted_winner"),
        now.alias("report_date"), F.to_date("match_ts").alias("start_date"), F.to_date(now).alias("prediction_date"))
    replace_partitions(scored, table, ["prediction_date"])


def score_into_table(spark: SparkSession, root: str, as_of=None, store: str | None = None, model_id: str | None = None,
                     table: str | None = None, seed: int = 1234, features: DataFrame | None = None) -> str:
    """Score coming matches into the prediction table and return its path.

    The model is ``model_id``, else the one chosen for serving, else one fitted now. ``features``
    is a stored feature table; without one it is built and stored first.
    """
    store = store_dir(spark, store)
    table = table or f"{store}/predictions"
    if features is None:
        features = stored(build_match_features(spark, root), "match-features")
    model_id = model_id or serving_model(spark, store) or fit_glm(training_rows(spark, root, features=features), store, seed)
    now = run_time(spark, as_of)
    write_predictions(landed_coming_features(spark, root, now, features), f"{store}/models/{model_id}", table, now)
    return table


def predictions_of(spark: SparkSession, table: str, day) -> DataFrame:
    """The rows of one prediction date; the partition filter leaves other days unread."""
    return spark.read.parquet(table).where(F.col("prediction_date") == day)


def score_coming_matches(spark: SparkSession, root: str, seed: int = 1234, as_of=None, store: str | None = None,
                         model_id: str | None = None, table: str | None = None, features: DataFrame | None = None) -> DataFrame:
    """Score coming fixtures with a saved model into the prediction table; returns the rows as
    stored."""
    table = score_into_table(spark, root, as_of, store, model_id, table, seed, features)
    return predictions_of(spark, table, F.to_date(run_time(spark, as_of))).select(*PREDICTION_COLUMNS)


def newest_predictions(predictions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest rows of a prediction table, ranked 1 = newest: latest prediction date
    first, then latest kick-off, then pairing. A top-k: each task keeps its best ``n`` rows
    and only those are merged, so the table is never sorted whole."""
    order = [F.col("prediction_date").desc(), F.col("match_ts").desc(),
             F.col("competition_id"), F.col("home_team"), F.col("away_team")]
    top = predictions.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *TOP_PREDICTION_COLUMNS)


TOP_PREDICTION_COLUMNS = ["prediction_date", "match_ts", "competition_id", "home_team", "away_team",
                          "p_home", "p_away", "p_draw", "home_odds", "away_odds", "predicted_winner"]


def top_predictions(spark: SparkSession, root: str, n: int = 20, seed: int = 1234, as_of=None,
                    table: str | None = None) -> DataFrame:
    """The newest rows of a prediction table; without one, coming matches are scored first."""
    return newest_predictions(spark.read.parquet(table or score_into_table(spark, root, as_of, seed=seed)), n)


def prediction_partition_read(spark: SparkSession, root: str, prediction_date: str | None = None,
                              seed: int = 1234, as_of=None, table: str | None = None) -> DataFrame:
    """Predictions of one prediction date, by default the run time's, read back from a
    prediction table; without one, coming matches are scored first."""
    day = F.to_date(run_time(spark, as_of)) if prediction_date is None else F.to_date(F.lit(prediction_date))
    return predictions_of(spark, table or score_into_table(spark, root, as_of, seed=seed), day).select(
        "competition_id", "home_team", "away_team", "match_ts", "p_home", "p_draw", "p_away", "predicted_winner",
        "prediction_date")


def compare_scoring_runs(spark: SparkSession, root: str, first_as_of: str = "2026-07-08 00:00:00",
                         as_of: str = "2026-07-15 00:00:00", store: str | None = None, model_id: str | None = None,
                         table: str | None = None, features: DataFrame | None = None) -> DataFrame:
    """Score coming matches at two times with one saved model into one prediction table, and
    show how each pairing's odds and chances moved. A model is fitted beforehand only if none
    is given."""
    store = store_dir(spark, store)
    if features is None:
        features = stored(build_match_features(spark, root), "match-features")
    model_id = model_id or fit_glm(training_rows(spark, root, features=features), store)
    values = ["home_odds", "away_odds", "p_home", "p_draw", "p_away"]
    runs = {}
    for name, time in (("first", first_as_of), ("latest", as_of)):
        path = score_into_table(spark, root, time, store, model_id, table, features=features)
        runs[name] = (path, F.to_date(F.lit(time)))
    first, latest = [predictions_of(spark, path, day).select(
        *PAIRING, F.col("match_ts").alias(f"{name}_ts"), *[F.col(c).alias(f"{name}_{c}") for c in values])
        for name, (path, day) in runs.items()]
    changes = [(F.col(f"latest_p_{c}") - F.col(f"first_p_{c}")).alias(f"change_{c}") for c in ("home", "draw", "away")]
    return first.join(latest, PAIRING, "full").select(
        *PAIRING, F.coalesce("latest_ts", "first_ts").alias("match_ts"), "first_home_odds", "first_away_odds",
        "latest_home_odds", "latest_away_odds", *[f"first_{c}" for c in values[2:]], *[f"latest_{c}" for c in values[2:]],
        *changes)
