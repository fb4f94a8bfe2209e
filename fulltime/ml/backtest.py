"""Past seasons predicted by models that know only the seasons before them."""

from __future__ import annotations

import math
import uuid
from itertools import pairwise

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.ml.datasets import labelled_rows, numeric_predictors
from fulltime.ml.models import penalised_pipeline, predicted_winner
from fulltime.ml.training import log_metrics, log_run, score, split_metrics, store_dir
from fulltime.plans.features import build_match_features
from fulltime.session import run_dir, stored
from fulltime.sinks.writers import append

# Not known before kick-off, and never in the range of the training rows.
LEFT_OUT = {"extra_time", "season"}
COLUMNS = ("match_id bigint, season int, winner string, trained_matches bigint, p_home double, p_draw double, "
           "p_away double, predicted_winner string")


def predictors_with_values(train: DataFrame) -> list[str]:
    """Numeric predictors with at least one value; early seasons lack odds, for example."""
    names = [c for c in numeric_predictors() if c not in LEFT_OUT]
    least = train.agg(*[F.min(F.col(c).cast("double")).alias(c) for c in names]).first()
    return [c for c in names if least[c] is not None and not math.isnan(least[c])]


def walk_forward_backtest(spark: SparkSession, root: str, store: str | None = None,
                          features: DataFrame | None = None) -> DataFrame:
    """Every match of every season but the first, predicted by a model of all earlier seasons.

    Each season's model is saved, loaded again to score the season, and logged with its metrics.
    ``features`` is a stored feature table; without one the features are built and stored first.
    """
    store = store_dir(spark, store)
    if features is None:
        features = stored(build_match_features(spark, root), "match-features")
    rows = labelled_rows(features)
    predictions = run_dir(spark, "backtest")
    seasons = rows.groupBy("season").count().orderBy("season").collect()
    trained = 0
    for before, tested in pairwise(seasons):
        trained += before["count"]
        season = tested["season"]
        train = rows.where(F.col("season") < season)
        predictors = predictors_with_values(train)
        model_id, run_id = f"before-{season}", uuid.uuid4().hex
        path = f"{store}/models/{model_id}"
        penalised_pipeline(predictors).fit(train).write().overwrite().save(path)

        scored = score(PipelineModel.load(path), rows.where(F.col("season") == season)).select(
            "match_id", "season", "winner", F.lit(trained).cast("bigint").alias("trained_matches"), "p_home", "p_draw",
            "p_away", predicted_winner().alias("predicted_winner"), "label", F.lit("test").alias("split"))
        append(scored, predictions, ["season"])
        own = spark.read.parquet(predictions).where(F.col("season") == season)
        log_metrics(split_metrics(own, with_n=True), store, run_id, model_id)
        log_run(spark, store, run_id, "backtest", None, [(model_id, 1, {"trained_matches": trained})], predictors, [])
    if trained == 0:
        return spark.createDataFrame([], COLUMNS)
    return spark.read.parquet(predictions).select(*[c.split()[0] for c in COLUMNS.split(", ")])
