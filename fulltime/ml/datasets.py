"""Training rows, splits, class weights and the collinearity screen."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulltime.operators.ranking import hash_fraction
from fulltime.operators.stats import pairwise_correlation
from fulltime.plans.features import FEATURE_COLUMNS, build_match_features, labels
from fulltime.plans.matches import ingest_match_results, regular_season
from fulltime.session import stored

CLASSES = ["home", "away", "draw"]
NOT_PREDICTORS = {"match_id", "competition_id", "match_ts", "home_score", "away_score", "home_win", "winner", "margin"}
STRING_COLUMNS = {"day_of_week", "home_team", "away_team"}
TRAIN_FRACTION = 0.75


def numeric_predictors() -> list[str]:
    """Numeric feature columns of the match table, in its column order."""
    return [c for c in FEATURE_COLUMNS if c not in NOT_PREDICTORS and c not in STRING_COLUMNS]


def categorical_predictors(seed: int, others: int = 15) -> list[str]:
    """``day_of_week`` and ``others`` numeric predictors that a model of this seed takes as
    categories."""
    return ["day_of_week", *random.Random(seed).sample(numeric_predictors(), others)]


def labelled_rows(features: DataFrame) -> DataFrame:
    """Played matches with a winner, plus ``label``, the winner's place in ``CLASSES``."""
    place = F.array_position(F.array(*map(F.lit, CLASSES)), F.col("winner")) - 1
    return features.where(F.col("winner").isNotNull()).withColumn("label", place.cast("double"))


def labelled_matches(spark: SparkSession, root: str) -> DataFrame:
    """Id, time and winner of every labelled match, without computing its features."""
    regular = regular_season(ingest_match_results(spark, root))
    winner = labels(F.col("home_score"), F.col("away_score"))["winner"]
    return regular.select("match_id", "match_ts", winner.alias("winner")).where("winner is not null")


def chronological_split(rows: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``split``: of n rows by (match_ts, match_id), the first floor(fraction * n) + 1 are
    'train', the rest 'test'.

    Rows are counted per day, running totals over that small table find the day of the cut, and
    only that day's rows are put in order. ``rows`` is read three times, so pass a stored table.
    """
    day = F.to_date("match_ts")
    days = rows.groupBy(day.alias("day")).agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.orderBy("day")).alias("so_far")
    wanted = F.floor(F.lit(fraction) * F.sum("n").over(Window.partitionBy())) + 1
    cut = (days.select("day", "n", so_far, wanted.alias("wanted")).where("so_far >= wanted")
           .orderBy("day").first())
    if cut is None:  # no rows, or all of them train
        return rows.withColumn("split", F.lit("train"))
    on_day = rows.where(day == F.lit(cut["day"])).select("match_ts", "match_id")
    last = (on_day.orderBy("match_ts", "match_id").limit(int(cut["wanted"] - cut["so_far"] + cut["n"]))
            .agg(F.max(F.struct("match_ts", "match_id")).alias("last")).select("last.*").first())
    latest = F.struct(F.lit(last["match_ts"]).cast("timestamp_ntz").alias("match_ts"), F.lit(last["match_id"]).alias("match_id"))
    return rows.withColumn("split", F.when(F.struct("match_ts", "match_id") <= latest, "train").otherwise("test"))


def random_split(rows: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = 1234) -> DataFrame:
    """Add ``split`` from a hash of (match_id, seed): order- and partition-independent."""
    return rows.withColumn("split", F.when(hash_fraction(F.col("match_id"), seed) < fraction, "train").otherwise("test"))


def class_weight_table(train: DataFrame) -> DataFrame:
    """``n_class`` and ``weight`` = n / (k * n_class) of each winner class."""
    per_class = train.groupBy("winner").agg(F.count(F.lit(1)).alias("n_class"))
    everything = Window.partitionBy(F.lit(1))
    return per_class.select(
        "winner", "n_class",
        (F.sum("n_class").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("n_class"))).alias("weight"))


def class_weight(weights: dict[str, float]) -> Column:
    """The weight of a row's winner."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]), F.col("winner"))


def collinear_screen(train: DataFrame, predictors: list[str], threshold: float = 0.9999) -> list[tuple[str, bool, str | None]]:
    """Walk predictors in order; drop one whose |Pearson r| with an already kept predictor
    is at least ``threshold`` (pairwise over rows where both are present).

    The pairwise correlations come from one distributed pass; only the predictors-squared
    matrix reaches the driver.
    """
    corr = pairwise_correlation(train, predictors)
    kept: list[int] = []
    out = []
    for i, name in enumerate(predictors):
        cause = None
        for j in kept:
            r = corr.get((i, j))
            if r is not None and abs(r) >= threshold:
                cause = predictors[j]
                break
        if cause is None:
            kept.append(i)
        out.append((name, cause is None, cause))
    return out


def training_rows(spark: SparkSession, root: str, fraction: float = TRAIN_FRACTION,
                  features: DataFrame | None = None) -> DataFrame:
    """Labelled matches with their chronological split.

    ``features`` is a stored feature table; without one the features are built and stored
    first, as fitting, splitting and scoring read them several times.
    """
    if features is None:
        features = stored(build_match_features(spark, root), "match-features")
    return chronological_split(labelled_rows(features), fraction)


def split_chronological(spark: SparkSession, root: str, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """The earliest three quarters (plus one row) of labelled matches train, the rest test."""
    rows = stored(labelled_matches(spark, root), "labelled-matches")
    return chronological_split(rows, fraction).select("match_id", "match_ts", "split")


def split_random(spark: SparkSession, root: str, fraction: float = TRAIN_FRACTION, seed: int = 1234) -> DataFrame:
    """Seeded hash split of labelled matches, three quarters train."""
    return random_split(labelled_matches(spark, root), fraction, seed).select("match_id", "split")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balancing weight of each winner class among the training rows."""
    rows = stored(labelled_matches(spark, root), "labelled-matches")
    return class_weight_table(chronological_split(rows).where(F.col("split") == "train"))


def collinear_drop(spark: SparkSession, root: str, features: DataFrame | None = None) -> DataFrame:
    """Which predictors the linear model keeps, and which kept predictor made a drop."""
    train = training_rows(spark, root, features=features).where(F.col("split") == "train")
    result = collinear_screen(train, numeric_predictors())
    return spark.createDataFrame(result, "predictor string, kept boolean, dropped_for string")
