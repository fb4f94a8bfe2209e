"""Outcome models: multinomial boosted trees (one binary GBT per class) and an unpenalised
multinomial logistic regression, as Spark ML pipelines that carry their own input encoding,
so a saved model scores raw feature rows exactly as it was trained."""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, OneVsRest
from pyspark.ml.feature import (
    PCA, ElementwiseProduct, Imputer, Normalizer, OneHotEncoder, QuantileDiscretizer, SQLTransformer, StandardScaler,
    StringIndexer, VectorAssembler, VectorSlicer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulltime.ml.datasets import CLASSES, STRING_COLUMNS

# Trees split a missing numeric value off on this stand-in (features are never this low).
MISSING = -1.0e6
# Bins of a number that is taken as a category.
BINS = 4
# Share of the variance that a principal component needs to count towards the predictors' rank.
LEAST_VARIANCE = 1e-6


def _encoder(numeric: list[str], categorical: list[str], linear: bool) -> list:
    """Stages turning raw feature columns into ``features``.

    Numbers taken as categories fall into a few bins with about equally many training rows,
    missing ones into the lowest, so a predictor with many values costs few coefficients and no
    tree limit on categories is met. For the linear model other missing numbers take the
    training mean and categories become indicators.
    """
    texts = [c for c in categorical if c in STRING_COLUMNS]
    binned = [c for c in categorical if c not in STRING_COLUMNS]
    missing = f"{MISSING}D" if not linear else "double('NaN')"
    selects = ["*", *[f"coalesce(`{c}`, 'missing') AS `cat__{c}`" for c in texts],
               *[f"coalesce(CAST(`{c}` AS DOUBLE), {missing}) AS `num__{c}`" for c in numeric],
               *[f"coalesce(CAST(`{c}` AS DOUBLE), {MISSING}D) AS `bin__{c}`" for c in binned]]
    stages = [SQLTransformer(statement=f"SELECT {', '.join(selects)} FROM __THIS__")]
    num_cols = [f"num__{c}" for c in numeric]
    if linear and numeric:
        stages.append(Imputer(inputCols=num_cols, outputCols=[f"imp__{c}" for c in numeric], strategy="mean"))
        num_cols = [f"imp__{c}" for c in numeric]
    if binned:
        stages.append(QuantileDiscretizer(inputCols=[f"bin__{c}" for c in binned], outputCols=[f"idx__{c}" for c in binned],
                                          numBuckets=BINS))
    if texts:
        stages.append(StringIndexer(inputCols=[f"cat__{c}" for c in texts], outputCols=[f"idx__{c}" for c in texts],
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
    cat_cols = [f"idx__{c}" for c in categorical]
    if linear and categorical:
        stages.append(OneHotEncoder(inputCols=cat_cols, outputCols=[f"oh__{c}" for c in categorical], dropLast=True))
        cat_cols = [f"oh__{c}" for c in categorical]
    stages.append(VectorAssembler(inputCols=num_cols + cat_cols, outputCol="features", handleInvalid="keep"))
    return stages


@dataclass(frozen=True)
class TreeParams:
    max_depth: int
    trees: int
    min_rows: int
    sample_rate: float
    learn_rate: float
    col_sample_rate: float
    min_split_gain: float

    def as_dict(self) -> dict:
        return dict(self.__dict__)


def sample_tree_params(seed: int, n: int) -> list[TreeParams]:
    """``n`` candidates of the random search, drawn from ``seed``."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        out.append(TreeParams(
            max_depth=rng.randint(2, 30), trees=rng.randint(2, 50), min_rows=rng.choice(range(8, 137, 8)),
            sample_rate=rng.choice([0.5, 0.6, 0.7, 0.8, 0.9, 1.0]),
            learn_rate=rng.choice([0.01, 0.05, 0.1, 0.2, 0.3]),
            col_sample_rate=rng.choice([0.3, 0.5, 0.7, 1.0]),
            min_split_gain=rng.choice([0.0, 1e-5, 1e-4, 1e-3]),
        ))
    return out


def tree_encoder(numeric: list[str], categorical: list[str]) -> Pipeline:
    """Turns raw feature columns into the ``features`` of :func:`boosted_trees`."""
    return Pipeline(stages=_encoder(numeric, categorical, linear=False))


def boosted_trees(p: TreeParams, seed: int) -> OneVsRest:
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=min(p.max_depth, 30), maxIter=p.trees,
                        minInstancesPerNode=p.min_rows, subsamplingRate=p.sample_rate, stepSize=p.learn_rate,
                        featureSubsetStrategy=str(p.col_sample_rate) if p.col_sample_rate < 1 else "all",
                        minInfoGain=p.min_split_gain, seed=seed)
    return OneVsRest(classifier=gbt, featuresCol="features", labelCol="label", parallelism=len(CLASSES))


def boosted_pipeline(numeric: list[str], categorical: list[str], p: TreeParams, seed: int) -> Pipeline:
    return Pipeline(stages=[*tree_encoder(numeric, categorical).getStages(), boosted_trees(p, seed)])


def fit_components(train: DataFrame, numeric: list[str], categorical: list[str]) -> PipelineModel:
    """Turns predictors into ``components``: their standardised values along the principal axes of
    the training rows, widest first.

    Season totals, rates and indicators of the same games depend on each other, so a linear model
    over the predictors has no single best fit. Over components, which are uncorrelated, it has.
    """
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    encoder = Pipeline(stages=[*_encoder(numeric, categorical, linear=True), scaler]).fit(train)
    encoded = encoder.transform(train)
    axes = PCA(k=len(feature_names(encoded)), inputCol="scaled", outputCol="components").fit(encoded)
    return PipelineModel([*encoder.stages, axes])


def rank_of(components: PipelineModel) -> int:
    """Number of components that are more than rounding noise."""
    return int((components.stages[-1].explainedVariance.toArray() > LEAST_VARIANCE).sum())


def glm_pipeline(components: int, weights: dict[str, float], turns: int = 200) -> Pipeline:
    """Unpenalised multinomial logistic model of the first ``components``, over rows weighted by
    class.

    Weighting makes the model see rare classes more often than they are; dividing the
    probabilities by the weights undoes that, inside the saved pipeline. ``turns`` limits the
    optimiser's iterations; it needs far fewer.
    """
    first = VectorSlicer(inputCol="components", outputCol="first_components", indices=list(range(components)))
    lr = LogisticRegression(featuresCol="first_components", labelCol="label", weightCol="weight", family="multinomial",
                            regParam=0.0, elasticNetParam=0.0, standardization=True, maxIter=turns, tol=1e-9)
    shares = Vectors.dense([1.0 / weights.get(c, 1.0) for c in CLASSES])
    undo = ElementwiseProduct(scalingVec=shares, inputCol="probability", outputCol="unweighted")
    return Pipeline(stages=[first, lr, undo, Normalizer(p=1.0, inputCol="unweighted", outputCol="class_probability")])


def term_coefficients(model: PipelineModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A saved linear model in terms of its predictors: coefficients (class by term) and intercepts
    on the original scale, then both on the standardised scale."""
    scaler, axes, _, linear, undo, _ = model.stages[-6:]
    weights = linear.coefficientMatrix.toArray()
    standardised = weights @ axes.pc.toArray()[:, :weights.shape[1]].T
    centred = linear.interceptVector.toArray() + np.log(undo.getScalingVec().toArray()[:len(weights)])
    spread = scaler.std.toArray()
    original = np.divide(standardised, spread, out=np.zeros_like(standardised), where=spread > 0)
    return original, centred - original @ scaler.mean.toArray(), standardised, centred


def penalised_pipeline(numeric: list[str], penalty: float = 0.02) -> Pipeline:
    """Multinomial logistic model over numbers with a ridge penalty, which keeps it steady on few
    matches and lets a few iterations do."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", regParam=penalty,
                            standardization=True, maxIter=15, probabilityCol="class_probability")
    return Pipeline(stages=[*_encoder(numeric, [], linear=True), lr])


def class_probabilities(model: PipelineModel, scored: DataFrame) -> DataFrame:
    """Add p_home, p_away, p_draw (summing to 1) to rows scored by ``model``.

    Logistic models give them in ``class_probability``. A one-vs-rest boosted model gives one
    margin per class; each margin m maps to the binary probability 1 / (1 + exp(-2m)),
    and the three are normalised to sum to one.
    """
    last = model.stages[-1]
    k = len(CLASSES)
    if hasattr(last, "models"):
        raw = vector_to_array(F.col("rawPrediction"))
        sig = [F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * F.coalesce(raw.getItem(i), F.lit(-50.0))))
               if i < len(last.models) else F.lit(0.0) for i in range(k)]
        total = sig[0] + sig[1] + sig[2]
        probs = [s / total for s in sig]
    else:
        prob = vector_to_array(F.col("class_probability"))
        probs = [F.coalesce(F.get(prob, i), F.lit(0.0)) for i in range(k)]
    return scored.withColumns({"p_home": probs[0], "p_away": probs[1], "p_draw": probs[2]})


def predicted_winner() -> F.Column:
    """Class with the largest probability; ties go to home, then away, then draw."""
    h, a, d = F.col("p_home"), F.col("p_away"), F.col("p_draw")
    return F.when((h >= a) & (h >= d), "home").when(a >= d, "away").otherwise("draw")


def feature_names(scored: DataFrame) -> list[str]:
    """Names of the assembled feature vector's slots, from its ML attribute metadata."""
    meta = scored.schema["features"].metadata.get("ml_attr", {})
    slots = {}
    for group in meta.get("attrs", {}).values():
        for attr in group:
            slots[attr["idx"]] = attr.get("name", f"f{attr['idx']}")
    size = meta.get("num_attrs", len(slots))
    return [slots.get(i, f"f{i}") for i in range(size)]


def clean_term(name: str) -> str:
    for prefix in ("imp__", "num__", "oh__", "idx__", "cat__", "bin__"):
        if name.startswith(prefix):
            return name[len(prefix):]
    return name

