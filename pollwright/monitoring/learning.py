"""MLlib models trained across all clusters."""

from datetime import datetime
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwright.concurrency import run_concurrently
from pollwright.functions.clock import to_utc
from pollwright.monitoring.health import health_with_node_load
from pollwright.monitoring.readings import NODE_KEYS, extract_node_series
from pollwright.workspace import glob_paths, materialize, materialize_with_metrics

PROFILE_MEMBERS = {
    "mean_heap": "heap.pct",
    "mean_ram": "ram.pct",
    "mean_writes": "writes.open",
    "mean_queries": "queries.open",
}
RISK_FEATURES = ["nodes", "mean_heap", "max_heap", "mean_load"]


def node_profiles(
    polls: DataFrame, num_profiles: int = 4, num_inits: int = 8
) -> DataFrame:
    """Cluster nodes by their standardised mean memory usage and activity.

    k-means can converge to a poor local optimum, so ``num_inits`` initialisations run concurrently
    and the model with the lowest training cost is used.
    """
    means, feature_stats = materialize_with_metrics(
        extract_node_series(polls, "nodes", PROFILE_MEMBERS)
        .dropna(subset=list(PROFILE_MEMBERS))
        .groupBy(*NODE_KEYS)
        .agg(*(F.avg(name).alias(name) for name in PROFILE_MEMBERS)),
        **{name: f"array(avg({name}), stddev_pop({name}))" for name in PROFILE_MEMBERS},
    )
    if means.isEmpty():
        return means.withColumn("profile", F.lit(0))
    scaled_columns = [
        _standardise(name, *feature_stats[name]) for name in PROFILE_MEMBERS
    ]
    features = means.withColumn("features", array_to_vector(F.array(*scaled_columns)))
    estimators = [
        KMeans(
            k=num_profiles, seed=seed, maxIter=200, tol=1e-3, predictionCol="profile"
        )
        for seed in range(num_inits)
    ]
    models = run_concurrently(
        polls.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def _standardise(name: str, mean: float, stddev: float) -> Column:
    # Means of equal values can differ by floating-point error; avoid amplifying that noise.
    is_constant = stddev <= 1e-12 * abs(mean)
    return F.lit(0.0) if is_constant else (F.col(name) - mean) / stddev


def build_risk_examples(polls: DataFrame) -> DataFrame:
    """Return health polls with non-null risk features, labelled ``unhealthy`` unless green."""
    return (
        health_with_node_load(polls)
        .dropna(subset=RISK_FEATURES)
        .selectExpr(
            "poll_id", "polled_at", *RISK_FEATURES, "health <> 'green' AS unhealthy"
        )
    )


def train_risk_model(examples: DataFrame, model_dir: str) -> str:
    """Fit a lightly regularised logistic regression, save it in ``model_dir`` and return its path."""
    labelled = _with_features(examples).withColumn(
        "label", F.col("unhealthy").cast("double")
    )
    model = LogisticRegression(regParam=1e-3, family="binomial", tol=1e-4).fit(labelled)
    path = f"{model_dir}/version={len(glob_paths(examples.sparkSession, f'{model_dir}/version=*'))}"
    model.save(path)
    return path


def score_risk(examples: DataFrame, path: str) -> DataFrame:
    """Add ``risk``, the probability of yellow or red health predicted by the model at ``path``."""
    scored = LogisticRegressionModel.load(path).transform(_with_features(examples))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("risk")
    )


def predict_health_risks(
    polls: DataFrame, score_from: datetime, model_path: str
) -> DataFrame:
    """Train on polls before ``score_from`` and score the rest; risk is 0.5 with no training data."""
    examples = materialize(build_risk_examples(polls))
    is_training = F.col("polled_at") < to_utc(score_from)
    training_set = examples.where(is_training)
    scoring_set = examples.where(~is_training)
    if training_set.isEmpty():
        return scoring_set.withColumn("risk", F.lit(0.5))
    return score_risk(scoring_set, train_risk_model(training_set, model_path))


def _with_features(examples: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=RISK_FEATURES, outputCol="features").transform(
        examples
    )
