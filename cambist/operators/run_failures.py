"""Predict whether a workflow run will fail after its ingest step has succeeded."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambist.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from cambist.operators.workflow import is_event

FEATURES = ("log_ingest_s", "ingest_start_lost", "account_failure_share")

# Smoothing prior: an account with no history is assumed to have one failure in this many runs.
_PRIOR_RUNS = 10


def build_run_features(events: DataFrame) -> DataFrame:
    """Return ``decided_at``, :data:`FEATURES` and ``failed`` for each run whose ingest succeeded.

    To avoid leakage, features use only data known at ``decided_at``: the ingest duration and the
    account's run outcomes on earlier days. ``failed`` is null until the run has ended.
    """
    ts = F.col("ts")
    is_ingest = F.col("step") == "ingest"
    has_ended = is_event("RunSucceeded", "RunFailed")
    runs = (
        events.groupBy("run_id")
        .agg(
            F.min("account_id").alias("account_id"),
            F.min(F.when(is_ingest & is_event("StepStarted"), ts)).alias(
                "ingest_started_at"
            ),
            F.min(F.when(is_ingest & is_event("StepSucceeded"), ts)).alias(
                "decided_at"
            ),
            F.bool_or(F.when(has_ended, is_event("RunFailed"))).alias("failed"),
        )
        .filter(F.isnotnull("decided_at"))
        .withColumn("day", utc_day("decided_at"))
    )
    ingest_s = micros_between("ingest_started_at", "decided_at") / MICROS_PER_SECOND
    log_ingest_s = F.when(ingest_s >= 0, F.log1p(ingest_s))
    return runs.join(
        _compute_historical_failure_rate(events), ["account_id", "day"], "left"
    ).select(
        "run_id",
        "decided_at",
        F.coalesce(log_ingest_s, F.lit(0.0)).alias("log_ingest_s"),
        log_ingest_s.isNull().cast("double").alias("ingest_start_lost"),
        F.coalesce("share", F.lit(1 / _PRIOR_RUNS)).alias("account_failure_share"),
        "failed",
    )


def train(runs: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the completed runs from :func:`build_run_features`.

    A weak prior for each class keeps the fit finite even if all runs have the same label.
    """
    examples = runs.filter(F.isnotnull("failed")).select(
        *FEATURES,
        F.col("failed").cast("double").alias("label"),
        F.lit(1.0).alias("weight")
    )
    prior = runs.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0) for _ in FEATURES), F.col("id").cast("double"), F.lit(0.1)
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-5)
    return estimator.fit(_with_feature_vector(examples.union(prior)))


def score(runs: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Predict each run's failure ``probability``, rounded to six places to mask summation noise."""
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    scored = model.transform(_with_feature_vector(runs))
    return scored.select("run_id", "failed", probability.alias("probability"))


def _with_feature_vector(runs: DataFrame) -> DataFrame:
    return runs.withColumn("features", array_to_vector(F.array(*FEATURES)))


def _compute_historical_failure_rate(events: DataFrame) -> DataFrame:
    has_ended = is_event("RunSucceeded", "RunFailed")
    outcomes = events.select(
        "account_id",
        utc_day("ts").alias("day"),
        F.when(has_ended, F.col("run_id")).alias("run_id"),
        F.when(has_ended, is_event("RunFailed")).alias("failed"),
    ).distinct()
    daily_counts = outcomes.groupBy("account_id", "day").agg(
        F.count("failed").alias("runs"), F.count_if("failed").alias("failures")
    )
    cumulative_window = Window.partitionBy("account_id").orderBy("day")
    failures, runs = (
        F.sum(name).over(cumulative_window) - F.col(name)
        for name in ("failures", "runs")
    )
    return daily_counts.select(
        "account_id", "day", ((failures + 1) / (runs + _PRIOR_RUNS)).alias("share")
    )
