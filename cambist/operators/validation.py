"""Query result validation: a query must have succeeded and returned rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist import presets
from cambist.operators.generic.joins import splittable_join
from cambist.operators.metrics import with_count_metric

DEFAULT_PIPELINE = "rates-etl"
DEFAULT_WORKGROUP = "default"


def with_validation_status(counts: DataFrame) -> DataFrame:
    """Add ``is_empty`` and ``status`` based on the ``rows`` count. Both are null if it is null."""
    is_empty = F.col("rows") == 0
    status = F.when(is_empty, "FAILED").when(~is_empty, "SUCCEEDED")
    return counts.withColumns({"is_empty": is_empty, "status": status})


def validate_non_empty(df: DataFrame) -> DataFrame:
    """Return a one-row validation result. Empty input gives status ``FAILED`` instead of raising."""
    return with_validation_status(df.agg(F.count("*").alias("rows")))


def get_succeeded_executions(executions: DataFrame) -> DataFrame:
    """Return successful executions with their validation status, defaulting a null ``workgroup``.

    ``ts`` is the execution's finish time, falling back to its submission time.
    """
    return with_validation_status(
        _enrich_executions(executions.filter(_has_succeeded()))
    )


def validate_runs(events: DataFrame, executions: DataFrame) -> DataFrame:
    """Return one row per validate step start, with its status or the ``error`` that blocked it."""
    is_validation_start = (F.col("event_type") == "StepStarted") & (
        F.col("step") == "validate"
    )
    requests = (
        events.filter(is_validation_start)
        .select("run_id", "seq", "account_id", "ts", "query_execution_id")
        .distinct()
    )
    execution_lookup = _enrich_executions(executions).select(
        "query_execution_id",
        "state",
        *(
            F.when(_has_succeeded(), F.col(name)).alias(name)
            for name in ("rows", "workgroup")
        ),
    )
    error = (
        F.when(F.isnull("query_execution_id"), "missing_id")
        .when(F.isnull("state"), "unknown_id")
        .when(~_has_succeeded(), "not_succeeded")
    )
    # All requests without an id share the null join key, which can skew the join.
    joined = splittable_join(requests, execution_lookup, ["query_execution_id"], "left")
    return with_validation_status(joined.withColumn("error", error).drop("state"))


def with_empty_result_metric(
    validation_results: DataFrame,
    pipeline: str = DEFAULT_PIPELINE,
    namespace: str = presets.EMPTY_RESULTS.namespace,
) -> DataFrame:
    """Add metric point columns to each validation result: 1 if ``is_empty``, otherwise 0."""
    labelled = validation_results.withColumn("pipeline", F.lit(pipeline))
    series = presets.EMPTY_RESULTS._replace(namespace=namespace)
    return with_count_metric(labelled, series, F.col("is_empty"))


def build_validation_record() -> Column:
    """Build the log record struct for a row of :func:`with_empty_result_metric`."""
    rows_returned = F.col("rows").alias("rows_returned")
    return F.struct("query_execution_id", rows_returned, "namespace", "workgroup")


def _has_succeeded() -> Column:
    return F.col("state") == "SUCCEEDED"


def _enrich_executions(executions: DataFrame) -> DataFrame:
    rows_excluding_header = F.greatest(F.array_size("result_lines") - 1, F.lit(0))
    return executions.withColumns(
        {
            "ts": F.coalesce("finished_at", "submitted_at"),
            "workgroup": F.coalesce("workgroup", F.lit(DEFAULT_WORKGROUP)),
            "rows": rows_excluding_header.cast("bigint"),
        }
    )
