"""Derive metric points for the standard series from a deployment's own logs and alerts.

Input rows identify their deployment by ``account_id``, ``pipeline`` and ``workgroup``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist import presets
from cambist.functions.times import shift_timestamp
from cambist.operators.generic.joins import splittable_join
from cambist.operators.validation import get_succeeded_executions
from cambist.operators.workflow import is_event

# The failure metric for each step, and the error message prefix of a throttled run.
STEP_FAILURE_METRICS = {
    "ingest": presets.INGEST_ERRORS,
    "transform": presets.FAILED_TASKS,
    "query": presets.FAILED_QUERIES,
}
THROTTLED_PREFIX = "Throttled"


def build_log_metric_points(
    events: DataFrame, executions: DataFrame, denied_calls: DataFrame
) -> DataFrame:
    """Build a point per finished step or run, throttling event, validated result and denied call.

    The value is 1 for a failure or an empty result and 0 for a success. Redelivered events are
    deduplicated, but denied calls are not.
    """
    is_throttled = F.col("error_text").startswith(THROTTLED_PREFIX)
    events = events.withColumn("throttled", is_throttled).drop(
        "error_text", "received_at"
    )

    def build_failure_flag(is_failed: Column, success_event: str) -> Column:
        return F.when(is_failed, 1).when(is_event(success_event), 0)

    step_failure = build_failure_flag(
        is_event("StepFailed", "StepTimedOut"), "StepSucceeded"
    )
    values = {
        series: F.when(F.col("step") == step, step_failure)
        for step, series in STEP_FAILURE_METRICS.items()
    }
    values[presets.FAILED_RUNS] = build_failure_flag(
        is_event("RunFailed"), "RunSucceeded"
    )
    values[presets.THROTTLED_RUNS] = F.when(F.col("throttled"), 1)
    terminal_events = events.filter(F.coalesce(*values.values()).isNotNull()).distinct()
    validations = events.filter(
        is_event("StepStarted") & (F.col("step") == "validate")
    ).distinct()
    results = get_succeeded_executions(executions).select(
        "query_execution_id", "is_empty"
    )
    validated = splittable_join(validations, results, ["query_execution_id"])
    return (
        _to_metric_points(terminal_events, values)
        .unionByName(
            _to_metric_points(validated, {presets.EMPTY_RESULTS: F.col("is_empty")})
        )
        .unionByName(_to_metric_points(denied_calls, {presets.DENIED_CALLS: F.lit(1)}))
    )


def build_sent_alert_points(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """Build a point for each alert, timestamped at the end of the period that triggered it."""
    with_period = splittable_join(
        alerts, rules.select("rule_id", "period_s"), ["rule_id"]
    )
    sent_alerts = with_period.withColumn(
        "ts", shift_timestamp("period_start", F.col("period_s"))
    )
    return _to_metric_points(sent_alerts, {presets.SENT_ALERTS: F.lit(1)})


def _to_metric_points(
    df: DataFrame, values: dict[presets.MetricSeries, Column]
) -> DataFrame:
    """Emit a point at each row's ``ts`` for every series with a non-null value."""
    points = []
    for series, value in values.items():
        fields = {
            **series.columns(),
            "value": value.cast("double"),
            "unit": F.lit("Count"),
        }
        point = F.struct(*(field.alias(name) for name, field in fields.items()))
        points.append(F.when(value.isNotNull(), point))
    exploded_points = F.inline(F.array_compact(F.array(*points)))
    return df.select(
        "account_id", "ts", exploded_points, F.col("ts").alias("received_at")
    )
