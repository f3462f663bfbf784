"""Standard alarm rules and dashboard tiles for monitoring a pipeline deployment.

A deployment is a row of ``account_id``, ``pipeline`` and ``workgroup``. The presets specify exactly
the dimensions that are emitted, because a rule with only a subset of them matches nothing.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist.functions.dimensions import build_dimensions
from cambist.functions.values import explode_rows

# Maps each dimension name to the deployment column and format string that produce its value.
_DIMENSION_VALUES = {
    "FunctionName": ("pipeline", "%s-ingest"),
    "JobName": ("pipeline", "%s-transform"),
    "Pipeline": ("pipeline", "%s"),
    "StateMachineArn": ("pipeline", "machine:%s"),
    "TopicName": ("pipeline", "%s-alerts"),
    "WorkGroup": ("workgroup", "%s"),
}


class MetricSeries(NamedTuple):
    """A metric and the names of the dimensions it is emitted with."""

    namespace: str
    metric_name: str
    dimension_names: tuple[str, ...] = ()

    def columns(self) -> dict[str, Column]:
        """Return ``namespace``, ``metric_name`` and ``dimensions`` columns for a deployment row."""
        dimension_values = {}
        for name in self.dimension_names:
            source_column, template = _DIMENSION_VALUES[name]
            dimension_values[name] = F.format_string(template, source_column)
        return {
            "namespace": F.lit(self.namespace),
            "metric_name": F.lit(self.metric_name),
            "dimensions": build_dimensions(dimension_values),
        }


class Alarm(NamedTuple):
    """A rule that fires when at least ``m`` of the last ``n`` period sums exceed the threshold."""

    rule_name: str
    series: MetricSeries
    period_s: int = 60
    n: int = 2
    m: int = 2
    threshold: float = 0.0
    treat_missing: str | None = "notBreaching"

    def columns(self) -> dict[str, Column]:
        """Return the rule's columns, excluding those of its metric series."""
        return {
            "rule_name": F.lit(self.rule_name),
            "period_s": F.lit(self.period_s),
            "n": F.lit(self.n),
            "m": F.lit(self.m),
            "threshold": F.lit(self.threshold),
            "treat_missing": F.lit(self.treat_missing).cast("string"),
        }


# Metric series emitted by a deployment.
INGEST_ERRORS = MetricSeries("Cloud/Function", "Errors", ("FunctionName",))
FAILED_TASKS = MetricSeries(
    "Cloud/Batch", "driver.aggregate.numFailedTasks", ("JobName",)
)
FAILED_QUERIES = MetricSeries("Lake/Query", "QueryFailed", ("Pipeline", "WorkGroup"))
EMPTY_RESULTS = MetricSeries(
    "Lake/Query", "EmptyQueryResults", ("Pipeline", "WorkGroup")
)
FAILED_RUNS = MetricSeries("Cloud/Workflow", "ExecutionsFailed", ("StateMachineArn",))
THROTTLED_RUNS = MetricSeries(
    "Cloud/Workflow", "ExecutionThrottled", ("StateMachineArn",)
)
DENIED_CALLS = MetricSeries("Cloud/Audit", "UnauthorizedAPICallCount")
SENT_ALERTS = MetricSeries(
    "Cloud/Notify", "NumberOfNotificationsDelivered", ("TopicName",)
)

# Standard alarms. By default, an alarm requires a failure in each of two consecutive minutes.
UNAUTHORIZED_CALLS_ALARM = Alarm(
    "unauthorized_calls",
    DENIED_CALLS,
    period_s=300,
    n=3,
    m=2,
    threshold=1.0,
    treat_missing=None,
)
STANDARD_ALARMS = (
    Alarm("ingest_errors", INGEST_ERRORS),
    Alarm("transform_failures", FAILED_TASKS),
    Alarm("query_failures", FAILED_QUERIES),
    Alarm("empty_results", EMPTY_RESULTS),
    Alarm("workflow_failures", FAILED_RUNS),
    Alarm("workflow_throttles", THROTTLED_RUNS, period_s=300, n=1, m=1),
    UNAUTHORIZED_CALLS_ALARM,
)

# Standard dashboard: the tile period, and a mapping of tile title to metric series.
TILE_PERIOD_S = 60
STANDARD_TILES = {
    "Ingest errors": INGEST_ERRORS,
    "Failed transform tasks": FAILED_TASKS,
    "Failed queries": FAILED_QUERIES,
    "Empty results": EMPTY_RESULTS,
    "Failed runs": FAILED_RUNS,
    "Throttled runs": THROTTLED_RUNS,
    "Refused calls": DENIED_CALLS,
    "Alerts sent": SENT_ALERTS,
}


def build_standard_rules(deployments_df: DataFrame) -> DataFrame:
    """Build ``alarm_rules`` rows for the seven standard alarms of each deployment."""
    rules = [{**alarm.columns(), **alarm.series.columns()} for alarm in STANDARD_ALARMS]
    return _expand_per_deployment(deployments_df, rules, "rule_id", "rule_name")


def build_standard_tiles(deployments_df: DataFrame) -> DataFrame:
    """Build ``dashboard_tiles`` rows for the eight standard tiles of each deployment."""
    tiles = [
        {"title": F.lit(title), **series.columns(), "period_s": F.lit(TILE_PERIOD_S)}
        for title, series in STANDARD_TILES.items()
    ]
    return _expand_per_deployment(deployments_df, tiles, "tile_id", "title")


def _expand_per_deployment(
    deployments_df: DataFrame,
    rows: list[dict[str, Column]],
    id_column: str,
    name_column: str,
) -> DataFrame:
    deployment_columns = ("account_id", "pipeline", "workgroup")
    expanded_df = deployments_df.select(*deployment_columns, explode_rows(rows))
    stable_id = F.xxhash64(*deployment_columns, name_column)
    return expanded_df.select(stable_id.alias(id_column), "account_id", *rows[0])
