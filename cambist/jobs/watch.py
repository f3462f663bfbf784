"""Data lake monitoring: derive metric points from logs, then compute alerts and dashboard tiles."""

import posixpath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist import presets
from cambist.jobs import monitor
from cambist.jobs.pipeline import PipelineConfig
from cambist.operators import own_metrics
from cambist.operators.metrics import METRIC_KEYS
from cambist.sources.metric_store import MetricStore
from cambist.sources.scratch import materialize
from cambist.sources.tables import Table


class MonitoringResult(NamedTuple):
    """The standard ``rules`` and ``tiles`` applied by a monitoring run, and its output tables."""

    store: MetricStore
    rules: DataFrame
    tiles: DataFrame
    alerts: Table
    dashboard: Table

    def summary(self) -> DataFrame:
        """Return the total, alert count and tile values for each account and metric with data."""
        totals = (
            self.store.points.read()
            .groupBy(*METRIC_KEYS)
            .agg(F.sum("value").alias("total"))
        )
        alert_counts = (
            self.alerts.read().groupBy("rule_id").count().join(self.rules, "rule_id")
        )
        tile_values = (
            self.dashboard.read().drop("account_id").join(self.tiles, "tile_id")
        )
        alerts = F.coalesce("count", F.lit(0)).alias("alerts")
        return (
            totals.join(
                alert_counts.select(*METRIC_KEYS, "count"), list(METRIC_KEYS), "left"
            )
            .join(
                tile_values.select(*METRIC_KEYS, "period_start", "value"),
                list(METRIC_KEYS),
                "left",
            )
            .select(
                "account_id", "metric_name", "total", alerts, "period_start", "value"
            )
        )


def monitor_logs(
    events: DataFrame,
    executions: DataFrame,
    audit_log: DataFrame | str,
    config: PipelineConfig,
    batch_id: str = "logs",
) -> MonitoringResult:
    """Append log-derived points to the metric store, then run :func:`monitor_metric_store`.

    Appends are idempotent per ``batch_id``, so each batch of logs needs its own id. Malformed
    audit messages are quarantined and counted.
    """
    spark = events.sparkSession
    denied_calls = monitor.load_denied_calls(
        audit_log, config.monitoring_path, batch_id
    )
    points = own_metrics.build_log_metric_points(
        config.labelled(events), executions, denied_calls
    )
    store = MetricStore(spark, config.monitoring_path)
    store.points.append(_with_query_namespace(points, config), batch_id)
    return monitor_metric_store(spark, config)


def monitor_metric_store(
    spark: SparkSession, config: PipelineConfig
) -> MonitoringResult:
    """Apply the seven standard alarms and eight standard tiles to every account in the store.

    Each alert counts as a sent notification, which feeds the last tile. The alerts, notification
    counts and dashboard overwrite the previous run's output, so reruns are idempotent.
    """
    store = MetricStore(spark, config.monitoring_path)
    deployments = config.labelled(
        materialize(store.points.read().select("account_id").distinct())
    )
    rules = _with_query_namespace(presets.build_standard_rules(deployments), config)
    tiles = _with_query_namespace(presets.build_standard_tiles(deployments), config)

    alerts_path, dashboard_path = (
        posixpath.join(config.monitoring_path, name) for name in ("alerts", "dashboard")
    )
    alerts = monitor.write_alarm_alerts(store.points.read(), rules, alerts_path)
    sent_alert_points = own_metrics.build_sent_alert_points(
        config.labelled(alerts.read()), rules
    )
    store.points.append(sent_alert_points, "sent-alerts")
    dashboard = monitor.write_dashboard(store.points.read(), tiles, dashboard_path)
    return MonitoringResult(store, rules, tiles, alerts, dashboard)


def _with_query_namespace(df: DataFrame, config: PipelineConfig) -> DataFrame:
    return df.replace(
        presets.EMPTY_RESULTS.namespace, config.query_namespace, "namespace"
    )
