"""Monitoring table jobs. Each overwrites its previous output, so reruns create no duplicates."""

import logging
import posixpath
from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist import schemas
from cambist.operators import alarms, audit, dashboards, metrics, run_failures
from cambist.sources.audit_files import scan_audit_lines
from cambist.sources.metric_store import MetricStore
from cambist.sources.scratch import materialize
from cambist.sources.tables import (
    IdempotentAppendTable,
    Partitioning,
    Table,
    resolve_bucket_count,
    partition_by_day,
    partition_by_hash,
    by_month,
    store,
)

logger = logging.getLogger(__name__)


def write_alarm_alerts(points: DataFrame, rules: DataFrame, path: str) -> Table:
    """Evaluate every alarm rule against the metric points and write the alerts to send."""
    alerts = alarms.alerts(alarms.sum_by_rule_period(points, rules), rules)
    return store(alerts, path, by_month("period_start"))


def get_audit_quarantine(spark: SparkSession, base_path: str) -> IdempotentAppendTable:
    """Return the quarantine table used by :func:`load_denied_calls`, partitioned by reason."""
    path = posixpath.join(base_path, "_set_aside", "audit_log")
    schema = f"{schemas.AUDIT_LOG}, reason string"
    return IdempotentAppendTable(
        spark, path, schema, Partitioning("kind", F.col("reason"))
    )


def load_denied_calls(
    audit_log: DataFrame | str, base_path: str, batch_id: str
) -> DataFrame:
    """Load denied calls from an audit log DataFrame or a directory of JSON Lines files.

    Unreadable records could contain denied calls, so they are quarantined under ``base_path``
    (see :func:`get_audit_quarantine`) and their count is logged as a warning.
    """
    audit_log = (
        scan_audit_lines(SparkSession.active(), audit_log)
        if isinstance(audit_log, str)
        else audit_log
    )
    records = materialize(audit.filter_denied_or_unreadable(audit_log))
    unreadable = records.filter(F.isnotnull("reason"))
    if count := unreadable.count():
        quarantine = get_audit_quarantine(audit_log.sparkSession, base_path)
        quarantine.append(unreadable, batch_id)
        logger.warning(
            "%d row(s) of the audit log cannot be read; see %s", count, quarantine.path
        )
    return records.filter(F.isnull("reason")).drop("reason")


def write_unauthorized_alerts(audit_log: DataFrame | str, path: str) -> Table:
    """Write alerts for repeated denied calls in an audit log DataFrame or JSON directory."""
    alerts = audit.unauthorized_alerts(load_denied_calls(audit_log, path, "whole-log"))
    return store(alerts, path, by_month("period_start"))


def publish_unauthorized_points(
    audit_log: DataFrame | str, monitoring_path: str, batch_id: str
) -> bool:
    """Publish one metric point per denied call in an audit log DataFrame or JSON directory."""
    points = audit.log_to_metric(
        load_denied_calls(audit_log, monitoring_path, batch_id)
    )
    return MetricStore(points.sparkSession, monitoring_path).append(points, batch_id)


def write_dashboard(
    points: DataFrame, tiles: DataFrame, path: str, as_of: datetime | None = None
) -> Table:
    """Write each dashboard tile's value at ``as_of``, or over all points if it is omitted."""
    return _write_hash_partitioned(
        dashboards.tile_values(points, tiles, as_of), path, "tile_id"
    )


def write_rollups(points: DataFrame, path: str) -> Table:
    """Write hourly and daily statistics for every metric."""
    return store(metrics.rollups(points), path, partition_by_day("period_start"))


def write_duration_bands(points: DataFrame, path: str, until: datetime) -> Table:
    """Fit and write each duration series' normal range, for ``metrics.find_duration_outliers``."""
    return _write_hash_partitioned(
        metrics.fit_duration_bands(points, until), path, *metrics.METRIC_KEYS
    )


def backtest_failure_model(
    events: DataFrame, model_path: str, until: datetime
) -> DataFrame:
    """Train on runs whose outcome was known before ``until``, save the model and score later runs.

    Saved models are never overwritten, so use a new ``model_path`` for each training run.
    """
    runs = materialize(
        run_failures.build_run_features(events).filter(F.isnotnull("failed"))
    )
    is_training = F.col("decided_at") < F.lit(until)
    model = run_failures.train(runs.filter(is_training))
    model.save(model_path)
    return run_failures.score(runs.filter(~is_training), model)


def score_open_runs(events: DataFrame, model_path: str) -> DataFrame:
    """Score in-progress runs with a saved model."""
    open_runs = run_failures.build_run_features(events).filter(F.isnull("failed"))
    return run_failures.score(open_runs, LogisticRegressionModel.load(model_path)).drop(
        "failed"
    )


def _write_hash_partitioned(df: DataFrame, path: str, *key_cols: str) -> Table:
    return store(
        df,
        path,
        partition_by_hash(
            *key_cols, buckets=resolve_bucket_count(df.sparkSession, path)
        ),
    )
