"""Validate: check query results and publish a metric point and a log record for each check."""

import logging
import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambist import presets
from cambist.operators import validation
from cambist.sources.metric_store import MetricStore
from cambist.sources.scratch import materialize
from cambist.sources.tables import IdempotentAppendTable, by_month

logger = logging.getLogger(__name__)


def validate_runs(
    events: DataFrame, executions: DataFrame, monitoring_path: str, batch_id: str
) -> DataFrame:
    """Validate the query of each workflow run. Requests with errors are returned but not published."""
    results = materialize(validation.validate_runs(events, executions))
    publish_validation_results(
        results.filter(F.isnull("error")), monitoring_path, batch_id
    )
    return results.select(
        "run_id",
        "seq",
        "query_execution_id",
        "error",
        "rows",
        "is_empty",
        "status",
        "workgroup",
    )


def publish_validation_results(
    results: DataFrame,
    monitoring_path: str,
    batch_id: str,
    pipeline: str = validation.DEFAULT_PIPELINE,
    namespace: str = presets.EMPTY_RESULTS.namespace,
) -> None:
    """Write results to the metric store and, as JSON, to the adjacent ``validation_records`` table.

    Publishing is idempotent per ``batch_id``. Write failures are logged rather than raised, so
    the caller can still use the results.
    """
    spark = results.sparkSession
    points = validation.with_empty_result_metric(results, pipeline, namespace)
    points = points.withColumn("received_at", F.col("ts"))
    MetricStore(spark, monitoring_path).append(points, batch_id)

    records = points.select("ts", validation.build_validation_record().alias("record"))
    path = posixpath.join(monitoring_path, "validation_records")
    log_table = IdempotentAppendTable(
        spark, path, records.schema["record"].dataType, by_month("ts"), "json"
    )
    try:
        log_table.append(records.select("ts", "record.*"), batch_id)
    except Exception:
        logger.exception(
            "Could not store the validation records of %s in %s", batch_id, path
        )
