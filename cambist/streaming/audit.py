"""Streaming queries over the audit log."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambist import presets, schemas
from cambist.functions.times import shift_timestamp, truncate_to_period
from cambist.operators import audit
from cambist.operators.watchers import ALLOWED_LATENESS_S
from cambist.sources.inputs import ensure_parallelism
from cambist.sources.scratch import materialized
from cambist.sources.tables import DayParts, Table
from cambist.streaming.runner import for_each_batch, merge_idempotently


def unauthorized_sums_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> Table:
    """Return the :func:`stream_unauthorized_sums` table, with one row per account and period."""
    schema = "account_id bigint, period_start timestamp, calls bigint, batch_id bigint"
    partitioning = DayParts.of_table(spark, path, buckets).by("period_start")
    return Table(spark, path, schema, partitioning, key=("account_id", "period_start"))


def stream_unauthorized_sums(
    log: DataFrame,
    path: str,
    period_s: int = presets.UNAUTHORIZED_CALLS_ALARM.period_s,
    allowed_delay_s: int = ALLOWED_LATENESS_S,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Count unauthorized calls received within the allowed lateness, per account and period."""
    calls = audit.log_to_metric(log).withColumn(
        "period_start", truncate_to_period("ts", period_s)
    )
    is_on_time = F.col("received_at") <= shift_timestamp(
        "period_start", period_s + allowed_delay_s
    )
    calls = calls.filter(is_on_time).select(
        "account_id", "period_start", F.lit(1).alias("calls")
    )

    def sum_calls(df: DataFrame) -> DataFrame:
        return df.groupBy("account_id", "period_start").agg(
            F.sum("calls").alias("calls")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table = unauthorized_sums_table(batch.sparkSession, path, buckets)
        merge_idempotently(table, sum_calls(batch), batch_id, sum_calls)

    return for_each_batch(calls, process_batch, path, every)


class AuditTables:
    """Deduplicated audit records: parsed in ``calls``, or raw in ``quarantine`` if malformed."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        def build_table(name: str, schema: str) -> Table:
            path = posixpath.join(folder, name)
            partitioning = DayParts.of_table(spark, path, buckets).by("ts")
            return Table(spark, path, schema, partitioning, key=("record_id", "ts"))

        fields = ", ".join(f"{name} string" for name in audit.MESSAGE_FIELDS)
        self.calls = build_table(
            "calls", f"record_id bigint, account_id bigint, ts timestamp, {fields}"
        )
        self.quarantine = build_table("quarantine", schemas.AUDIT_LOG)


def stream_audit_table(
    log: DataFrame, folder: str, every: str | None = None, buckets: int | None = None
) -> StreamingQuery:
    """Parse the log into :class:`AuditTables`, accepting late records and dropping duplicates.

    Duplicates share the same ``ts``, so a batch is deduplicated against its own buckets only.
    """
    is_readable = F.col("is_readable")

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        tables = AuditTables(batch.sparkSession, folder, buckets)
        parsed = audit.parse_messages(ensure_parallelism(batch))
        parsed = parsed.withColumn("message", F.when(~is_readable, F.col("message")))
        dedup_cols = parsed.drop("received_at").columns
        deduplicated = parsed.groupBy(dedup_cols).agg(
            F.min("received_at").alias("received_at")
        )
        with materialized(deduplicated) as records:
            tables.calls.insert_missing(records.filter(is_readable))
            tables.quarantine.insert_missing(records.filter(~is_readable))

    return for_each_batch(log, process_batch, folder, every)
