"""Append-only sums and notifications, for consumers that cannot handle retractions.

Each run ingests the points that have arrived since the last run, then appends the results that are
final at ``as_of``, the receive time up to which the input is complete. A point is included if its
``received_at`` is within the allowed lateness after its period ends, so a period is final once
``as_of`` passes that deadline. No point advances a watermark for the others, so file order, batch
size and bad timestamps on other points do not affect results, and a run with no new points still
closes periods and lets alarms recover.

If a point arrives with a ``received_at`` before a previous ``as_of``, any new rows it produces are
still appended, but published rows are never updated: a warning reports how many would differ.
"""

import logging
import posixpath
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist import schemas
from cambist.functions.times import shift_timestamp, truncate_to_period
from cambist.functions.values import is_finite
from cambist.operators.watchers import (
    ALLOWED_LATENESS_S,
    SERIES_KEYS,
    with_dimension_set,
)
from cambist.sources.scratch import materialized
from cambist.sources.tables import (
    DayParts,
    IdempotentAppendTable,
    Table,
    partition_by_hash,
)
from cambist.streaming.alarms import AlarmTables
from cambist.streaming.runner import for_each_batch

_PERIOD_SUMS_SCHEMA = (
    f"account_id bigint, namespace string, metric_name string, dimensions {schemas.DIMENSIONS}, "
    "period_start timestamp, value double, points bigint"
)
_NOTIFICATIONS_SCHEMA = (
    "rule_id bigint, period_start timestamp, previous_state string, state string"
)

logger = logging.getLogger(__name__)


def period_sums_table(
    spark: SparkSession, folder: str, buckets: int | None = None
) -> Table:
    """Return the output table of :func:`append_period_sums`."""
    paths = [posixpath.join(folder, name) for name in ("period_sums", "parts")]
    return _output_table(spark, paths, _PERIOD_SUMS_SCHEMA, SERIES_KEYS, buckets)


def notifications_table(
    spark: SparkSession, folder: str, buckets: int | None = None
) -> Table:
    """Return the output table of :func:`append_notifications`."""
    path = posixpath.join(folder, "notifications")
    return _output_table(spark, [path], _NOTIFICATIONS_SCHEMA, ("rule_id",), buckets)


def append_period_sums(
    points: DataFrame,
    folder: str,
    as_of: datetime,
    period_s: int = 300,
    allowed_delay_s: int = ALLOWED_LATENESS_S,
    buckets: int | None = None,
) -> None:
    """Ingest a stream of points and append each series' sum for every finalized period."""
    spark = points.sparkSession
    output_table = period_sums_table(spark, folder, buckets)
    partial_sums = IdempotentAppendTable(
        spark,
        posixpath.join(folder, "parts"),
        _PERIOD_SUMS_SCHEMA,
        output_table.partitioning,
    )
    backlog = _PendingPartitions(folder, output_table)
    settles_at = shift_timestamp("period_start", period_s + allowed_delay_s)

    def sum_by_period(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("value", "points"))
        return (
            df.groupBy(*output_table.key)
            .agg(*sums)
            .withColumn("settles_at", settles_at)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with materialized(sum_by_period(batch)) as sums:
            partial_sums.append(sums, batch_id)
            backlog.note(sums)

    valid_points = (
        with_dimension_set(points)
        .withColumns(
            {"period_start": truncate_to_period("ts", period_s), "points": F.lit(1)}
        )
        .filter(is_finite("value") & (F.col("received_at") <= settles_at))
    )
    for_each_batch(valid_points, process_batch, folder, every=None).awaitTermination()
    backlog.publish(
        lambda partitions: sum_by_period(partial_sums.read(partitions)), as_of
    )


def append_notifications(
    points: DataFrame,
    rules: DataFrame,
    folder: str,
    as_of: datetime,
    allowed_delay_s: int = ALLOWED_LATENESS_S,
    buckets: int | None = None,
) -> None:
    """Ingest a stream of points and append each finalized alarm transition exactly once."""
    spark = points.sparkSession
    alarm_tables = AlarmTables(spark, folder, buckets)
    backlog = _PendingPartitions(
        folder, notifications_table(spark, folder, alarm_tables.parts.buckets)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_partitions = alarm_tables.take_in(
            batch, batch_id, rules, allowed_delay_s
        )
        backlog.note(alarm_tables.transitions.read(affected_partitions))

    for_each_batch(points, process_batch, folder, every=None).awaitTermination()
    backlog.publish(alarm_tables.transitions.read, as_of)


class _PendingPartitions:
    """Tracks the partitions with unpublished rows, so that a run scans only those."""

    def __init__(self, folder: str, output_table: Table):
        self._final = output_table
        self._waiting = Table(
            output_table.spark,
            posixpath.join(folder, "backlog"),
            "partition string, settles_at timestamp",
            partition_by_hash("partition", buckets=1),
        )

    def note(self, df: DataFrame) -> None:
        """Mark the partitions of ``df`` as pending, each with its latest ``settles_at``."""
        by_partition = df.groupBy(self._final.partitioning.value.alias("partition"))
        self._waiting.append(by_partition.agg(F.max("settles_at").alias("settles_at")))

    def publish(
        self, read_partitions: Callable[[set[str]], DataFrame], as_of: datetime
    ) -> None:
        """Append newly finalized rows, then remove completed partitions from the backlog."""
        self._waiting.recover()
        is_final = F.col("settles_at") < F.lit(as_of)
        if partitions := set(
            self._waiting.read().agg(F.collect_set("partition")).first()[0]
        ):
            with materialized(
                read_partitions(partitions).filter(is_final)
            ) as finalized:
                self._report_overtaken(finalized, self._final.read(partitions))
                self._final.insert_missing(finalized)
            self._waiting.delete(is_final)

    def _report_overtaken(self, finalized: DataFrame, published: DataFrame) -> None:
        # Skip doubles: floating-point sums depend on summation order, but point counts do not.
        exact_cols = [name for name, dtype in published.dtypes if dtype != "double"]
        unmatched = finalized.join(published, exact_cols, "left_anti")
        if count := unmatched.join(
            published, list(self._final.key), "left_semi"
        ).count():
            logger.warning(
                "Points came too late for %d row(s) of %s", count, self._final.path
            )


def _output_table(
    spark: SparkSession,
    paths: list[str],
    schema: str,
    entity_keys: tuple[str, ...],
    buckets: int | None,
) -> Table:
    """Return the table at the first path, using the layout of any existing table in ``paths``."""
    partitioning = DayParts.of_tables(spark, paths, buckets).by("period_start")
    return Table(
        spark, paths[0], schema, partitioning, key=(*entity_keys, "period_start")
    )
