"""Helpers for starting streaming queries and merging micro-batches exactly once."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cambist.sources.scratch import materialized
from cambist.sources.tables import Table


def start(
    writer: DataStreamWriter, output_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval like ``"1 minute"``, or ``availableNow`` if none.

    The checkpoint is stored in the output directory, since neither is valid without the other.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = posixpath.join(output_path, "_checkpoint")
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_path: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. The last batch may be replayed on restart."""
    return start(stream.writeStream.foreachBatch(process_batch), output_path, every)


def merge_idempotently(
    table: Table,
    updates: DataFrame,
    batch_id: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch exactly once using a non-idempotent aggregation, such as a sum.

    Each stored row's ``batch_id`` is the last batch merged into it. A retried batch skips the
    keys that it has already updated.
    """

    def with_batch_id(df: DataFrame) -> DataFrame:
        return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

    if table.is_new():
        table.append(with_batch_id(updates))
        return
    with materialized(with_batch_id(updates)) as incoming:
        already_merged = table.read(table.partitions_of(incoming)).filter(
            F.col("batch_id") >= batch_id
        )
        unmerged = incoming.join(already_merged, list(table.key), "left_anti")
        table.merge(unmerged, lambda df: with_batch_id(aggregate(df.drop("batch_id"))))
