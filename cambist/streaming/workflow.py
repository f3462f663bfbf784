"""Streaming detection of overdue steps in the workflow event log."""

import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambist.functions.times import shift_timestamp
from cambist.operators import workflow
from cambist.sources.scratch import materialized
from cambist.sources.tables import DayParts, IdempotentAppendTable, Table
from cambist.streaming.runner import for_each_batch


class StepTables:
    """State tables that :func:`stream_overdue_steps` maintains under its folder.

    ``unmet`` holds every start event with no known on-time end event. Starts are inserted
    immediately, so a stalled run is reported even if it emits no further events. A start is deleted
    once an on-time end is received, however late it arrives. ``ends`` stores the end events so they
    can be matched to starts that arrive out of order.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        unmet_path, ends_path = (
            posixpath.join(folder, name) for name in ("overdue_steps", "step_ends")
        )
        self.parts = DayParts.of_tables(spark, [unmet_path, ends_path], buckets)
        self.unmet = Table(
            spark,
            unmet_path,
            "run_id bigint, seq int, account_id bigint, step string, started_at timestamp, "
            "deadline timestamp",
            self.parts.by("started_at"),
            key=("run_id", "seq", "started_at"),
        )
        self.ends = IdempotentAppendTable(
            spark,
            ends_path,
            "run_id bigint, step string, ts timestamp",
            self.parts.by("ts"),
        )

    def overdue(self, now: datetime) -> DataFrame:
        """Return the starts in ``unmet`` whose deadline has passed."""
        return self.unmet.read().filter(F.col("deadline") < F.lit(now))


def stream_overdue_steps(
    events: DataFrame, folder: str, every: str | None = None, buckets: int | None = None
) -> StreamingQuery:
    """Update :class:`StepTables` incrementally, handling out-of-order and duplicate events."""
    max_limit_s = max(workflow.STEP_LIMITS_S.values())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = StepTables(batch_df.sparkSession, folder, buckets)
        tables.unmet.recover()
        tables.ends.append(workflow.step_ends(batch_df), batch_id)

        # Prune partitions: an event can only match events within one time limit of it.
        time_range = shift_timestamp("ts", -max_limit_s), shift_timestamp(
            "ts", max_limit_s
        )
        partitions = tables.parts.covering(batch_df, *time_range)
        existing_df = tables.unmet.read(partitions)
        starts_df = (
            workflow.get_step_starts(batch_df)
            .withColumn("is_stored", F.lit(False))
            .unionByName(existing_df.withColumn("is_stored", F.lit(True)))
            .groupBy(existing_df.columns)
            .agg(F.bool_or("is_stored").alias("is_stored"))
        )
        flagged_df = workflow.with_ended_in_time(
            starts_df, tables.ends.read(partitions)
        )
        # Delete stored starts that now have an on-time end, and insert new starts that have none.
        with materialized(
            flagged_df.filter(F.col("is_stored") == F.col("ended_in_time"))
        ) as changes_df:
            tables.unmet.upsert(
                changes_df.filter(~F.col("is_stored")), outdated=changes_df
            )

    projected_df = events.select(
        "run_id", "seq", "account_id", "ts", "event_type", "step"
    )
    return for_each_batch(projected_df, process_batch, folder, every)
