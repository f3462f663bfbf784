"""Alarm evaluation over a stream of metric points.

A rule's state transition in a given period depends only on its sums over an ``n``-period lookback.
Each micro-batch therefore appends its sums to a table and re-evaluates only the affected period
range of each rule, using the same code as the batch jobs.
"""

import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambist.functions.times import shift_timestamp
from cambist.operators import alarms
from cambist.operators.generic.shuffles import repartition_by_size
from cambist.operators.watchers import ALLOWED_LATENESS_S, period_start_time
from cambist.sources.scratch import materialized
from cambist.sources.tables import (
    DayParts,
    IdempotentAppendTable,
    Table,
    resolve_bucket_count,
    partition_by_hash,
)
from cambist.streaming.runner import for_each_batch


class AlarmTables:
    """The state and output tables maintained by :func:`stream_alarms`.

    ``transitions`` has one row per state change. The recovery that missing data would trigger is
    written in advance, so it needs no further input, and is retracted if more points arrive.
    Points received after a row's ``settles_at`` can no longer change it.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        sums_path, first_periods_path = (
            posixpath.join(folder, name) for name in ("sums", "first_periods")
        )
        self.parts = DayParts.of_table(spark, sums_path, buckets)
        self.transitions = Table(
            spark,
            posixpath.join(folder, "transitions"),
            "rule_id bigint, period_start timestamp, previous_state string, state string, "
            "settles_at timestamp",
            self.parts.by("period_start"),
            key=("rule_id", "period_start"),
        )
        self.sums = IdempotentAppendTable(
            spark,
            sums_path,
            "rule_id bigint, period bigint, value double",
            self.parts.by("period_start"),
        )
        self.first_periods = Table(
            spark,
            first_periods_path,
            "rule_id bigint, first_period bigint",
            partition_by_hash(
                "rule_id",
                buckets=resolve_bucket_count(spark, first_periods_path, buckets),
            ),
            key=("rule_id",),
        )

    def take_in(
        self, points: DataFrame, batch_id: int, rules: DataFrame, allowed_delay_s: int
    ) -> set[str]:
        """Process a micro-batch idempotently and return the affected partitions."""
        self.first_periods.recover()
        self.transitions.recover()
        with materialized(
            alarms.sum_by_rule_period(points, rules, allowed_delay_s)
        ) as sums:
            self.sums.append(
                sums.withColumn("period_start", period_start_time("period")), batch_id
            )
            with materialized(
                _get_affected_period_ranges(sums, self.first_periods.read())
            ) as period_ranges:
                partitions = _recompute_transitions(
                    period_ranges, self, allowed_delay_s
                )
                # Update this last, so that a retried batch computes the same period ranges.
                self.first_periods.upsert(period_ranges.filter("starts_earlier"))
        return partitions

    def settled(self, as_of: datetime) -> DataFrame:
        """Return the transitions that are final once all points received by ``as_of`` are read."""
        return self.transitions.read().filter(F.col("settles_at") < F.lit(as_of))


def stream_alarms(
    points: DataFrame,
    rules: DataFrame,
    folder: str,
    allowed_delay_s: int = ALLOWED_LATENESS_S,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Update :class:`AlarmTables` from the points received within the allowed lateness.

    Sums are keyed by ``rule_id``, so a rule needs a new ID if its series or period changes.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tables = AlarmTables(batch.sparkSession, folder, buckets)
        tables.take_in(batch, batch_id, rules, allowed_delay_s)

    return for_each_batch(points, process_batch, folder, every)


def _get_affected_period_ranges(sums: DataFrame, first_periods: DataFrame) -> DataFrame:
    """Return each rule's inclusive period range (``since``, ``through``) affected by new sums."""
    period_ranges = (
        sums.groupBy(*alarms.RULE_COLUMNS)
        .agg(F.min("period").alias("since"), F.max("period").alias("latest"))
        .join(
            first_periods.withColumnRenamed("first_period", "known_first"),
            "rule_id",
            "left",
        )
    )
    starts_earlier = F.isnull("known_first") | (F.col("since") < F.col("known_first"))
    # Include the former first period, because its previous state changes.
    range_end = F.greatest(
        F.col("latest") + F.col("n"), F.when(starts_earlier, F.col("known_first"))
    )
    return period_ranges.select(
        *alarms.RULE_COLUMNS,
        F.least("since", "known_first").alias("first_period"),
        starts_earlier.alias("starts_earlier"),
        "since",
        range_end.alias("through"),
    )


def _recompute_transitions(
    period_ranges: DataFrame, tables: AlarmTables, allowed_delay_s: int
) -> set[str]:
    """Replace the transitions in the period ranges with ones recomputed from the stored sums."""
    period = F.col("period")
    range_start = F.col("since")
    range_end = F.col("through")
    lookback_start = range_start - F.col("n")
    partitions = tables.parts.covering(
        period_ranges, period_start_time(lookback_start), period_start_time(range_end)
    )
    sums = (
        tables.sums.read(partitions)
        # Stored sums have only three numeric columns; the same tasks join on all the range columns.
        .transform(repartition_by_size, "rule_id", widening=4)
        .join(period_ranges, "rule_id")
        .filter(period.between(lookback_start, range_end))
        .groupBy(*period_ranges.columns, period)
        .agg(F.sum("value").alias("value"))
    )
    recomputed = (
        alarms.transitions(sums)
        .filter(period.between(range_start, range_end))
        .withColumn("period_start", period_start_time(period))
        .withColumn(
            "settles_at",
            shift_timestamp(period_start_time(period + 1), allowed_delay_s),
        )
    )
    existing = tables.transitions.read(partitions).join(period_ranges, "rule_id")
    outdated = existing.filter(
        F.col("period_start").between(
            period_start_time(range_start), period_start_time(range_end)
        )
    )
    tables.transitions.exchange(outdated, recomputed)
    return partitions
