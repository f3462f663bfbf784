"""Count events per key within time ranges, without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambist.functions.times import period_index
from cambist.functions.values import explode_rows
from cambist.operators.generic.joins import splittable_join

_SLOT_S = 300


def count_in_ranges(
    ranges: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each range, count the events with matching keys and a ``ts`` within its inclusive bounds.

    ``ranges`` must have distinct rows with ``range_start <= range_end``, and is read twice. Adds
    ``events``, ``first_event_at`` and ``last_event_at``; the timestamps are null without events.

    Events and range boundaries are merged into one timeline, where a count is the difference of
    two running totals. The cost is therefore linear, regardless of range length or overlap.
    """
    start_boundary = {"ts": "range_start", "closes": F.lit(False)}
    end_boundary = {"ts": "range_end", "closes": F.lit(True)}
    range_struct = F.struct(*ranges.columns).alias("range")
    boundaries = ranges.select(
        *keys, range_struct, explode_rows([start_boundary, end_boundary])
    )
    timeline = (
        events.select(*keys, "ts", F.lit(1).alias("events"))
        .unionByName(boundaries.select(*keys, "ts", F.lit(0).alias("events")))
        .groupBy(*keys, "ts")
        .agg(F.sum("events").alias("events"))
    )

    total = F.col("total")
    total_before = F.col("total") - F.col("events")
    count = F.sum(F.when(F.col("closes"), total).otherwise(-total_before))
    return (
        splittable_join(boundaries, _with_running_stats(timeline, keys), [*keys, "ts"])
        .groupBy("range")
        .agg(
            count.alias("events"),
            F.when(count > 0, F.min("next")).alias("first_event_at"),
            F.when(count > 0, F.max("previous")).alias("last_event_at"),
        )
        .select("range.*", "events", "first_event_at", "last_event_at")
    )


def _with_running_stats(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the running event ``total`` and the ``previous`` and ``next`` event timestamps.

    All three include the current row. They are computed within short time slots and then combined
    with per-slot aggregates, so that a hot key is spread across many tasks.
    """
    slotted = timeline.withColumns(
        {
            "slot": period_index("ts", _SLOT_S),
            "event_at": F.when(F.col("events") > 0, F.col("ts")),
        }
    )
    slots = slotted.groupBy(*keys, "slot").agg(
        F.sum("events").alias("events"),
        F.min("event_at").alias("first"),
        F.max("event_at").alias("last"),
    )
    across_slots = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    earlier_slots = across_slots.orderBy("slot")
    later_slots = across_slots.orderBy(F.desc("slot"))
    cross_slot_stats = slots.select(
        *keys,
        "slot",
        F.coalesce(F.sum("events").over(earlier_slots), F.lit(0)).alias(
            "events_before"
        ),
        F.max("last").over(earlier_slots).alias("last_before"),
        F.min("first").over(later_slots).alias("first_after"),
    )

    within_slot = Window.partitionBy(*keys, "slot").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = within_slot.orderBy("ts")
    desc_window = within_slot.orderBy(F.desc("ts"))
    return slotted.join(cross_slot_stats, [*keys, "slot"]).select(
        *timeline.columns,
        (F.col("events_before") + F.sum("events").over(asc_window)).alias("total"),
        F.coalesce(F.max("event_at").over(asc_window), "last_before").alias("previous"),
        F.coalesce(F.min("event_at").over(desc_window), "first_after").alias("next"),
    )
