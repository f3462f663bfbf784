"""Sessionize each key's events by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambist.functions.times import period_index, shift_timestamp
from cambist.operators.generic.joins import splittable_join


def with_session_start(
    events: DataFrame, keys: Sequence[str], ts_col: str, gap_s: int
) -> DataFrame:
    """Add ``session_start``. A gap of more than ``gap_s`` seconds starts a new session.

    Events in the same ``gap_s``-second slot always share a session, so only each slot's first and
    last timestamps are sorted, however many events a key has. ``events`` is read twice.
    """
    slotted = events.withColumn("_slot", period_index(ts_col, gap_s))
    slots = slotted.groupBy(*keys, "_slot").agg(
        F.min(ts_col).alias("first"), F.max(ts_col).alias("last")
    )
    slot_window = Window.partitionBy(*keys).orderBy("_slot")
    is_same_session = F.col("first") <= shift_timestamp(
        F.lag("last").over(slot_window), gap_s
    )
    opened_at = F.when(is_same_session, None).otherwise(F.col("first"))
    session_starts = slots.withColumn("opened_at", opened_at).select(
        *keys, "_slot", F.max("opened_at").over(slot_window).alias("session_start")
    )
    return splittable_join(slotted, session_starts, [*keys, "_slot"]).drop("_slot")
