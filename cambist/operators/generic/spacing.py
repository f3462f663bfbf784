"""Throttle each key's events to a minimum interval, selecting greedily from the earliest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist.functions.times import shift_timestamp
from cambist.functions.values import explode_rows
from cambist.operators.generic.joins import splittable_join
from cambist.operators.generic.ranges import count_in_ranges
from cambist.operators.generic.sessions import with_session_start
from cambist.sources.scratch import materialize


def throttle_timestamps(
    events: DataFrame, keys: Sequence[str], gap_s: int, max_in_memory: int = 4096
) -> DataFrame:
    """Keep each key's first ``ts``, then each one at least ``gap_s`` after the last one kept.

    ``events`` must have distinct rows of ``keys`` and ``ts``, and is read several times.

    Each selection depends on the previous one, but sessions are independent. A session of up to
    ``max_in_memory`` timestamps is processed as an array. Larger sessions are resolved with joins,
    so that no task has to hold one in full.
    """
    session_keys = [*keys, "session_start"]
    sessionized = materialize(
        with_session_start(events.select(*keys, "ts"), keys, "ts", gap_s)
    )
    oversized = (
        sessionized.groupBy(*session_keys)
        .count()
        .filter(F.col("count") > max_in_memory)
    )
    if oversized.isEmpty():
        return _throttle_in_memory(sessionized, session_keys, gap_s).drop(
            "session_start"
        )
    throttled_small = _throttle_in_memory(
        splittable_join(sessionized, oversized, session_keys, "left_anti"),
        session_keys,
        gap_s,
    )
    large_sessions = materialize(
        splittable_join(sessionized, oversized, session_keys, "left_semi")
    )
    throttled_large = _throttle_by_pointer_jumping(large_sessions, session_keys, gap_s)
    return throttled_small.unionByName(throttled_large).drop("session_start")


def _throttle_in_memory(
    events: DataFrame, session_keys: list[str], gap_s: int
) -> DataFrame:
    def append_if_gap_elapsed(acc: Column, ts: Column) -> Column:
        gap_elapsed = ts >= shift_timestamp(F.element_at(acc, -1), gap_s)
        return F.when(gap_elapsed, F.concat(acc, F.array(ts))).otherwise(acc)

    sessions = events.groupBy(*session_keys).agg(
        F.sort_array(F.collect_list("ts")).alias("times")
    )
    retained_times = F.aggregate("times", F.slice("times", 1, 1), append_if_gap_elapsed)
    return sessions.select(*session_keys, F.explode(retained_times).alias("ts"))


def _throttle_by_pointer_jumping(
    events: DataFrame, session_keys: list[str], gap_s: int
) -> DataFrame:
    """Throttle by pointer jumping, which finds a chain of n retained events in log2(n) iterations.

    Each event points to the one that would be retained next if it were retained itself. In each
    iteration, retained events mark their targets and every pointer doubles its jump distance.
    """
    # Events in a session are at most one gap apart, so the successor is at most two gaps away.
    search_range = {
        "range_start": shift_timestamp("ts", gap_s),
        "range_end": shift_timestamp("ts", 2 * gap_s),
    }
    pointers = materialize(
        count_in_ranges(events.withColumns(search_range), events, session_keys).select(
            *session_keys,
            "ts",
            F.col("first_event_at").alias("next"),
            (F.col("ts") == F.col("session_start")).alias("kept"),
        )
    )
    while not pointers.filter(F.col("kept") & F.isnotnull("next")).isEmpty():
        successors = pointers.select(
            *session_keys, F.col("ts").alias("next"), F.col("next").alias("far")
        )
        source_update = {"at": "ts", "to": "far", "marked": "kept"}
        target_update = {
            "at": "next",
            "to": F.lit(None).cast("timestamp"),
            "marked": "kept",
        }
        updates = pointers.join(successors, [*session_keys, "next"]).select(
            *session_keys, explode_rows([source_update, target_update])
        )
        pointers = materialize(
            updates.toDF(*pointers.columns)
            .unionByName(pointers.filter(F.isnull("next")))
            .groupBy(*session_keys, "ts")
            .agg(F.max("next").alias("next"), F.bool_or("kept").alias("kept"))
        )
    return pointers.filter("kept").select(*session_keys, "ts")
