"""Identify past query executions that could have been served from a cached result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambist.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    period_index,
    shift_timestamp,
)
from cambist.operators.generic.spacing import throttle_timestamps
from cambist.operators.validation import get_succeeded_executions
from cambist.sources.scratch import materialize


def simulate_result_reuse(executions: DataFrame, max_age_s: int = 600) -> DataFrame:
    """Replay successful executions against a result cache with a fixed TTL.

    An execution is a cache hit if the same query, in the same account and workgroup, ran uncached
    less than ``max_age_s`` seconds earlier. A cache hit does not refresh the TTL.
    """
    # Hash the query: its text can be long and is only compared for equality from here on.
    cache_key = F.to_json(F.struct("account_id", "workgroup", "query_text"))
    submissions = materialize(
        get_succeeded_executions(executions).select(
            "query_execution_id",
            F.unhex(F.sha2(cache_key, 256)).alias("query"),
            F.col("submitted_at").alias("ts"),
        )
    )
    deduplicated = submissions.groupBy("query", "ts").agg(
        F.min("query_execution_id").alias("served_by")
    )
    cache_misses = deduplicated.join(
        throttle_timestamps(deduplicated, ["query"], max_age_s), ["query", "ts"], "semi"
    )

    # A time slot of max_age_s contains at most one cache miss per query, whose result can serve
    # only that slot and the next. Each execution therefore joins to at most two candidates.
    slot = period_index("ts", max_age_s)
    cache_entries = cache_misses.select(
        "query",
        "served_by",
        F.col("ts").alias("fresh_at"),
        F.explode(F.array(slot, slot + 1)).alias("slot"),
    )
    matched = (
        submissions.withColumn("slot", slot)
        .join(cache_entries, ["query", "slot"])
        .filter(
            (F.col("ts") >= F.col("fresh_at"))
            & (F.col("ts") < shift_timestamp("fresh_at", max_age_s))
        )
    )
    return matched.select(
        "query_execution_id",
        (F.col("served_by") != F.col("query_execution_id")).alias("reused"),
        "served_by",
        (micros_between("fresh_at", "ts") / MICROS_PER_SECOND).alias("age_s"),
    )
