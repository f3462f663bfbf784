"""Run outcomes and step durations from the workflow execution log.

Events may be missing, duplicated or out of order. Events with the same ``run_id`` and ``seq`` are
duplicates, and every aggregation here gives the same result with or without them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambist.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    period_index,
    shift_timestamp,
    utc_day,
)
from cambist.functions.values import explode_rows, sum_if
from cambist.operators.generic.joins import splittable_join
from cambist.operators.generic.percentiles import exact_percentiles
from cambist.operators.validation import get_succeeded_executions
from cambist.sources.scratch import materialize

# The time limit of each step, in seconds.
STEP_LIMITS_S = {"ingest": 30, "transform": 180, "query": 90, "validate": 30}


def is_event(*event_types: str) -> Column:
    """Return whether ``event_type`` is one of the given types."""
    return F.col("event_type").isin(*event_types)


def step_limit_s() -> Column:
    """Return the time limit in seconds for a row's ``step``, or null if it has none."""
    limits = F.map_from_arrays(
        F.lit(list(STEP_LIMITS_S)), F.lit(list(STEP_LIMITS_S.values()))
    )
    return F.try_element_at(limits, "step")


def summarize_run_outcomes(events: DataFrame, executions: DataFrame) -> DataFrame:
    """Return one row per run with its outcome, failed step and empty-result flag."""

    def latest_value(col_name: str, condition: Column) -> Column:
        return F.max_by(col_name, F.when(condition, F.col("seq")))

    runs = events.groupBy("account_id", "run_id").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("last_event_at"),
        latest_value("event_type", is_event("RunSucceeded", "RunFailed")).alias(
            "event_type"
        ),
        latest_value("step", is_event("StepFailed", "StepTimedOut")).alias(
            "failed_step"
        ),
        latest_value("query_execution_id", F.isnotnull("query_execution_id")).alias(
            "query_execution_id"
        ),
    )
    outcome = (
        F.when(is_event("RunSucceeded"), "succeeded")
        .when(is_event("RunFailed"), "failed")
        .otherwise("unfinished")
    )
    query_results = get_succeeded_executions(executions).select(
        "query_execution_id", "is_empty"
    )
    # The join key is skewed: it is null for every run that never reached the query step.
    return splittable_join(runs, query_results, ["query_execution_id"], "left").select(
        "account_id",
        "run_id",
        "started_at",
        "last_event_at",
        outcome.alias("outcome"),
        "failed_step",
        F.col("is_empty").alias("empty_result"),
    )


def failed_runs(events: DataFrame) -> DataFrame:
    """Return failed runs with their first-event and failure timestamps."""
    runs = events.groupBy("account_id", "run_id").agg(
        F.min("ts").alias("started_at"),
        F.max(F.when(is_event("RunFailed"), F.col("ts"))).alias("failed_at"),
    )
    return runs.filter(F.isnotnull("failed_at"))


def find_missed_days(events: DataFrame) -> DataFrame:
    """Return the date ranges in which an account's daily pipeline had no successful run.

    Daily runs are expected from an account's first event to the log's last day. ``failed_runs``
    distinguishes a failing pipeline from one that never started, which failure alarms cannot detect.
    """
    day = F.col("day")
    daily_status = (
        events.groupBy("account_id", utc_day("ts").alias("day"))
        .agg(
            F.bool_or(is_event("RunSucceeded")).alias("succeeded"),
            F.count_distinct(F.when(is_event("RunFailed"), F.col("run_id"))).alias(
                "failed_runs"
            ),
        )
        .withColumn(
            "stretch",
            F.count_if("succeeded").over(Window.partitionBy("account_id").orderBy(day)),
        )
    )
    # Gaps and islands: each ``stretch`` starts on a successful day (or the account's first day)
    # and ends the day before the next success.
    islands = daily_status.groupBy("account_id", "stretch").agg(
        F.min(day).alias("opened_on"),
        sum_if(~F.col("succeeded"), "failed_runs").alias("failed_runs"),
    )
    next_success = F.lead("opened_on").over(
        Window.partitionBy("account_id").orderBy("stretch")
    )
    last_log_day = events.agg(F.max(utc_day("ts"))).scalar()
    date_ranges = islands.withColumn("next_success", next_success).select(
        "account_id",
        F.date_add("opened_on", (F.col("stretch") > 0).cast("int")).alias("first_day"),
        F.coalesce(F.date_sub("next_success", 1), last_log_day).alias("last_day"),
        "failed_runs",
        F.isnull("next_success").alias("ongoing"),
    )
    gaps = date_ranges.withColumn("days", F.datediff("last_day", "first_day") + 1)
    return gaps.filter(F.col("days") > 0)


def get_step_attempts(events: DataFrame) -> DataFrame:
    """Return one row per step attempt with ``started_at``, its end ``event_type`` and ``ended_at``.

    An end event immediately follows its start event in the run. Keying both by the start's ``seq``
    pairs them in a single aggregation, avoiding a join or a per-run sort.
    """
    is_start = is_event("StepStarted")
    is_end = is_event("StepSucceeded", "StepFailed", "StepTimedOut")
    start_seq = F.col("seq").cast("bigint") - is_end.cast("int")
    attempts = (
        events.filter(F.col("step").isin(*STEP_LIMITS_S) & (is_start | is_end))
        .groupBy("run_id", "step", start_seq.alias("seq"))
        .agg(
            F.min(F.when(is_start, F.col("ts"))).alias("started_at"),
            F.min(F.when(is_end, F.col("event_type"))).alias("event_type"),
            F.min(F.when(is_end, F.col("ts"))).alias("ended_at"),
        )
    )
    return attempts.filter(F.isnotnull("started_at"))


def summarize_step_durations(
    events: DataFrame, near_limit_percent: int = 80
) -> DataFrame:
    """Return outcome counts and duration percentiles (successful attempts only) per step and day."""
    group_keys = ["step", "day"]
    is_success = is_event("StepSucceeded")
    duration_micros = F.when(is_success, micros_between("started_at", "ended_at"))
    histogram = materialize(
        get_step_attempts(events)
        .groupBy(
            "step",
            utc_day("started_at").alias("day"),
            "event_type",
            duration_micros.alias("micros"),
        )
        .count()
    )
    near_limit_micros = step_limit_s() * (MICROS_PER_SECOND * near_limit_percent // 100)
    counts = histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("attempts"),
        sum_if(is_event("StepFailed"), "count").alias("failed"),
        sum_if(is_event("StepTimedOut"), "count").alias("timed_out"),
        sum_if(F.isnull("event_type"), "count").alias("unfinished"),
        sum_if(F.col("micros") > near_limit_micros, "count").alias("near_limit"),
    )
    percentile_levels = {"p50_s": 50, "p95_s": 95}
    percentiles = exact_percentiles(
        histogram.filter(is_success), group_keys, "micros", percentile_levels
    )
    percentile_cols = (
        (F.col(name) / MICROS_PER_SECOND).alias(name) for name in percentile_levels
    )
    return counts.join(percentiles, group_keys, "left").select(
        *group_keys,
        "attempts",
        "failed",
        "timed_out",
        "unfinished",
        *percentile_cols,
        "near_limit"
    )


def get_step_starts(events: DataFrame) -> DataFrame:
    """Return the start events of time-limited steps, each with its ``deadline``."""
    return events.filter(
        is_event("StepStarted") & F.col("step").isin(*STEP_LIMITS_S)
    ).select(
        "run_id",
        "seq",
        "account_id",
        "step",
        F.col("ts").alias("started_at"),
        shift_timestamp("ts", step_limit_s()).alias("deadline"),
    )


def step_ends(events: DataFrame) -> DataFrame:
    """Return the success and failure timestamps of time-limited steps, excluding timeouts."""
    is_end = is_event("StepSucceeded", "StepFailed") & F.col("step").isin(
        *STEP_LIMITS_S
    )
    return events.filter(is_end).select("run_id", "step", "ts")


def with_ended_in_time(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Add ``ended_in_time``: whether the same run and step ended between start and deadline.

    Timestamps are bucketed into slots the length of the time limit. Each start only needs to be
    compared with the last end in its own slot and the first end in the next slot, regardless of
    how many times the step ran.
    """
    slot = period_index("ts", step_limit_s())
    ts = F.col("ts")
    null_value = F.lit(None)
    join_keys = ["run_id", "step", "slot"]
    slot_rows = [
        {"slot": slot, "same": ts, "next": null_value},
        {"slot": slot - 1, "same": null_value, "next": ts},
    ]
    candidate_ends = (
        ends.select("run_id", "step", explode_rows(slot_rows))
        .groupBy(*join_keys)
        .agg(F.max("same").alias("same"), F.min("next").alias("next"))
    )
    ended_in_time = (F.col("same") >= F.col("started_at")) | (
        F.col("next") <= F.col("deadline")
    )
    return (
        starts.withColumn("slot", period_index("started_at", step_limit_s()))
        .transform(splittable_join, candidate_ends, join_keys, "left")
        .select(*starts.columns, ended_in_time.eqNullSafe(True).alias("ended_in_time"))
    )
