"""Parse audit log messages and analyse denied calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambist import presets
from cambist.functions.strict_json import (
    exceeds_parser_limits,
    json_string,
    with_parsed_json,
)
from cambist.functions.times import (
    format_month,
    period_index,
    period_start,
    shift_timestamp,
    utc_day,
)
from cambist.operators import alarms
from cambist.operators.generic.joins import splittable_join
from cambist.operators.generic.ranges import count_in_ranges
from cambist.operators.generic.sessions import with_session_start
from cambist.operators.metrics import with_count_metric
from cambist.sources.audit_files import is_valid_record
from cambist.sources.scratch import materialize

# A call is denied if its error code starts with DENIED_PREFIX or equals UNAUTHORIZED.
DENIED_PREFIX = "AccessDenied"
UNAUTHORIZED = "UnauthorizedOperation"

# Maps each extracted column to its JSON path in the message.
MESSAGE_FIELDS = {
    "principal": "userIdentity.principalId",
    "action": "eventName",
    "address": "sourceIPAddress",
    "error_code": "errorCode",
}
_MESSAGE_TYPE = (
    "struct<userIdentity: struct<principalId: variant>, eventName: variant, "
    "sourceIPAddress: variant, errorCode: variant>"
)


def parse_messages(log: DataFrame) -> DataFrame:
    """Add the :data:`MESSAGE_FIELDS`, each null unless it is a JSON string, and two flags.

    ``is_readable`` is true if the message is exactly one JSON object. ``is_success`` is true if
    the message is readable and has no error code.
    """
    is_readable = F.isnotnull("_json")
    error_code = F.col("_json.errorCode")
    return with_parsed_json(log, "message", "_json", _MESSAGE_TYPE).select(
        *log.columns,
        *(
            json_string(f"_json.{path}").alias(name)
            for name, path in MESSAGE_FIELDS.items()
        ),
        is_readable.alias("is_readable"),
        (is_readable & (error_code.isNull() | F.is_variant_null(error_code))).alias(
            "is_success"
        ),
    )


def is_denial() -> Column:
    """Check whether a parsed call was denied. Matching is case- and whitespace-sensitive."""
    return F.col("error_code").startswith(DENIED_PREFIX) | (
        F.col("error_code") == UNAUTHORIZED
    )


def filter_unauthorized(log: DataFrame) -> DataFrame:
    """Return parsed denied calls, without deduplicating redelivered records.

    Only messages containing a denial code, or a Unicode escape that could encode one, are parsed.
    """
    message = F.col("message")
    candidates = log.filter(
        message.contains(DENIED_PREFIX)
        | message.contains(UNAUTHORIZED)
        | message.contains("\\u")
    )
    return parse_messages(candidates).filter(is_denial())


def filter_denied_or_unreadable(log: DataFrame) -> DataFrame:
    """Return denied calls and unreadable rows that could be denials, with a ``reason`` column.

    The reason is ``not_a_record`` for a row without an account or timestamp, ``no_message``,
    ``over_parser_limit`` or ``not_a_json_object``. It is null for a denied call.
    """
    reason = (
        F.when(~is_valid_record(), "not_a_record")
        .when(F.col("is_readable"), F.lit(None))
        .when(F.isnull("message"), "no_message")
        .when(exceeds_parser_limits("message"), "over_parser_limit")
        .otherwise("not_a_json_object")
    )
    classified = parse_messages(log).withColumn("reason", reason)
    return classified.filter(F.isnotnull("reason") | is_denial()).select(
        *log.columns, "reason"
    )


def log_to_metric(log: DataFrame) -> DataFrame:
    """Emit a metric point of value 1 per denied call. Empty periods are not zero-filled."""
    return with_count_metric(filter_unauthorized(log), presets.DENIED_CALLS, F.lit(1))


def unauthorized_alerts(
    log: DataFrame, alarm: presets.Alarm = presets.UNAUTHORIZED_CALLS_ALARM
) -> DataFrame:
    """Return one row each time an account's denied calls put ``alarm`` into its alarm state."""
    period_counts = (
        log_to_metric(log)
        .groupBy("account_id", period_index("ts", alarm.period_s).alias("period"))
        .agg(F.count("*").alias("value"))
        .withColumns(alarm.columns())
        .repartition("account_id")
    )
    alerts = alarms.build_state_timeline(period_counts, ["account_id"]).filter("raised")
    return alerts.select(
        "account_id",
        period_start("period", alarm.period_s).alias("period_start"),
        F.col("value").alias("calls"),
        F.col("window_total").alias("window_calls"),
    )


def top_denied_principals(log: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` principals with the most denials in each account."""
    denials = _deduplicate_records(filter_unauthorized(log), "principal", "action")
    principals = (
        denials.fillna({"principal": "unknown"})
        .groupBy("account_id", "principal")
        .agg(
            F.count("*").alias("denials"),
            F.count_distinct("action").alias("actions"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    rank_window = Window.partitionBy("account_id").orderBy(
        F.desc("denials"), "principal"
    )
    position = F.row_number().over(rank_window).alias("position")
    ranked = principals.select("account_id", position, *principals.columns[1:])
    return ranked.filter(F.col("position") <= top_n)


def denial_bursts(log: DataFrame, gap_s: int = 300, min_denials: int = 5) -> DataFrame:
    """Find bursts of denials per source address. A burst across many accounts suggests probing."""
    denials_with_address = filter_unauthorized(log).filter(F.isnotnull("address"))
    denials = materialize(
        _deduplicate_records(denials_with_address, "address", "action")
    )
    return (
        with_session_start(denials, ["address"], "ts", gap_s)
        .groupBy("address", F.col("session_start").alias("started_at"))
        .agg(
            F.max("ts").alias("ended_at"),
            F.count("*").alias("denials"),
            F.count_distinct("account_id").alias("accounts"),
            F.count_distinct("action").alias("actions"),
        )
        .filter(F.col("denials") >= min_denials)
    )


def denied_then_allowed(
    log: DataFrame, within_s: int = 3600, min_denials: int = 3
) -> DataFrame:
    """Find calls that succeeded soon after the same caller was repeatedly denied that action."""
    keys = ["account_id", "principal", "action"]
    allowed_or_denied = (
        parse_messages(log)
        .dropna(subset=keys)
        .filter(F.col("is_success") | is_denial())
    )
    calls = materialize(
        allowed_or_denied.select("record_id", *keys, "ts", "is_success")
    )

    denials = calls.filter(~F.col("is_success")).distinct()
    # Prefilter to successes with enough denials across their time bucket and the previous one.
    bucket = period_index("ts", within_s)
    by_bucket = denials.withColumn(
        "slot", F.explode(F.array(bucket, bucket + 1))
    ).groupBy(*keys, "slot")
    candidate_buckets = by_bucket.count().filter(F.col("count") >= min_denials)
    successes = calls.filter("is_success").withColumn("slot", bucket)
    successes = splittable_join(
        successes, candidate_buckets, [*keys, "slot"], "left_semi"
    )
    successes = materialize(successes.select("record_id", *keys, "ts").distinct())

    lookback = {
        "range_start": shift_timestamp("ts", -within_s),
        "range_end": shift_timestamp("ts", micros=-1),
    }
    denial_counts = count_in_ranges(successes.withColumns(lookback), denials, keys)
    return denial_counts.filter(F.col("events") >= min_denials).select(
        "record_id",
        *keys,
        "ts",
        F.col("events").alias("denials"),
        F.col("last_event_at").alias("last_denied_at"),
    )


def denials_during_runs(
    runs: DataFrame, log: DataFrame, lookback_s: int = 300
) -> DataFrame:
    """Count an account's denials from ``lookback_s`` before ``started_at`` until ``failed_at``."""
    denials = materialize(_deduplicate_records(filter_unauthorized(log)))
    bounds = {
        "range_start": shift_timestamp("started_at", -lookback_s),
        "range_end": F.col("failed_at"),
    }
    return count_in_ranges(runs.withColumns(bounds), denials, ["account_id"]).select(
        *runs.columns,
        F.col("events").alias("denials"),
        F.col("first_event_at").alias("first_denied_at"),
    )


def distinct_callers(log: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct principals and addresses per account and month; null keys mark totals.

    One HyperLogLog sketch is built per account and month, then merged for the totals. The
    standard error is about ``1 / sqrt(2 ** precision)``.
    """
    source_cols = {"principals": "principal", "addresses": "address"}

    def build_sketch(name: str) -> Column:
        # Hash first, because the sketch would otherwise ignore empty strings.
        return F.hll_sketch_agg(F.when(F.isnotnull(name), F.xxhash64(name)), precision)

    sketches = (
        parse_messages(log)
        .filter("is_readable")
        .groupBy("account_id", format_month(utc_day("ts")).alias("month"))
        .agg(
            *(
                build_sketch(name).alias(output_col)
                for output_col, name in source_cols.items()
            )
        )
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in source_cols
    )
    return sketches.cube("account_id", "month").agg(*estimates)


def heavy_denied_addresses(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find addresses with at least ``min_share`` of all denied calls, with estimated counts.

    A single pass builds a fixed-size frequent-items sketch per task, avoiding a shuffle by address.
    The count error is below ``min_share / 10`` of the calls. A cutoff of ``0.75 * min_share``
    therefore reports every address that reaches ``min_share`` and none below half of it.
    """
    cutoff = 0.75 * min_share
    top_k = F.lit(int(2 / cutoff) + 1)
    max_tracked = F.lit(int(50 / min_share))
    summary = (
        filter_unauthorized(log)
        .filter(F.isnotnull("address"))
        .agg(
            F.call_function("approx_top_k", F.col("address"), top_k, max_tracked).alias(
                "top"
            ),
            F.count("*").alias("all_denials"),
        )
    )
    candidates = summary.select(
        F.inline("top").alias("address", "denials"), "all_denials"
    )
    return candidates.filter(F.col("denials") >= cutoff * F.col("all_denials"))


def _deduplicate_records(calls: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per record, assuming rows with the same ``record_id`` are exact duplicates."""
    return calls.select("record_id", "account_id", "ts", *extra_cols).distinct()
