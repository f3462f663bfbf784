"""Alarm evaluation: a rule is in alarm when at least ``m`` of its last ``n`` period sums breach.

A sum breaches if it is strictly above the threshold; a period with no data points never breaches.
A null ``m`` defaults to ``n``, requiring consecutive breaches. When not in alarm, the state is
``INSUFFICIENT_DATA`` if none of the ``n`` periods has data and the rule has no ``treat_missing``
policy, and ``OK`` otherwise.

Most series are sparse, so no dense grid of periods is built. The state can only change when a sum
enters or leaves the sliding window of ``n`` periods, so only those periods are evaluated. The cost
therefore scales with the number of sums, regardless of ``n`` or the length of the history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cambist.functions.times import DAY_S
from cambist.functions.values import ceil_div, floor_div, explode_rows
from cambist.operators.generic.sessions import with_session_start
from cambist.operators.generic.shuffles import repartition_by_size
from cambist.operators.watchers import period_start_time, watched_values
from cambist.sources.scratch import materialize

ALARM = "ALARM"
OK = "OK"
INSUFFICIENT_DATA = "INSUFFICIENT_DATA"

RULE_COLUMNS = ("rule_id", "period_s", "n", "m", "threshold", "treat_missing")


def sum_by_rule_period(
    points: DataFrame, rules: DataFrame, allowed_delay_s: int | None = None
) -> DataFrame:
    """Sum data points by rule and period, returning the rule columns, ``period`` and ``value``.

    The result is the ``sums`` input to the other functions in this module. It has one row per rule
    and period with data, and is partitioned by rule so that downstream windows and aggregations
    reuse the partitioning.
    """
    partitioned = repartition_by_size(
        watched_values(points, rules, allowed_delay_s), "rule_id"
    )
    return partitioned.groupBy(*RULE_COLUMNS, "period").agg(
        F.sum("value").alias("value")
    )


def missing_data_state() -> Column:
    """Return a rule's state when none of its last ``n`` periods has data."""
    return F.when(F.isnull("treat_missing"), INSUFFICIENT_DATA).otherwise(OK)


def build_state_timeline(
    sums: DataFrame, key: Sequence[str] = ("rule_id",)
) -> DataFrame:
    """Return one row per rule and period in which the rule's state can change.

    ``key`` lists the columns that identify a rule. The following columns are added to ``sums``:

    * ``breaching``, ``reporting`` and ``window_total``: the number of breaching periods, the number
      of periods with data, and the total value over the last ``n`` periods;
    * ``state``: valid up to the period ``until`` (exclusive), or indefinitely if that is null;
    * ``raised``: whether the rule enters alarm in this period.
    """
    period = F.col("period")
    value = F.col("value")
    sign = F.col("sign")
    entry_event = {"period": period, "sign": F.lit(1)}
    exit_event = {"period": period + F.col("n"), "sign": F.lit(-1)}
    events = sums.select(
        *sums.drop("period").columns, explode_rows([entry_event, exit_event])
    )

    event_window = Window.partitionBy(*key).orderBy(period, sign)
    running_window = event_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = events.withColumns(
        {
            "breaching": F.sum(sign * _is_breaching().cast("int"))
            .over(running_window)
            .cast("int"),
            "reporting": F.sum(sign).over(running_window),
            "window_total": F.sum(sign * value).over(running_window),
            "until": F.lead(period).over(event_window),
        }
    )
    # If an exit and an entry share a period, only the totals after both events are valid.
    period_totals = running_totals.filter(~period.eqNullSafe(F.col("until")))

    in_alarm = F.col("breaching") >= F.coalesce("m", "n")
    state = (
        F.when(in_alarm, ALARM)
        .when(F.col("reporting") > 0, OK)
        .otherwise(missing_data_state())
    )
    return period_totals.withColumns(
        {
            "value": F.when(sign > 0, value),
            "state": state,
            "raised": in_alarm
            & ~F.lag(in_alarm, default=False).over(_period_window(key)),
        }
    ).drop("sign")


def alerts(sums: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row each time a rule enters alarm, but none when it stays in alarm or recovers."""
    return _find_alarm_triggers(sums, rules).select(
        "rule_id",
        period_start_time("period"),
        "account_id",
        "rule_name",
        "value",
        "breaching",
    )


def states(sums: DataFrame) -> DataFrame:
    """Return each rule's breach status and state for every period with data and the next ``n``."""
    period = F.col("period")
    extra_periods = F.when(
        F.col("reporting") > 0, F.col("until") - period - 1
    ).otherwise(0)
    periods = (
        build_state_timeline(sums)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), extra_periods)))
        .withColumn("value", F.when(F.col("offset") == 0, F.col("value")))
    )
    status = (
        F.when(F.isnull("value"), "missing")
        .when(_is_breaching(), "breaching")
        .otherwise("not_breaching")
    )
    return periods.select(
        "rule_id",
        period_start_time(period + F.col("offset")),
        "value",
        status.alias("mark"),
        "state",
    )


def transitions(sums: DataFrame) -> DataFrame:
    """Return the state changes from :func:`build_state_timeline`, adding ``previous_state``.

    ``sums`` may cover only part of a rule's history, so it must include a ``first_period`` column
    marking the start of the full history. Before that period the state is ``INSUFFICIENT_DATA``.
    """
    previous_state = F.when(
        F.col("period") == F.col("first_period"), INSUFFICIENT_DATA
    ).otherwise(F.coalesce(F.lag("state").over(_period_window()), missing_data_state()))
    timeline = build_state_timeline(sums).withColumn("previous_state", previous_state)
    return timeline.filter(F.col("previous_state") != F.col("state"))


def daily_period_counts(sums: DataFrame) -> DataFrame:
    """Count each rule's breaching, non-breaching and missing periods by the day they start.

    A rule's periods range from its first period with data to its last. Missing periods are counted
    arithmetically, without generating a row for each.
    """
    day, period_s = F.col("day"), F.col("period_s")
    active_days = sums.groupBy(
        "rule_id",
        "period_s",
        floor_div(F.col("period") * period_s, DAY_S).alias("active_day"),
    ).agg(
        F.count_if(_is_breaching()).alias("breaching"),
        F.count_if(~_is_breaching()).alias("not_breaching"),
        F.min("period").alias("first"),
        F.max("period").alias("last"),
    )
    rule_window = Window.partitionBy("rule_id")
    gap_end_day = F.lead("active_day").over(rule_window.orderBy("active_day")) - 1
    all_days = active_days.withColumns(
        {
            "first": F.min("first").over(rule_window),
            "last": F.max("last").over(rule_window),
            "until_day": F.coalesce(gap_end_day, "active_day"),
        }
    ).withColumn("day", F.explode(F.sequence("active_day", "until_day")))

    first_period = F.greatest("first", ceil_div(day * DAY_S, period_s))
    last_period = F.least("last", ceil_div((day + 1) * DAY_S, period_s) - 1)
    breaching, not_breaching = (
        F.when(day == F.col("active_day"), F.col(name)).otherwise(0)
        for name in ("breaching", "not_breaching")
    )
    return all_days.filter(first_period <= last_period).select(
        "rule_id",
        F.date_from_unix_date(day.cast("int")).alias("day"),
        breaching.alias("breaching"),
        not_breaching.alias("not_breaching"),
        (last_period - first_period + 1 - breaching - not_breaching).alias("missing"),
    )


def find_alarm_episodes(sums: DataFrame) -> DataFrame:
    """Return each contiguous alarm episode with its duration, peak sum and the gap before it."""
    episodes = (
        build_state_timeline(sums)
        .withColumn("episode", F.count_if("raised").over(_period_window()))
        .filter(F.col("state") == ALARM)
        .groupBy("rule_id", "period_s", "episode")
        .agg(
            F.min("period").alias("period"),
            F.max("until").alias("until"),
            F.max("value").alias("peak_value"),
        )
    )
    gap_periods = F.col("period") - F.lag("until").over(_period_window())
    return episodes.select(
        "rule_id",
        period_start_time("period").alias("started_at"),
        period_start_time("until").alias("ended_at"),
        (F.col("until") - F.col("period")).alias("periods"),
        "peak_value",
        (gap_periods * F.col("period_s")).alias("calm_before_s"),
    )


def group_incidents(sums: DataFrame, rules: DataFrame, gap_s: int = 900) -> DataFrame:
    """Sessionize each account's alerts into incidents, allowing gaps of up to ``gap_s`` seconds.

    An alert fires at the end of the period that triggers it.
    """
    fired_at = period_start_time(F.col("period") + 1).alias("fired_at")
    fired_alerts = materialize(
        _find_alarm_triggers(sums, rules).select("account_id", "rule_id", fired_at)
    )
    return (
        with_session_start(fired_alerts, ["account_id"], "fired_at", gap_s)
        .groupBy("account_id", F.col("session_start").alias("first_alert_at"))
        .agg(
            F.max("fired_at").alias("last_alert_at"),
            F.count("*").alias("alerts"),
            F.count_distinct("rule_id").alias("rules"),
            F.min(F.struct("fired_at", "rule_id"))["rule_id"].alias("first_rule_id"),
        )
    )


def threshold_backtest(
    sums: DataFrame, rules: DataFrame, uplifts: Sequence[int] = (0, 1, 2, 5)
) -> DataFrame:
    """Count the alarm periods and alerts each rule would have produced at higher thresholds.

    Each unit of uplift adds ``max(1, threshold)`` to the rule's threshold.
    """

    def with_uplifts(df: DataFrame) -> DataFrame:
        step = F.greatest(F.lit(1.0), "threshold")
        adjusted_threshold = F.col("threshold") + F.col("uplift") * step
        variants = df.withColumn("uplift", F.explode(F.lit(list(uplifts))))
        return variants.withColumn("threshold", adjusted_threshold)

    key = ["rule_id", "uplift"]
    duration = F.col("until") - F.col("period")
    alarm_stats = (
        build_state_timeline(with_uplifts(sums).filter(_is_breaching()), key)
        .filter(F.col("state") == ALARM)
        .groupBy(*key)
        .agg(
            F.sum(duration).alias("alarm_periods"), F.count_if("raised").alias("alerts")
        )
    )
    all_variants = with_uplifts(rules).select(*key, "threshold")
    return all_variants.join(alarm_stats, key, "left").fillna(
        0, ["alarm_periods", "alerts"]
    )


def _find_alarm_triggers(sums: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the periods in which a rule enters alarm. Only breaching sums affect the result."""
    triggers = build_state_timeline(sums.filter(_is_breaching())).filter("raised")
    return triggers.join(rules.select("rule_id", "account_id", "rule_name"), "rule_id")


def _is_breaching() -> Column:
    return F.col("value") > F.col("threshold")


def _period_window(key: Sequence[str] = ("rule_id",)) -> WindowSpec:
    return Window.partitionBy(*key).orderBy("period")
