"""Join metric points to their watchers: alarm rules and dashboard tiles.

A watcher identifies one series by its exact dimension set and has a ``period_s``. The number of
watchers grows with the number of accounts, so they are joined without a broadcast hint: Spark
broadcasts them only while their size is below its auto-broadcast threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist import presets
from cambist.functions.dimensions import normalize_dimensions
from cambist.functions.times import MICROS_PER_SECOND, period_index, period_start
from cambist.functions.values import ColumnOrName, ceil_div, floor_div, is_finite
from cambist.operators.generic.joins import splittable_join
from cambist.operators.generic.shuffles import repartition_by_size
from cambist.operators.metrics import METRIC_KEYS
from cambist.sources.scratch import materialize

SERIES_KEYS = (*METRIC_KEYS, "dimensions")
ALLOWED_LATENESS_S = 600

# Caps the broadcast table of watched series at a few tens of megabytes.
_SERIES_BUCKETS = 2**20


def with_dimension_set(df: DataFrame) -> DataFrame:
    """Normalize ``dimensions`` so that equivalent sets compare equal."""
    return df.withColumn("dimensions", normalize_dimensions("dimensions"))


def period_start_time(period: ColumnOrName) -> Column:
    """Return the start timestamp for a watcher's period index."""
    return period_start(period, F.col("period_s")).alias("period_start")


def join_points_to_watchers(points: DataFrame, watchers: DataFrame) -> DataFrame:
    """Join points to watchers on the series keys, giving one row per point and watcher."""
    return with_dimension_set(points).join(
        with_dimension_set(watchers), list(SERIES_KEYS)
    )


def series_bucket() -> Column:
    """Hash a series into one of a fixed number of buckets. ``dimensions`` must be normalized."""
    return F.pmod(F.xxhash64(*SERIES_KEYS), F.lit(_SERIES_BUCKETS)).alias(
        "series_bucket"
    )


def watched_values(
    points: DataFrame, watchers: DataFrame, allowed_delay_s: int | None = None
) -> DataFrame:
    """Return the watcher columns with a ``period`` index and a partial sum for it in ``value``.

    Points received more than ``allowed_delay_s`` (if set) after their period ends are dropped.
    If ``watchers`` has a ``needed_from`` column, periods before that timestamp may be dropped too.

    Points are prefiltered against a broadcast table of the watched series' hash buckets, so
    unwatched points are rarely shuffled. That table also gives each bucket a time slot length: the
    largest of 60, 10 or 1 seconds that divides its watchers' periods. Points are pre-aggregated by
    slot before the join, so a watcher has only a few rows per slot regardless of series volume.

    A series that reports once per slot has as many sums as points, so map-side aggregation would
    hold a whole input split in memory. Instead, points are first repartitioned by series and slot.
    """
    period_s = F.col("period_s")
    slot_s = F.col("slot_s")
    watcher_slot_s = (
        F.when(period_s % 60 == 0, 60).when(period_s % 10 == 0, 10).otherwise(1)
    )
    since = F.col("needed_from") if "needed_from" in watchers.columns else F.lit(None)
    watched_buckets = (
        with_dimension_set(watchers)
        .groupBy(series_bucket())
        .agg(
            F.min(watcher_slot_s).alias("slot_s"),
            F.min(since.cast("timestamp")).alias("since"),
        )
    )
    slot_start = period_index("ts", slot_s) * slot_s
    # The earliest period end for which the point is not considered late.
    min_period_end = slot_start + slot_s
    if allowed_delay_s is not None:
        received_s = ceil_div(F.unix_micros("received_at"), MICROS_PER_SECOND)
        min_period_end = F.greatest(
            min_period_end, ceil_div(received_s - allowed_delay_s, slot_s) * slot_s
        )

    slot_keys = (*SERIES_KEYS, "slot_start", "needed_end")
    slot_sums = (
        with_dimension_set(points.filter(is_finite("value")))
        .select("*", series_bucket())
        .join(F.broadcast(watched_buckets), "series_bucket")
        .filter(F.isnull("since") | (F.col("ts") >= F.col("since")))
        .select(
            *SERIES_KEYS,
            slot_start.alias("slot_start"),
            min_period_end.alias("needed_end"),
            "value",
        )
        .transform(repartition_by_size, *slot_keys)
        .groupBy(*slot_keys)
        .agg(F.sum("value").alias("value"))
    )
    return (
        join_points_to_watchers(slot_sums, watchers)
        .withColumn("period", floor_div("slot_start", period_s))
        .filter((F.col("period") + 1) * period_s >= F.col("needed_end"))
        .select(*watchers.columns, "period", "value")
    )


def find_missing_standard_rules(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Propose ``alarm_rules`` rows for series that match a standard alarm but have no rule.

    A series matches if it has the alarm's metric and exactly the same dimension names.
    """
    emitted_series = with_dimension_set(points).select(*SERIES_KEYS).distinct()
    unwatched_series = emitted_series.join(
        with_dimension_set(rules), list(SERIES_KEYS), "left_anti"
    )

    def build_rule_if_matching(alarm: presets.Alarm) -> Column:
        namespace, metric_name, dimension_names = alarm.series
        is_match = (
            (F.col("namespace") == namespace)
            & (F.col("metric_name") == metric_name)
            & (F.col("dimensions.name") == F.lit(sorted(dimension_names)))
        )
        return F.when(
            is_match, F.struct(*(v.alias(name) for name, v in alarm.columns().items()))
        )

    matching_rules = F.array_compact(
        F.array(*map(build_rule_if_matching, presets.STANDARD_ALARMS))
    )
    proposed_rules = unwatched_series.select(*SERIES_KEYS, F.inline(matching_rules))
    return proposed_rules.withColumn("rule_id", F.xxhash64(*SERIES_KEYS, "rule_name"))


def diagnose_watchers(
    rules: DataFrame, tiles: DataFrame, points: DataFrame
) -> DataFrame:
    """Report whether each rule and tile matches an emitted series, and classify any mismatch."""

    def tag_with_kind(watchers: DataFrame, kind: str) -> DataFrame:
        return watchers.select(
            F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"), *SERIES_KEYS
        )

    watchers = with_dimension_set(
        tag_with_kind(rules, "rule").unionByName(tag_with_kind(tiles, "tile"))
    )
    emitted_series = materialize(
        with_dimension_set(points)
        .groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("matched_points"))
    )
    metric_totals = emitted_series.groupBy(*METRIC_KEYS).agg(
        F.sum("matched_points").alias("candidates")
    )
    superset_counts = _count_superset_points(
        watchers.select(*SERIES_KEYS).distinct(), emitted_series
    )
    with_counts = (
        watchers.transform(splittable_join, emitted_series, SERIES_KEYS, "left")
        .transform(splittable_join, superset_counts, SERIES_KEYS, "left")
        .transform(splittable_join, metric_totals, METRIC_KEYS, "left")
        .fillna(0, ["matched_points", "containing", "candidates"])
    )
    # Every dimension set is a superset of the empty set.
    superset_points = F.when(F.size("dimensions") == 0, F.col("candidates"))
    strict_superset_points = superset_points.otherwise(F.col("containing")) - F.col(
        "matched_points"
    )
    return with_counts.select(
        "kind",
        "id",
        "account_id",
        "matched_points",
        strict_superset_points.alias("wider_points"),
        _classify_series_match(strict_superset_points).alias("diagnosis"),
    )


def _classify_series_match(strict_superset_points: Column) -> Column:
    return (
        F.when(F.col("matched_points") > 0, "matched")
        .when(strict_superset_points > 0, "too_few_dimensions")
        .when(F.col("candidates") > 0, "other_dimensions")
        .otherwise("no_metric")
    )


def _count_superset_points(
    watched_series: DataFrame, emitted_series: DataFrame
) -> DataFrame:
    """For each watched series, count the points in emitted series that have all its dimensions.

    Any superset must contain the watched series' least frequent name-value pair, so only series
    with that pair are compared, instead of every series of the metric.
    """
    join_keys = [*METRIC_KEYS, "pair"]
    inverted_index = emitted_series.withColumn("pair", F.explode("dimensions"))
    inverted_index = inverted_index.withColumnRenamed("dimensions", "held")
    rarest_pairs = (
        watched_series.withColumn("pair", F.explode("dimensions"))
        .transform(
            splittable_join, inverted_index.groupBy(*join_keys).count(), join_keys
        )
        .groupBy(*SERIES_KEYS)
        .agg(F.min(F.struct("count", "pair"))["pair"].alias("pair"))
    )
    return (
        rarest_pairs.join(inverted_index, join_keys)
        .filter(F.size(F.array_except("dimensions", "held")) == 0)
        .groupBy(*SERIES_KEYS)
        .agg(F.sum("matched_points").alias("containing"))
    )
