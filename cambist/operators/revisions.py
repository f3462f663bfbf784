"""Revision history (SCD Type 2) of each daily rate across its initial load and corrections."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambist.functions.times import HOUR_S, format_month, period_index
from cambist.operators.generic.joins import splittable_join
from cambist.operators.generic.shuffles import repartition_by_size
from cambist.operators.quotes import PAIR_KEYS, filter_valid_rates
from cambist.sources.scratch import materialize

_QUOTE_KEYS = [*PAIR_KEYS, "date"]
_PAIR_MONTH_KEYS = [*PAIR_KEYS, "month"]

# Well below the row count of one task, so a group of this size does not cause a straggler.
MAX_WINDOW_PARTITION_ROWS = 100_000


def build_revision_history(
    rates: DataFrame, max_partition_rows: int = MAX_WINDOW_PARTITION_ROWS
) -> DataFrame:
    """Return every version of each daily rate with its ``valid_from`` and ``valid_to`` timestamps.

    A load with an unchanged rate does not create a version. Each pair's rows for a month are
    shuffled once, to one task. Skewed groups with more than ``max_partition_rows`` rows are instead
    split by load hour and processed in parallel, so a rate can be reloaded any number of times.
    Versions with a null target currency or load timestamp are excluded.
    """
    with_month = rates.filter(F.isnotnull("target_currency")).withColumn(
        "month", format_month("date")
    )
    key_counts = with_month.groupBy(*_PAIR_MONTH_KEYS).count()
    skewed_keys = materialize(
        key_counts.filter(F.col("count") > max_partition_rows).drop("count")
    )

    valid_rates = filter_valid_rates(with_month)
    unskewed_versions = _build_versions_by_month(
        valid_rates.join(skewed_keys, _PAIR_MONTH_KEYS, "left_anti")
    )
    skewed_loads = (
        valid_rates.join(skewed_keys, _PAIR_MONTH_KEYS, "left_semi")
        .groupBy(*_QUOTE_KEYS, "loaded_at")
        .agg(F.max("rate").alias("rate"))
    )
    return unskewed_versions.unionByName(_build_versions_by_hour(skewed_loads))


def get_snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the quotes that were current at ``as_of``, to reproduce a historical report."""
    is_superseded = (F.col("valid_to") <= F.lit(as_of)).eqNullSafe(True)
    active_versions = history.filter(
        (F.col("valid_from") <= F.lit(as_of)) & ~is_superseded
    )
    return active_versions.select(*_QUOTE_KEYS, "rate")


def _build_versions(loads: DataFrame, keys: list[str]) -> DataFrame:
    load_window = Window.partitionBy(*keys).orderBy("loaded_at")
    flagged = loads.withColumn(
        "repeats", F.col("rate").eqNullSafe(F.lag("rate").over(load_window))
    )
    return flagged.filter(~F.col("repeats")).select(
        *keys,
        F.row_number().over(load_window).alias("version"),
        "rate",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(load_window).alias("valid_to"),
    )


def _build_versions_by_month(rates: DataFrame) -> DataFrame:
    """Build versions using a single shuffle and sort shared by all windows."""
    keys = [*_PAIR_MONTH_KEYS, "date"]
    partitioned = repartition_by_size(
        rates.select("rate", "loaded_at", *keys), *_PAIR_MONTH_KEYS, widening=2
    )
    same_load_window = Window.partitionBy(*keys).orderBy("loaded_at").rangeBetween(0, 0)
    # Give every row in a load its maximum rate, so all but one are dropped as duplicates.
    loads = partitioned.withColumn("rate", F.max("rate").over(same_load_window))
    return _build_versions(loads, keys).filter(F.isnotnull("valid_from")).drop("month")


def _build_versions_by_hour(loads: DataFrame) -> DataFrame:
    """Build versions per hour, then merge across hour boundaries using one summary row per hour."""
    keys = [*_QUOTE_KEYS, "hour"]
    hourly_versions = materialize(
        _build_versions(
            loads.withColumn("hour", period_index("loaded_at", HOUR_S)), keys
        )
    )
    hourly_summary = hourly_versions.groupBy(*keys).agg(
        F.count("*").alias("found"),
        F.min_by("rate", "version").alias("first_rate"),
        F.max_by("rate", "version").alias("last_rate"),
        F.min("valid_from").alias("first_at"),
        F.min("valid_to").alias("second_at"),
    )

    hour_window = Window.partitionBy(*_QUOTE_KEYS).orderBy("hour")
    later_hours_window = hour_window.orderBy(F.desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # An hour's first version is a duplicate if its rate equals the previous hour's last rate.
    is_duplicate = F.col("first_rate").eqNullSafe(F.lag("last_rate").over(hour_window))
    duplicate_count = F.col("surplus")
    first_change_at = F.when(duplicate_count == 0, F.col("first_at")).otherwise(
        F.col("second_at")
    )
    boundaries = hourly_summary.withColumn("surplus", is_duplicate.cast("int")).select(
        *keys,
        duplicate_count,
        (
            F.sum(F.col("found") - duplicate_count).over(hour_window) - F.col("found")
        ).alias("offset"),
        F.min(first_change_at).over(later_hours_window).alias("next_version_at"),
    )
    versions = splittable_join(hourly_versions, boundaries, keys).filter(
        F.col("version") > duplicate_count
    )
    return versions.select(
        *_QUOTE_KEYS,
        (F.col("offset") + F.col("version")).cast("int").alias("version"),
        "rate",
        "valid_from",
        F.coalesce("valid_to", "next_version_at").alias("valid_to"),
    )
