"""Arrival delay statistics, used to decide how long alarms should wait for late data."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambist.functions.times import MICROS_PER_SECOND, micros_between, utc_day
from cambist.functions.values import sum_if
from cambist.operators.generic.percentiles import exact_percentiles
from cambist.sources.scratch import materialize


def late_arrivals(
    tables: Mapping[str, DataFrame], thresholds_s: Sequence[int] = (60, 600, 3600)
) -> DataFrame:
    """Compute early and late row counts and exact p99 and max delay per table and day of ``ts``."""
    keys = ["table_name", "day"]
    delay = F.col("delay")
    delays = (
        df.select(
            F.lit(name).alias("table_name"),
            utc_day("ts").alias("day"),
            micros_between("ts", "received_at").alias("delay"),
        )
        for name, df in tables.items()
    )
    histogram = materialize(
        reduce(DataFrame.unionByName, delays).groupBy(*keys, delay).count()
    )
    counts = histogram.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        sum_if(delay < 0, "count").alias("early_rows"),
        *(
            sum_if(delay > s * MICROS_PER_SECOND, "count").alias(f"over_{s}_s")
            for s in thresholds_s
        ),
        F.max(delay).alias("max"),
    )
    return counts.join(
        exact_percentiles(histogram, keys, "delay", {"p99": 99}), keys
    ).select(
        *counts.drop("max").columns,
        (F.col("p99") / MICROS_PER_SECOND).alias("p99_delay_s"),
        (F.col("max") / MICROS_PER_SECOND).alias("max_delay_s"),
    )
