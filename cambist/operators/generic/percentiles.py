"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cambist.functions.values import ceil_div

# Each band spans 2**20 integers: about one second for values in microseconds.
_BAND_BITS = 20


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles for each group.

    ``histogram`` has an integer column ``value_col`` and its ``count``; it is read twice.
    ``percentiles`` maps each output column name to its percentile, given as a percentage.

    Values are bucketed into bands. The counts per band locate the band containing each target
    rank, and only that band's values are sorted.
    """
    banded = histogram.select(
        *keys, value_col, "count", F.shiftright(value_col, _BAND_BITS).alias("band")
    )
    group_window = Window.partitionBy(*keys)
    band_counts = (
        banded.groupBy(*keys, "band")
        .agg(F.sum("count").alias("inside"))
        .withColumn(
            "below",
            F.sum("inside").over(group_window.orderBy("band")) - F.col("inside"),
        )
        .withColumn("total", F.sum("inside").over(group_window))
    )
    target_bands = (
        band_counts.withColumn(
            "percent", F.explode(F.lit(sorted(set(percentiles.values()))))
        )
        .withColumn(
            "rank", ceil_div(F.col("total") * F.col("percent"), 100) - F.col("below")
        )
        .filter(F.col("rank").between(1, F.col("inside")))
        .select(*keys, "band", "percent", "rank")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "percent").orderBy(value_col)
    )
    candidates = (
        banded.join(target_bands, [*keys, "band"])
        .withColumn("at_or_below", cumulative_count)
        .filter(F.col("at_or_below") >= F.col("rank"))
    )
    return candidates.groupBy(*keys).agg(
        *(
            F.min(F.when(F.col("percent") == percent, F.col(value_col))).alias(name)
            for name, percent in percentiles.items()
        )
    )
