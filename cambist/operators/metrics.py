"""Metric points and their aggregation over time.

A series is identified by account, namespace, metric name and dimensions. Points without a finite
value are ignored, and duplicate points are counted each time.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist.functions.dimensions import normalize_dimensions, format_dimensions
from cambist.functions.times import (
    DAY_S,
    HOUR_S,
    period_index,
    period_start,
    truncate_to_period,
)
from cambist.functions.values import is_finite, is_finite_positive, explode_rows, sum_if
from cambist.operators.generic.joins import splittable_join
from cambist.operators.generic.shuffles import repartition_by_size
from cambist.presets import MetricSeries

METRIC_KEYS = ("account_id", "namespace", "metric_name")
DURATION_UNIT = "Milliseconds"


def with_count_metric(df: DataFrame, series: MetricSeries, value: Column) -> DataFrame:
    """Add the series, value and unit columns that make each row a count metric point."""
    return df.withColumns(
        {**series.columns(), "value": value.cast("double"), "unit": F.lit("Count")}
    )


def period_sums(points: DataFrame, periods_s: tuple[int, ...] = (60, 300)) -> DataFrame:
    """Sum every series over tumbling windows of each period length, in one shuffle.

    Most periods hold one or two points, so partial aggregation would keep nearly a whole input
    split in memory. Instead, points are shuffled by series and by a span that all periods divide.
    A span of about an hour spreads a hot series across partitions while still compressing well.
    Each timestamp is reduced to a slot index, where the slot length is the GCD of the periods.
    """
    slot_s = math.gcd(*periods_s)
    cycle_s = math.lcm(*periods_s)
    slot_start = period_start("slot", slot_s)
    span = period_index(slot_start, cycle_s * math.ceil(HOUR_S / cycle_s))
    periods = [
        {"period_s": F.lit(s), "period_start": truncate_to_period(slot_start, s)}
        for s in periods_s
    ]
    return (
        points.filter(is_finite("value"))
        .withColumns(
            {
                "dims": format_dimensions("dimensions"),
                "slot": period_index("ts", slot_s),
            }
        )
        # Put the series columns last so that repeated values are contiguous and compress together.
        .select("slot", "value", *METRIC_KEYS, "dims")
        .transform(repartition_by_size, *METRIC_KEYS, "dims", span)
        .withColumn("span", span)
        .select(*METRIC_KEYS, "dims", "span", "value", explode_rows(periods))
        .groupBy(*METRIC_KEYS, "dims", "span", "period_s", "period_start")
        .agg(F.sum("value").alias("value"), F.count("*").alias("points"))
        .drop("span")
    )


def rollups(points: DataFrame) -> DataFrame:
    """Compute hourly and daily metric statistics, per account and overall (null account).

    Points are aggregated once, by account and hour. The other three levels roll up that result.
    """
    hourly = (
        points.filter(is_finite("value"))
        .groupBy(*METRIC_KEYS, truncate_to_period("ts", HOUR_S).alias("hour"))
        .agg(
            F.count("*").alias("points"),
            F.sum("value").alias("total"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    levels = [
        {
            "grain": F.lit(grain),
            "period_start": truncate_to_period("hour", period_s),
            "account_id": account,
        }
        for grain, period_s in (("hour", HOUR_S), ("day", DAY_S))
        for account in (F.col("account_id"), F.lit(None).cast("bigint"))
    ]
    return (
        hourly.select(*hourly.drop("account_id").columns, explode_rows(levels))
        .groupBy("namespace", "metric_name", "grain", "period_start", "account_id")
        .agg(
            F.sum("points").alias("points"),
            F.sum("total").alias("total"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        .withColumn("mean_value", F.col("total") / F.col("points"))
    )


def compute_function_error_rates(
    points: DataFrame, namespace: str = "Cloud/Function"
) -> DataFrame:
    """Compute the ratio of errors to invocations per function and hour.

    Only series whose sole dimension is the function name are included: series with additional
    dimensions would double-count the same calls.
    """
    name = F.col("metric_name")
    dimensions = normalize_dimensions("dimensions")
    sole_dimension = F.when(F.size(dimensions) == 1, F.get(dimensions, 0))
    function_points = points.filter(
        (F.col("namespace") == namespace)
        & name.isin("Errors", "Invocations")
        & is_finite("value")
        & (sole_dimension["name"] == "FunctionName")
    )
    hourly = function_points.groupBy(
        "account_id",
        sole_dimension["value"].alias("function_name"),
        truncate_to_period("ts", HOUR_S).alias("hour_start"),
    ).agg(
        sum_if(name == "Errors", "value").alias("errors"),
        sum_if(name == "Invocations", "value").alias("invocations"),
    )
    return hourly.withColumn("error_rate", F.try_divide("errors", "invocations"))


def estimate_duration_percentiles(
    points: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Estimate p50, p95 and p99 of each duration metric, per account and overall.

    The sketches are merged across tasks, and the relative rank error is about ``1 / accuracy``.
    """
    metric_cols = ["namespace", "metric_name"]
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    aggregated = (
        points.filter((F.col("unit") == DURATION_UNIT) & is_finite("value"))
        .groupingSets(
            [[*metric_cols, "account_id"], metric_cols], *metric_cols, "account_id"
        )
        .agg(
            F.count("*").alias("points"),
            F.percentile_approx("value", list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )
    )
    estimates = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return aggregated.select(*metric_cols, "account_id", "points", *estimates)


def fit_duration_bands(
    points: DataFrame, until: datetime, num_stddevs: float = 3.0, min_points: int = 30
) -> DataFrame:
    """Fit the expected range of each duration series from its points before ``until``.

    Durations have a long upper tail, so the range is symmetric in log space.
    """
    log_value = F.log("value")
    mean = F.avg(log_value)
    half_width = num_stddevs * F.stddev_samp(log_value)
    is_learnable = (F.count("*") >= min_points) & (F.min("value") < F.max("value"))
    return (
        _select_duration_points(points.filter(F.col("ts") < F.lit(until)))
        .groupBy(*METRIC_KEYS, "dims")
        .agg(
            F.exp(mean - half_width).alias("band_low"),
            F.exp(mean + half_width).alias("band_high"),
            is_learnable.alias("is_learnable"),
        )
        .filter("is_learnable")
        .drop("is_learnable")
    )


def find_duration_outliers(
    points: DataFrame, bands: DataFrame, since: datetime
) -> DataFrame:
    """Return the duration points at or after ``since`` that fall outside their series' band."""
    recent_points = _select_duration_points(points.filter(F.col("ts") >= F.lit(since)))
    with_bands = splittable_join(recent_points, bands, [*METRIC_KEYS, "dims"])
    return with_bands.filter(
        ~F.col("value").between(F.col("band_low"), F.col("band_high"))
    )


def _select_duration_points(points: DataFrame) -> DataFrame:
    valid = points.filter(
        (F.col("unit") == DURATION_UNIT) & is_finite_positive("value")
    )
    return valid.select(
        *METRIC_KEYS, format_dimensions("dimensions").alias("dims"), "ts", "value"
    )
