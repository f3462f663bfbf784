"""Plans for storing and aggregating metric points."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist.functions.dimensions import format_dimensions
from cambist.jobs import monitor
from cambist.operators import metrics
from cambist.plans.shared_sql import POINTS_CTE
from cambist.sources.inputs import read_table, stream_table
from cambist.sources.metric_store import MetricStore
from cambist.sources.scratch import create_scratch_folder
from cambist.streaming import closed_periods


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")


def append_metric_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append points received before 25 December 2024, then the rest, and return daily totals."""
    points = _read_points(spark, data_dir)
    store = MetricStore(spark, create_scratch_folder(spark, "monitoring"))
    is_before_cutoff = F.col("received_at") < F.lit(datetime(2024, 12, 25, tzinfo=UTC))
    store.append(points.filter(is_before_cutoff), "first")
    store.append(points.filter(~is_before_cutoff), "second")
    return store.daily_totals()


APPEND_METRIC_STORE_SQL = """
SELECT ts::DATE AS day, account_id, namespace, metric_name,
       count(*) FILTER (isfinite(value)) AS points,
       coalesce(sum(value) FILTER (isfinite(value)), 0) AS total,
       count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS rejected
FROM metric_points GROUP BY ALL"""


def period_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each series over tumbling windows of 60 and 300 seconds."""
    return metrics.period_sums(_read_points(spark, data_dir))


PERIOD_SUMS_SQL = f"""
WITH {POINTS_CTE}
SELECT account_id, namespace, metric_name, dims, period_s,
       to_timestamp(floor(epoch(ts) / period_s) * period_s) AS period_start,
       sum(value) AS value, count(*) AS points
FROM (SELECT *, unnest([60, 300]) AS period_s FROM points) GROUP BY ALL"""


def stream_period_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream finalized five-minute sums per series, with ten minutes of allowed lateness."""
    output_dir = create_scratch_folder(spark, "period-sums")
    points = stream_table(spark, data_dir, "metric_points")
    closed_periods.append_period_sums(points, output_dir, datetime.now(UTC))
    sums = closed_periods.period_sums_table(spark, output_dir).read()
    return sums.withColumnRenamed("dimensions", "dims").withColumn(
        "dims", format_dimensions("dims")
    )


STREAM_PERIOD_SUMS_SQL = f"""
WITH {POINTS_CTE}
SELECT account_id, namespace, metric_name, dims,
       to_timestamp(floor(epoch(ts) / 300) * 300) AS period_start,
       sum(value) AS value, count(*) AS points
FROM points WHERE period_start + INTERVAL 15 MINUTES BETWEEN received_at AND now() GROUP BY ALL"""


def metric_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly and daily rollups of each metric, per account and across all accounts."""
    return monitor.write_rollups(
        _read_points(spark, data_dir), create_scratch_folder(spark, "rollups")
    ).read()


METRIC_ROLLUPS_SQL = f"""
WITH {POINTS_CTE}
SELECT namespace, metric_name, grain, date_trunc(grain, ts) AS period_start, account_id,
       count(*) AS points, sum(value) AS total, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM points)
GROUP BY namespace, metric_name, grain, period_start, ROLLUP (account_id)"""


def function_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each function's hourly error rate (errors per invocation)."""
    return metrics.compute_function_error_rates(_read_points(spark, data_dir))


FUNCTION_ERROR_RATES_SQL = f"""
WITH {POINTS_CTE}
SELECT account_id, dimensions[1].value AS function_name, date_trunc('hour', ts) AS hour_start,
       coalesce(sum(value) FILTER (metric_name = 'Errors'), 0) AS errors,
       coalesce(sum(value) FILTER (metric_name = 'Invocations'), 0) AS invocations,
       errors / nullif(invocations, 0) AS error_rate
FROM points
WHERE namespace = 'Cloud/Function' AND metric_name IN ('Errors', 'Invocations')
  AND len(list_distinct(dimensions)) = 1 AND dimensions[1].name = 'FunctionName'
GROUP BY account_id, function_name, hour_start"""


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of each duration metric, per account and overall."""
    return metrics.estimate_duration_percentiles(_read_points(spark, data_dir))


def metric_anomaly_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit anomaly bands on duration points before 28 December 2024 and flag later outliers."""
    points = _read_points(spark, data_dir)
    cutoff = datetime(2024, 12, 28, tzinfo=UTC)
    bands = monitor.write_duration_bands(
        points, create_scratch_folder(spark, "bands"), until=cutoff
    )
    return metrics.find_duration_outliers(points, bands.read(), since=cutoff)


METRIC_ANOMALY_BANDS_SQL = f"""
WITH {POINTS_CTE},
durations AS (
    SELECT *, ts < TIMESTAMPTZ '2024-12-28 00:00:00+00' AS trains
    FROM points WHERE unit = 'Milliseconds' AND value > 0
),
bands AS (
    SELECT account_id, namespace, metric_name, dims,
           exp(avg(ln(value)) - 3 * stddev_samp(ln(value))) AS band_low,
           exp(avg(ln(value)) + 3 * stddev_samp(ln(value))) AS band_high
    FROM durations WHERE trains GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT value) > 1
)
SELECT account_id, namespace, metric_name, dims, ts, value, band_low, band_high
FROM durations JOIN bands USING (account_id, namespace, metric_name, dims)
WHERE NOT trains AND (value < band_low OR value > band_high)"""
