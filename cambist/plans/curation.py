"""Queries, data quality checks and curation for the exchange rate table."""

import posixpath
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist import schemas
from cambist.functions.values import is_finite_positive, sum_if
from cambist.jobs import curate
from cambist.jobs.pipeline import SAMPLE_QUERY
from cambist.operators import quality, quotes
from cambist.plans.shared_sql import QUOTES_CTE
from cambist.sources.catalog import register_rates, generate_database_name
from cambist.sources.inputs import read_table, stream_table
from cambist.sources.results import ResultStore
from cambist.sources.scratch import create_scratch_folder
from cambist.sources.tables import READ_OPTIONS
from cambist.streaming import rates as rate_streams

# Spark SQL. Pre-aggregating by day avoids a distinct count in the outer query.
PAIR_SUMMARY_QUERY = """
SELECT base_currency, target_currency, sum(row_count) AS row_count, count(*) AS dates,
       min(date) AS first_date, max(date) AS last_date, min(low) AS min_rate,
       max(high) AS max_rate, try_divide(sum(total), sum(rates)) AS mean_rate
FROM (
    SELECT base_currency, target_currency, date, count(*) AS row_count, min(good) AS low,
           max(good) AS high, sum(good) AS total, count(good) AS rates
    FROM (SELECT *, if(rate > 0 AND rate < double('inf'), rate, NULL) AS good FROM exchange_rates)
    GROUP BY ALL
)
GROUP BY ALL"""


def _read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exchange_rates")


def _execute_and_read_result(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    scratch_dir = create_scratch_folder(spark, "lake")
    database = generate_database_name()
    table_path = posixpath.join(scratch_dir, "exchange_rates")
    _read_rates(spark, data_dir).write.parquet(table_path)
    register_rates(spark, database, table_path)
    result_store = ResultStore(spark, scratch_dir)
    return result_store.read(result_store.execute(sql, database, datetime.now(UTC)).id)


def sample_rates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the rate table in the catalog, query 100 arbitrary rows and store the result."""
    return _execute_and_read_result(spark, data_dir, SAMPLE_QUERY)


def sql_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each currency pair with SQL on the catalog table and return the stored result."""
    return _execute_and_read_result(spark, data_dir, PAIR_SUMMARY_QUERY)


SQL_PAIR_SUMMARY_SQL = """
SELECT base_currency, target_currency, count(*) AS row_count, count(DISTINCT date) AS dates,
       min(date) AS first_date, max(date) AS last_date,
       min(good) AS min_rate, max(good) AS max_rate, avg(good) AS mean_rate
FROM (SELECT *, CASE WHEN isfinite(rate) AND rate > 0 THEN rate END AS good FROM exchange_rates)
GROUP BY ALL"""


def stratified_rate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 rows per base currency."""
    return quality.stratified_sample(_read_rates(spark, data_dir))


def merge_current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rates loaded before October 2024, then the rest, keeping one per pair and date."""
    rates = _read_rates(spark, data_dir)
    current_rates = curate.CurrentRates(spark, create_scratch_folder(spark, "curated"))
    is_before_cutoff = F.col("loaded_at") < F.lit(datetime(2024, 10, 1, tzinfo=UTC))
    current_rates.merge(rates.filter(is_before_cutoff))
    current_rates.merge(rates.filter(~is_before_cutoff))
    return current_rates.table.read().select(
        *quotes.PAIR_KEYS, "date", "rate", "loaded_at", "source_file"
    )


MERGE_CURRENT_RATES_SQL = f"WITH {QUOTES_CTE} SELECT * FROM quotes"


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a lookup table of each pair's latest rate from a stream of loaded rates."""
    path = create_scratch_folder(spark, "latest-rates")
    rates = stream_table(spark, data_dir, "exchange_rates")
    rate_streams.stream_latest_rates(rates, path).awaitTermination()
    return rate_streams.latest_rates_table(spark, path).read()


STREAM_LATEST_RATES_SQL = f"""
WITH {QUOTES_CTE}
SELECT * EXCLUDE (source_file) FROM quotes
QUALIFY date = max(date) OVER (PARTITION BY base_currency, target_currency)"""


def rate_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each daily rate (SCD Type 2) so past reports can be reproduced."""
    path = create_scratch_folder(spark, "history")
    return curate.write_revision_history(_read_rates(spark, data_dir), path).read()


RATE_REVISION_HISTORY_SQL = f"""
WITH {QUOTES_CTE},
loads AS (
    SELECT base_currency, target_currency, date, loaded_at, max(rate) AS rate
    FROM usable GROUP BY ALL
),
changes AS (
    SELECT * FROM loads QUALIFY rate IS DISTINCT FROM
        lag(rate) OVER (PARTITION BY base_currency, target_currency, date ORDER BY loaded_at)
)
SELECT base_currency, target_currency, date, (row_number() OVER w)::INT AS version, rate,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY base_currency, target_currency, date ORDER BY loaded_at)"""


def rates_as_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes as of the end of Q3 2024, ignoring later loads."""
    return quotes.get_quotes_as_of(
        _read_rates(spark, data_dir), datetime(2024, 10, 1, tzinfo=UTC)
    )


RATES_AS_KNOWN_AT_SQL = f"""
WITH {QUOTES_CTE}
SELECT base_currency, target_currency, date, arg_max(rate, (loaded_at, rate)) AS rate
FROM usable WHERE loaded_at <= TIMESTAMPTZ '2024-10-01 00:00:00+00' GROUP BY ALL"""


def export_rates_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full rate table as plain four-column CSV for consumers outside the lake."""
    path = curate.export_csv(
        _read_rates(spark, data_dir), create_scratch_folder(spark, "export")
    )
    return spark.read.options(**READ_OPTIONS["csv"]).csv(path, schemas.RATES)


EXPORT_RATES_CSV_SQL = """
SELECT nullif(base_currency, '') AS base_currency, nullif(target_currency, '') AS target_currency,
       rate, nullif(date, '') AS date
FROM exchange_rates"""


def compact_rates_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all rates into one table by month and return monthly totals from that table."""
    table = curate.compact_by_month(
        _read_rates(spark, data_dir), create_scratch_folder(spark, "by-month")
    )
    by_source = table.scan().groupBy("month", "source_file", "base_currency")
    by_source = by_source.agg(
        F.count("*").alias("rows"),
        sum_if(is_finite_positive("rate"), "rate").alias("total"),
    )
    return by_source.groupBy("month").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("source_file").alias("source_files"),
        F.count_distinct("base_currency").alias("bases"),
        F.sum("total").alias("rate_total"),
    )


COMPACT_RATES_BY_MONTH_SQL = """
SELECT CASE WHEN length(date) = 10 AND try_cast(date AS DATE)::VARCHAR = date THEN date[:7]
            ELSE 'unknown' END AS month,
       count(*) AS row_count, count(DISTINCT source_file) AS source_files,
       count(DISTINCT base_currency) AS bases,
       coalesce(sum(rate) FILTER (isfinite(rate) AND rate > 0), 0) AS rate_total
FROM exchange_rates GROUP BY ALL"""


def source_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source file's current, superseded and unusable rows across overlapping loads."""
    return quotes.summarize_source_contributions(_read_rates(spark, data_dir))


SOURCE_CONTRIBUTIONS_SQL = f"""
WITH {QUOTES_CTE}
SELECT source_file, count(*) AS row_count, count(*) - count(u.rate) AS unusable_rows,
       count(u.rate) - count(q.rate) AS superseded_rows, count(q.rate) AS current_rows,
       count(q.rate) = 0 AS is_redundant
FROM exchange_rates
LEFT JOIN usable u USING (source_file, target_currency, date)
LEFT JOIN quotes q USING (source_file, target_currency, date)
GROUP BY ALL"""


def rate_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rates, dates and codes, plus duplicates and conflicts, per base currency."""
    return quality.build_quality_report(_read_rates(spark, data_dir))


RATE_QUALITY_REPORT_SQL = """
SELECT base_currency, count(*) AS row_count, count(*) FILTER (rate IS NULL) AS null_rates,
       count(*) FILTER (NOT isfinite(rate) OR rate <= 0) AS bad_rates,
       count(*) FILTER (
           length(date) <> 10 OR try_cast(date AS DATE)::VARCHAR IS DISTINCT FROM date
       ) AS bad_dates,
       count(*) FILTER (NOT regexp_full_match(target_currency, '[A-Z]+')) AS bad_codes,
       count(*) - count(DISTINCT (target_currency, date)) AS surplus_rows,
       count(DISTINCT (target_currency, date)) FILTER (good_rates > 1) AS conflicts
FROM (
    SELECT *, count(DISTINCT rate) FILTER (isfinite(rate) AND rate > 0)
                  OVER (PARTITION BY base_currency, target_currency, date) AS good_rates
    FROM exchange_rates
)
GROUP BY ALL"""


def rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive market days on which a pair has no valid rate."""
    return quality.find_rate_gaps(_read_rates(spark, data_dir))


RATE_GAPS_SQL = f"""
WITH {QUOTES_CTE},
steps AS (
    SELECT *, lag(date) OVER (PARTITION BY base_currency, target_currency ORDER BY date) AS before
    FROM quotes
)
SELECT base_currency, target_currency, min(day) AS gap_start, max(day) AS gap_end,
       count(*) AS missing_days
FROM steps JOIN (SELECT DISTINCT date AS day FROM usable) ON day > before AND day < date
GROUP BY base_currency, target_currency, date"""


def plan_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build backfill fetch requests for requested days still missing from the rate table."""
    requests = read_table(spark, data_dir, "fetch_requests")
    return quality.build_backfill_requests(requests, _read_rates(spark, data_dir))


PLAN_BACKFILL_REQUESTS_SQL = f"""
WITH {QUOTES_CTE},
market AS (SELECT date, row_number() OVER (ORDER BY date) AS number FROM usable GROUP BY date),
lacking AS (
    SELECT DISTINCT base_currency, date, number
    FROM fetch_requests JOIN market ON date BETWEEN start_date AND end_date
    ANTI JOIN usable USING (base_currency, date)
    WHERE length(start_date) = 10 AND try_cast(start_date AS DATE)::VARCHAR = start_date
      AND length(end_date) = 10 AND try_cast(end_date AS DATE)::VARCHAR = end_date
),
runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY base_currency ORDER BY date) AS run
    FROM lacking
)
SELECT base_currency, min(date) AS start_date, max(date) AS end_date, count(*) AS missing_days,
       format('exchange_rates_{{}}_{{}}_to_{{}}.json', base_currency, start_date, end_date)
           AS raw_key
FROM runs GROUP BY base_currency, run"""


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier rates that deviate from the median of their neighbouring quotes."""
    return quality.find_rate_spikes(
        quotes.get_current_quotes(_read_rates(spark, data_dir))
    )


RATE_SPIKES_SQL = f"""
WITH {QUOTES_CTE}
SELECT base_currency, target_currency, date, rate, median(rate) OVER w AS local_median,
       rate / local_median AS ratio
FROM quotes
WINDOW w AS (
    PARTITION BY base_currency, target_currency ORDER BY date
    ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY count(*) OVER w >= 4 AND ratio NOT BETWEEN 0.92 AND 1.08"""


def frozen_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive quotes in which a pair's rate is unchanged."""
    return quality.find_constant_rate_runs(
        quotes.get_current_quotes(_read_rates(spark, data_dir))
    )


FROZEN_RATE_RUNS_SQL = f"""
WITH {QUOTES_CTE},
numbered AS (
    SELECT *, max(date) OVER (PARTITION BY base_currency, target_currency) AS final_date,
           row_number() OVER (PARTITION BY base_currency, target_currency ORDER BY date)
           - row_number() OVER (PARTITION BY base_currency, target_currency, rate ORDER BY date)
               AS run
    FROM quotes
)
SELECT base_currency, target_currency, min(date) AS first_date, max(date) AS last_date, rate,
       count(*) AS quotes, max(date) = final_date AS ongoing
FROM numbered GROUP BY base_currency, target_currency, rate, run, final_date
HAVING count(*) >= 5"""
