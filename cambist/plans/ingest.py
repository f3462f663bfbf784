"""Plans for rate ingestion and the daily pipeline. HTTP is stubbed with ``api_responses``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cambist.jobs.ingest import ingest
from cambist.jobs.pipeline import PipelineConfig, run_pipeline
from cambist.operators import fetches
from cambist.plans.shared_sql import build_documents_cte
from cambist.sources.catalog import generate_database_name
from cambist.sources.inputs import read_table, stream_table
from cambist.sources.raw_zone import raw_table, receipt_table
from cambist.sources.scratch import create_scratch_folder
from cambist.sources.transports import Transport, recorded_transport
from cambist.streaming.requests import RequestTables, stream_requests

_OUTCOMES_CTE = """
outcomes AS (
    SELECT r.*, url, http_status, body,
           format('exchange_rates_{}_{}_to_{}.json', base_currency, start_date, end_date)
               AS raw_key,
           CASE WHEN url IS NULL OR elapsed_ms > 30000 THEN 'timeout'
                WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
                WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
                ELSE 'ok' END AS status
    FROM (SELECT DISTINCT * FROM fetch_requests) r
    LEFT JOIN api_responses ON url = format(
        '{}/{}..{}?base={}',
        api_url, start_date, end_date, replace(url_encode(base_currency), '%20', '+'))
),
landed AS (
    SELECT * FROM outcomes WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY raw_key ORDER BY requested_at DESC, request_id DESC) = 1
)"""


def _load_requests_and_transport(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Transport]:
    responses = read_table(spark, data_dir, "api_responses")
    return read_table(spark, data_dir, "fetch_requests"), recorded_transport(responses)


def _ingest_to_raw_zone(spark: SparkSession, data_dir: str) -> str:
    raw_path = create_scratch_folder(spark, "raw")
    ingest(*_load_requests_and_transport(spark, data_dir), raw_path)
    return raw_path


def ingest_rate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each requested date range into the raw zone and return one receipt per request."""
    return ingest(
        *_load_requests_and_transport(spark, data_dir),
        create_scratch_folder(spark, "raw"),
    )


INGEST_RATE_RANGES_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT request_id, status, CASE WHEN status = 'ok' THEN raw_key END AS key, start_date, end_date,
       base_currency AS base, request_id IN (SELECT request_id FROM landed) AS is_landed
FROM outcomes"""


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and return the raw zone contents: one document per key, with metadata."""
    return (
        raw_table(spark, _ingest_to_raw_zone(spark, data_dir)).read().drop("landed_at")
    )


LAND_RAW_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT raw_key, body, start_date, end_date, base_currency, source FROM landed"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly request success rate and failure counts for each feed."""
    return fetches.feed_health(
        receipt_table(spark, _ingest_to_raw_zone(spark, data_dir)).read()
    )


FEED_HEALTH_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT source, strftime(requested_at, '%Y-%m') AS month, count(*) AS requests,
       count(*) FILTER (status = 'timeout') AS timeouts,
       count(*) FILTER (status = 'http_error') AS http_errors,
       count(*) FILTER (status = 'not_json') AS not_json,
       count(*) FILTER (status = 'ok') / count(*) AS success_rate,
       max(requested_at) FILTER (status = 'ok') AS last_success_at
FROM outcomes GROUP BY ALL"""


def failed_fetch_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed request and its failure reason from the stored ingestion receipts."""
    return fetches.failed_requests(
        receipt_table(spark, _ingest_to_raw_zone(spark, data_dir)).read()
    )


# Matches the output of failed_fetch_receipts, excluding the error messages.
FAILURE_REASONS_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT request_id, source, requested_at, if(url IS NULL, 'no_response', status) AS reason,
       CASE WHEN status <> 'timeout' THEN http_status END AS http_status
FROM outcomes WHERE status <> 'ok'"""


def stream_fetch_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fetch requests, keeping the rates from the latest valid document for each key."""
    config = PipelineConfig.under(create_scratch_folder(spark, "lake"))
    _, transport = _load_requests_and_transport(spark, data_dir)
    requests = stream_table(spark, data_dir, "fetch_requests")
    stream_requests(requests, transport, config).awaitTermination()
    return RequestTables(spark, config).rates_by_request()


STREAM_FETCH_AND_LOAD_SQL = f"""
WITH {_OUTCOMES_CTE},
answers AS (SELECT DISTINCT url || '.json' AS raw_key, body FROM outcomes WHERE status = 'ok'),
{build_documents_cte("answers")},
newest AS (
    SELECT o.raw_key, request_id, base, d.raw_key AS answer
    FROM outcomes o JOIN documents d ON d.raw_key = url || '.json' WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY o.raw_key ORDER BY requested_at DESC, request_id DESC
    ) = 1
)
SELECT n.raw_key, request_id, base AS base_currency, target_currency, rate, date
FROM newest n JOIN entries e ON e.raw_key = answer"""


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on empty zones: fetch, land, flatten, register, query, validate."""
    config = PipelineConfig.under(
        create_scratch_folder(spark, "lake"), database=generate_database_name()
    )
    return run_pipeline(
        *_load_requests_and_transport(spark, data_dir), config, datetime.now(UTC)
    )


ETL_END_TO_END_SQL = f"""
WITH {_OUTCOMES_CTE}, {build_documents_cte("landed")}
SELECT (SELECT count(*) FROM outcomes) AS requests,
       (SELECT count(*) FROM outcomes WHERE status <> 'ok') AS failed_requests,
       (SELECT count(*) FROM landed) AS documents,
       count(*) AS table_rows, least(table_rows, 100) AS rows, table_rows = 0 AS is_empty,
       if(table_rows = 0, 'FAILED', 'SUCCEEDED') AS status
FROM entries JOIN documents USING (raw_key) WHERE reason IS NULL"""
