"""Plans for converting between raw documents and the rate table."""

from pyspark.sql import DataFrame, SparkSession

from cambist.jobs import transform
from cambist.operators import documents
from cambist.plans.shared_sql import build_documents_cte
from cambist.sources.inputs import read_table, ensure_parallelism, stream_table
from cambist.sources.processed_zone import ProcessedZone
from cambist.sources.scratch import materialize, create_scratch_folder
from cambist.streaming.rates import stream_rates

_DOCUMENTS_CTE = build_documents_cte("raw_documents")
_LOADED_CTE = f"""{_DOCUMENTS_CTE},
loaded AS (
    SELECT source_file, base AS base_currency, target_currency, rate, date
    FROM winners JOIN entries USING (raw_key)
)"""


def _read_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "raw_documents"))


def _create_empty_zone(
    spark: SparkSession, file_format: str = "parquet"
) -> ProcessedZone:
    return ProcessedZone(spark, create_scratch_folder(spark, "processed"), file_format)


def _create_populated_zone(spark: SparkSession, data_dir: str) -> ProcessedZone:
    zone = _create_empty_zone(spark)
    zone.adopt(read_table(spark, data_dir, "exchange_rates"))
    return zone


def _read_zone_rates(zone: ProcessedZone) -> DataFrame:
    return documents.conform_rates(zone.rates.read(), "source_file")


def check_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw document, returning its status and failure reason, if any."""
    return documents.validate_documents(_read_raw_documents(spark, data_dir))


CHECK_DOCUMENTS_SQL = f"""
WITH {_DOCUMENTS_CTE}
SELECT raw_key,
       CASE WHEN reason IS NOT NULL THEN 'invalid' WHEN entry_count = 0 THEN 'empty' ELSE 'ok' END
           AS status,
       reason
FROM documents"""


def flatten_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid raw documents into rate rows without loading them into the rate table."""
    parsed_docs = documents.parse_documents(_read_raw_documents(spark, data_dir))
    return documents.flatten_rates(parsed_docs, "raw_key").drop("source_file")


FLATTEN_RATES_SQL = f"""
WITH {_DOCUMENTS_CTE}
SELECT raw_key, base AS base_currency, target_currency, rate, date
FROM documents JOIN entries USING (raw_key) WHERE reason IS NULL"""


def transform_raw_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw zone into a new Parquet rate table."""
    zone = _create_empty_zone(spark)
    transform.transform_all(_read_raw_documents(spark, data_dir), zone)
    return _read_zone_rates(zone)


TRANSFORM_RAW_TO_PARQUET_SQL = f"WITH {_LOADED_CTE} SELECT * FROM loaded"


def transform_raw_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw zone into CSV files. Lossless, except that empty strings become null."""
    zone = _create_empty_zone(spark, "csv")
    transform.transform_all(_read_raw_documents(spark, data_dir), zone)
    return _read_zone_rates(zone)


TRANSFORM_RAW_TO_CSV_SQL = f"""
WITH {_LOADED_CTE}
SELECT source_file, nullif(base_currency, '') AS base_currency,
       nullif(target_currency, '') AS target_currency, rate, nullif(date, '') AS date
FROM loaded"""


def stream_rates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the available raw documents into a new rate table."""
    output_dir = create_scratch_folder(spark, "processed")
    stream_rates(
        stream_table(spark, data_dir, "raw_documents"), output_dir
    ).awaitTermination()
    return _read_zone_rates(ProcessedZone(spark, output_dir))


STREAM_RATES_LOAD_SQL = TRANSFORM_RAW_TO_PARQUET_SQL


def reload_rates_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw zone into a populated rate table, overwriting rows by source file."""
    zone = _create_populated_zone(spark, data_dir)
    transform.transform_all(_read_raw_documents(spark, data_dir), zone)
    return _read_zone_rates(zone)


RELOAD_RATES_BY_SOURCE_SQL = f"""
WITH {_LOADED_CTE}
SELECT * FROM loaded
UNION ALL
SELECT source_file, base_currency, target_currency, rate, date
FROM exchange_rates ANTI JOIN winners USING (source_file)"""


def load_changed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new or updated documents into a populated rate table."""
    return transform.load_changed(
        _read_raw_documents(spark, data_dir), _create_populated_zone(spark, data_dir)
    )


LOAD_CHANGED_DOCUMENTS_SQL = f"""
WITH {_DOCUMENTS_CTE},
stored AS (
    SELECT source_file, count(*) AS rows, max(loaded_at) AS loaded_at
    FROM exchange_rates GROUP BY ALL
)
SELECT source_file, raw_key,
       CASE WHEN rows IS NULL THEN 'insert' WHEN entry_count = 0 THEN 'clear' ELSE 'replace' END
           AS action,
       coalesce(rows, 0) AS rows_before, entry_count AS rows_after
FROM winners LEFT JOIN stored USING (source_file)
WHERE rows IS NULL OR landed_at > loaded_at"""


def transform_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's output key, row count and whether a transform would write it."""
    parsed_docs = documents.parse_documents(_read_raw_documents(spark, data_dir)).drop(
        "body", "rates"
    )
    return documents.transform_manifest(materialize(parsed_docs))


TRANSFORM_MANIFEST_SQL = f"""
WITH {_DOCUMENTS_CTE}
SELECT raw_key, 'exchange_rates/' || replace(source_file, '.json', '.parquet') AS output_key,
       CASE WHEN reason IS NULL THEN entry_count END AS rows,
       CASE WHEN reason IS NOT NULL THEN 'invalid'
            WHEN raw_key IN (SELECT raw_key FROM winners) THEN 'written'
            ELSE 'shadowed' END AS outcome
FROM documents"""


def audit_document_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's key, base currency and dates against its request metadata."""
    return documents.audit_metadata(
        documents.parse_documents(_read_raw_documents(spark, data_dir))
    )


AUDIT_DOCUMENT_METADATA_SQL = f"""
WITH {_DOCUMENTS_CTE}
SELECT raw_key, (start_date || end_date || base_currency) IS NOT NULL AS has_metadata,
       raw_key = 'exchange_rates_' || base_currency || '_' || start_date || '_to_' || end_date
           || '.json' AS key_matches,
       CASE WHEN has_metadata THEN base IS NOT DISTINCT FROM base_currency END AS base_matches,
       CASE WHEN has_metadata THEN (
           SELECT count(*) FROM days
           WHERE days.raw_key = d.raw_key AND date NOT BETWEEN start_date AND end_date
       ) END AS days_outside
FROM documents d WHERE reason IS NULL"""


def reconcile_raw_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw zone and rate table, flagging unloaded, orphaned or mismatched sources."""
    parsed_docs = materialize(
        transform.parse_for_load(_read_raw_documents(spark, data_dir)).drop("body")
    )
    current_docs = documents.select_current_documents(
        parsed_docs, documents.find_superseded_documents(parsed_docs)
    )
    return documents.reconcile_with_table(
        current_docs, read_table(spark, data_dir, "exchange_rates")
    )


RECONCILE_RAW_WITH_TABLE_SQL = f"""
WITH {_LOADED_CTE},
counts AS (
    SELECT source_file,
           count(*) FILTER (t.date IS NULL) AS missing,
           count(*) FILTER (l.date IS NULL) AS extra,
           count(*) FILTER (l.date = t.date AND (
               l.rate IS DISTINCT FROM t.rate OR l.base_currency IS DISTINCT FROM t.base_currency
           )) AS changed
    FROM loaded l FULL JOIN exchange_rates t USING (source_file, date, target_currency)
    GROUP BY ALL
)
SELECT source_file,
       CASE WHEN raw_key IS NULL THEN 'no_document'
            WHEN coalesce(missing + extra + changed, 0) = 0 THEN 'equal'
            WHEN source_file NOT IN (SELECT source_file FROM exchange_rates) THEN 'not_loaded'
            ELSE 'different' END AS status,
       coalesce(missing, 0) AS missing_rows, coalesce(extra, 0) AS extra_rows,
       coalesce(changed, 0) AS changed_rows
FROM counts FULL JOIN winners USING (source_file)"""


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild nested JSON documents from the rate table, to restore or export a raw zone."""
    return documents.encode_documents(read_table(spark, data_dir, "exchange_rates"))
