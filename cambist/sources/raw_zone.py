"""A table-backed raw zone: unmodified responses, one row per key, plus fetch receipts.

A table packs many small documents into a few large files. For a raw zone stored as a folder of
JSON files, see ``raw_files``.
"""

import posixpath

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cambist import schemas
from cambist.sources.tables import (
    Partitioning,
    Table,
    resolve_bucket_count,
    partition_by_hash,
    by_month,
)


def table_partitioned_by_filename(
    spark: SparkSession,
    path: str,
    schema: str,
    key: tuple[str, ...],
    buckets: int | None = None,
    file_format: str = "parquet",
) -> Table:
    """Return a table partitioned by the first month in the file name (``key[0]``) and its hash.

    A file name always maps to the same partition, so replacing one file's rows rewrites only one
    bucket of one month. For ``buckets``, see :func:`resolve_bucket_count`.
    """
    month = F.regexp_substr(key[0], F.lit("[0-9]{4}-(?:0[1-9]|1[0-2])"))
    bucket = partition_by_hash(
        key[0], buckets=resolve_bucket_count(spark, path, buckets)
    ).value
    month_bucket = F.concat_ws(".", F.coalesce(month, F.lit("undated")), bucket)
    return Table(
        spark,
        path,
        schema,
        Partitioning("source_bucket", month_bucket),
        file_format,
        key,
    )


def raw_table(spark: SparkSession, path: str, buckets: int | None = None) -> Table:
    """Return the table of raw document bodies and their metadata at ``path``."""
    return table_partitioned_by_filename(
        spark, path, schemas.RAW_DOCUMENTS, ("raw_key",), buckets
    )


def receipt_table(spark: SparkSession, raw_path: str) -> Table:
    """Return a raw zone's table of request outcomes, which is hidden from document readers."""
    path = posixpath.join(raw_path, "_ingest", "receipts")
    key = ("request_id", "requested_at")
    return Table(spark, path, schemas.FETCH_RECEIPTS, by_month("requested_at"), key=key)
