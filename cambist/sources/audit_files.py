"""Read and write audit logs as JSON Lines files, their delivery and archive format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist import schemas
from cambist.sources.inputs import create_file_stream_reader
from cambist.sources.tables import MICROSECOND_TIMESTAMP_FORMAT


def scan_audit_lines(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Recursively read every non-blank line under ``path`` as an audit log row.

    A line that is malformed or has no account or timestamp is returned verbatim in ``message``,
    with null ``account_id`` and ``ts``, so that jobs can quarantine and count it. Files starting
    with ``_`` or ``.`` are markers, checksums or in-progress writes, and are skipped.
    """
    lines_df = (create_file_stream_reader(spark) if streaming else spark.read).text(
        path, recursiveFileLookup=True
    )
    # Use a generator so that each line is parsed once, however many of its fields are read.
    parsed_fields = F.inline(F.array(F.from_json("value", schemas.AUDIT_LOG)))
    log_df = lines_df.filter(F.col("value").rlike(r"\S")).select("value", parsed_fields)
    validated_keys = {
        name: F.when(is_valid_record(), F.col(name)) for name in ("account_id", "ts")
    }
    message = F.when(is_valid_record(), F.col("message")).otherwise(F.col("value"))
    return log_df.withColumns({**validated_keys, "message": message}).drop("value")


def is_valid_record() -> Column:
    """Check that a log row has the account and timestamp needed to assign it to a series."""
    return F.isnotnull("account_id") & F.isnotnull("ts")


def export_audit_log(log_df: DataFrame, path: str) -> None:
    """Write an audit log to a new folder as gzipped JSON Lines that round-trip losslessly."""
    log_df.write.json(
        path, compression="gzip", timestampFormat=MICROSECOND_TIMESTAMP_FORMAT
    )
