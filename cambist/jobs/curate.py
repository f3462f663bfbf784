"""Curated rate outputs: current rates, revision history, monthly compaction and CSV export."""

import posixpath
import re
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist import schemas
from cambist.functions.times import parse_iso_date, format_month
from cambist.operators import documents, quotes, revisions
from cambist.sources import files
from cambist.sources.tables import WRITE_OPTIONS, Partitioning, Table, store

# Matches the partition directories and part file name that follow a table's root path.
_PART_FILE_SUFFIX_PATTERN = re.compile(r"(/[^/]+=[^/]*)*/part-[^/]*\Z")


def by_rate_month() -> Partitioning:
    """Partition rates by month, with invalid dates in the ``unknown`` partition."""
    return Partitioning(
        "month", F.coalesce(format_month(parse_iso_date("date")), F.lit("unknown"))
    )


class CurrentRates:
    """Store one rate per currency pair and date in ``table`` and invalid rows in ``quarantine``."""

    def __init__(self, spark: SparkSession, base_path: str):
        def build_table(name: str, *key_cols: str) -> Table:
            path = posixpath.join(base_path, name)
            return Table(
                spark, path, schemas.EXCHANGE_RATES, by_rate_month(), key=key_cols
            )

        self.table = build_table("current_rates", *quotes.PAIR_KEYS, "date")
        self.quarantine = build_table(
            "unusable", "source_file", "loaded_at", "target_currency", "date"
        )

    def merge(self, rates: DataFrame) -> None:
        """Upsert a batch of loaded rates, rewriting only the affected month partitions.

        The latest load takes precedence, so merges are idempotent and order-independent.
        """

        def deduplicate(df: DataFrame) -> DataFrame:
            return quotes.get_current_quotes(df, "source_file")

        self.table.merge(deduplicate(rates), deduplicate)
        self.quarantine.insert_missing(rates.filter(~quotes.is_valid_rate()))


def write_revision_history(rates: DataFrame, path: str) -> Table:
    """Write every version of each daily rate, overwriting any existing history."""
    return store(revisions.build_revision_history(rates), path, by_rate_month())


def compact_by_month(rates: DataFrame, path: str) -> Table:
    """Compact all rows, unchanged, into large files partitioned by month for partition pruning.

    The existing copy is replaced only after the new copy's row count has been verified.
    """
    return store(rates, path, by_rate_month(), expected_rows=rates.count())


def export_csv(rates: DataFrame, base_path: str) -> str:
    """Export the four rate columns as CSV files with a header and return the output path.

    Overwrites only ``exchange_rates_csv`` under ``base_path``. The output path must not overlap
    the source table's path, because CSV files would break reads of that table.
    """
    spark = rates.sparkSession
    path = posixpath.join(base_path, "exchange_rates_csv")
    export_uri = PurePosixPath(files.as_uri(spark, path))
    for table_uri in {
        PurePosixPath(_PART_FILE_SUFFIX_PATTERN.sub("", file_uri))
        for file_uri in rates.inputFiles()
    }:
        if table_uri.is_relative_to(export_uri) or export_uri.is_relative_to(table_uri):
            raise ValueError(
                f"The export at {path} would not lie apart from the rate table"
            )
    documents.conform_rates(rates).write.options(**WRITE_OPTIONS["csv"]).csv(
        path, "overwrite"
    )
    return path
