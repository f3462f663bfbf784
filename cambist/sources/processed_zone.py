"""The processed zone: the rate table, its load records, and quarantined documents."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist import schemas
from cambist.functions import naming
from cambist.sources import files
from cambist.sources.raw_zone import table_partitioned_by_filename
from cambist.sources.tables import Table

FORMATS = ("parquet", "csv")


def parse_output_format(name: str) -> str:
    """Validate a case-insensitive output format name and return it in lowercase."""
    if name.lower() not in FORMATS:
        raise ValueError(
            f"Unknown output format {name!r}: choose one of {', '.join(FORMATS)}"
        )
    return name.lower()


class ProcessedZone:
    """Three tables under ``<folder>/<format>/``, which keeps CSV and Parquet output separate.

    * ``rates``: the union of all source files' rows. Overlapping files are not deduplicated.
    * ``loads``: the raw document that each source file was loaded from. It is written after
      ``rates``, so any source listed here is fully loaded.
    * ``quarantine``: documents that are currently invalid, with the rejection reason.

    A source is identified by the last segment of its document's key or, with ``whole_keys``, by
    the full key, which suits keys that are derived from requests and have no folders. The first
    load fixes this naming mode and the number of ``buckets``, so later jobs replace the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        buckets: int | None = None,
        whole_keys: bool = False,
    ):
        self.file_format = parse_output_format(file_format)
        self.path = posixpath.join(folder, self.file_format)

        def build_table(
            name: str, schema: str, key: str, stored_as: str = "parquet"
        ) -> Table:
            path = posixpath.join(self.path, name)
            return table_partitioned_by_filename(
                spark, path, schema, (key,), buckets, stored_as
            )

        self.rates = build_table(
            naming.RATE_TABLE, schemas.EXCHANGE_RATES, "source_file", self.file_format
        )
        self.loads = build_table(
            "loads",
            "source_file string, raw_key string, loaded_at timestamp, rows bigint",
            "source_file",
        )
        self.quarantine = build_table(
            "quarantine",
            "raw_key string, landed_at timestamp, reason string, body string",
            "raw_key",
        )
        self._wants_whole_keys = whole_keys
        self._whole_keys_mark = posixpath.join(self.path, "_whole_keys")

    def source_of(self, key_column: str) -> Column:
        """Derive the source name from a document key column, using this zone's naming mode."""
        return (
            F.col(key_column)
            if self._has_whole_keys()
            else naming.file_name(key_column)
        )

    def settle_naming(self) -> None:
        """Persist the source naming mode. Call this before writing the first source."""
        if self._has_whole_keys():
            files.make_folder(self.rates.spark, self._whole_keys_mark)

    def _has_whole_keys(self) -> bool:
        if files.exists(self.rates.spark, self._whole_keys_mark):
            return True
        return self._wants_whole_keys and self.rates.is_new() and self.loads.is_new()

    def adopt(self, rates_df: DataFrame) -> None:
        """Overwrite ``rates`` with externally loaded rows and rebuild ``loads`` from them."""
        self.rates.replace(rates_df)
        self.loads.replace(
            rates_df.groupBy("source_file").agg(
                F.lit(None).cast("string").alias("raw_key"),
                F.max("loaded_at").alias("loaded_at"),
                F.count("*").alias("rows"),
            )
        )
