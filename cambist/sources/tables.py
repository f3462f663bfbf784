"""Tables stored as plain partitioned directories that any Spark reader can open.

Every write can be retried after an interruption. Each table supports a single writer at a time.
"""

import posixpath
import random
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cambist.functions.times import DAY_S, format_date, format_month, utc_day
from cambist.functions.values import ColumnOrName, floor_div
from cambist.sources import files
from cambist.sources.scratch import materialized

# By default, Spark truncates timestamps to milliseconds in text formats.
MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
READ_OPTIONS = {"parquet": {}, "json": {}, "csv": {**_CSV_DIALECT, "multiLine": "true"}}
WRITE_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {},
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": MICROSECOND_TIMESTAMP_FORMAT,
    },
}

# Readers skip names that begin with an underscore.
_STAGING = "_staging"
_DRAFT = "_draft"
_PENDING = "_pending"
_PUBLISHED = "_published"


class Partitioning(NamedTuple):
    """A partition column's name and the expression that computes its string value.

    Cardinality must be low (e.g. days or hash buckets): jobs collect the values to prune scans.
    """

    name: str
    value: Column


def partition_by_day(ts: ColumnOrName) -> Partitioning:
    """Partition by UTC day."""
    return Partitioning("day", format_date(utc_day(ts)))


def list_day_partitions_until(table: "Table", cutoff: datetime) -> set[str]:
    """List the :func:`partition_by_day` partitions through the cutoff's day, comparing by name."""
    table.recover()
    return {
        day
        for day in table.partitions()
        if day <= cutoff.astimezone(UTC).date().isoformat()
    }


class DayParts(NamedTuple):
    """Splits each UTC day into equal time buckets, so that a stream rewrites only the latest."""

    buckets: int

    @classmethod
    def of_table(
        cls, spark: SparkSession, path: str, requested: int | None = None
    ) -> "DayParts":
        """Resolve the layout like :func:`resolve_bucket_count`, with the default capped at 24."""
        return cls.of_tables(spark, [path], requested)

    @classmethod
    def of_tables(
        cls, spark: SparkSession, paths: list[str], requested: int | None
    ) -> "DayParts":
        """Resolve the layout shared by several tables, any of which may have been written first."""
        stored = next(
            filter(
                None,
                (_get_stored_bucket_count(spark, path, requested) for path in paths),
            ),
            None,
        )
        return cls(stored or requested or min(_get_default_bucket_count(spark), 24))

    def by(self, ts: ColumnOrName) -> Partitioning:
        """Partition by the time bucket of ``ts``."""
        return Partitioning("day_part", self._name(self._number(ts)))

    def covering(
        self, rows: DataFrame, start: ColumnOrName, end: ColumnOrName
    ) -> set[str]:
        """Return the partitions that overlap any row's range from ``start`` to ``end``."""
        ranges = (
            rows.select(self._number(start), self._number(end))
            .toDF("first", "last")
            .distinct()
        )
        bucket_ids = ranges.select(
            F.explode(F.sequence("first", "last")).alias("number")
        )
        return set(
            bucket_ids.agg(F.collect_set(self._name(F.col("number")))).first()[0]
        )

    def _number(self, ts: ColumnOrName) -> Column:
        return floor_div(F.unix_seconds(ts) * self.buckets, DAY_S)

    def _name(self, bucket_id: Column) -> Column:
        day = F.date_from_unix_date(floor_div(bucket_id, self.buckets).cast("int"))
        return F.concat(
            format_date(day), F.lit("."), _bucket_name(bucket_id, self.buckets)
        )


def by_month(ts: ColumnOrName) -> Partitioning:
    """Partition by UTC month."""
    return Partitioning("month", format_month(utc_day(ts)))


def partition_by_hash(*columns: str, buckets: int) -> Partitioning:
    """Partition into a fixed number of hash buckets, for tables without a time column."""
    return Partitioning("bucket", _bucket_name(F.xxhash64(*columns), buckets))


def resolve_bucket_count(
    spark: SparkSession, path: str, requested: int | None = None
) -> int:
    """Return the bucket count for the table at ``path``. More buckets mean smaller rewrites.

    The count is encoded in partition names, so an existing table keeps its count and rejects any
    other. A new table uses ``requested``, defaulting to one bucket per four cluster cores.
    """
    return (
        _get_stored_bucket_count(spark, path, requested)
        or requested
        or _get_default_bucket_count(spark)
    )


def _get_stored_bucket_count(
    spark: SparkSession, path: str, requested: int | None
) -> int | None:
    name = next(
        (name for name in files.iter_child_names(spark, path) if "=" in name), None
    )
    if name is None:
        return None
    match = re.search(r"\dof(\d+)\Z", name)
    if not match or requested not in (None, int(match[1])):
        raise ValueError(f"{path} is laid out in other buckets: it has {name}")
    return int(match[1])


def _get_default_bucket_count(spark: SparkSession) -> int:
    return max(2, spark.sparkContext.defaultParallelism // 4)


def _bucket_name(number: Column, buckets: int) -> Column:
    return F.concat(
        F.pmod(number, F.lit(buckets)).cast("string"), F.lit(f"of{buckets}")
    )


class RowCountMismatch(RuntimeError):
    """Raised when a staged copy of a table does not have the expected row count."""


@dataclass(frozen=True)
class _PartitionedFolder:
    spark: SparkSession
    path: str
    schema: str | StructType
    partitioning: Partitioning
    file_format: str = "parquet"

    @cached_property
    def _struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def scan(self) -> DataFrame:
        """Read all rows, including the partition column. A missing table reads as empty."""
        return self._scan(self.path)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), without the partition column."""
        return self._scan(self.path, partitions).select(self._struct.names)

    def partitions(self) -> set[str]:
        """List the existing partitions."""
        return self._partitions_in(self.path)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return set(rows.agg(F.collect_set(self.partitioning.value)).first()[0])

    def _partitions_in(self, folder: str) -> set[str]:
        prefix = f"{self.partitioning.name}="
        names = files.list_child_names(self.spark, folder)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def _folder_of(self, partition: str, parent: str) -> str:
        return posixpath.join(parent, f"{self.partitioning.name}={partition}")

    def _scan(
        self, folder: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Load partitions by path, which, unlike a filter, avoids listing the others' files."""
        if partitions is None:
            paths = [folder] if files.exists(self.spark, folder) else []
        else:
            existing = self._partitions_in(folder).intersection(partitions)
            paths = [
                self._folder_of(partition, folder) for partition in sorted(existing)
            ]
        schema = StructType(list(self._struct)).add(self.partitioning.name, "string")
        options = (
            {"basePath": folder, **READ_OPTIONS[self.file_format]} if paths else {}
        )
        return self.spark.read.load(paths, self.file_format, schema, **options).select(
            schema.names
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows for writing: small partitions share a task, large ones are split."""
        name, value = self.partitioning
        return rows.select(*self._struct.names, value.alias(name)).hint(
            "rebalance", name
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format(self.file_format).options(
            **WRITE_OPTIONS[self.file_format]
        )

    def _save(
        self, rows: DataFrame, folder: str, mode: str, *subpartition_cols: str
    ) -> None:
        """Append to or overwrite only the partitions present in ``rows``."""
        writer = (
            self._writer(rows)
            .partitionBy(self.partitioning.name, *subpartition_cols)
            .mode(mode)
        )
        writer.option("partitionOverwriteMode", "dynamic")
        # With the default attempt ID, the commit would include orphaned files from a killed job.
        writer.option(
            "mapreduce.job.application.attempt.id",
            random.SystemRandom().getrandbits(31),
        )
        writer.save(folder)


@dataclass(frozen=True)
class IdempotentAppendTable(_PartitionedFolder):
    """An append-only table that identifies each batch, so that retries add no duplicates."""

    def append(self, rows: DataFrame, batch_id: str | int) -> None:
        """Append a batch. A retry with the same ID overwrites the previous attempt's files."""
        batch = self._laid_out(rows).withColumn("delivery", F.lit(str(batch_id)))
        self._save(batch, self.path, "overwrite", "delivery")


@dataclass(frozen=True)
class Table(_PartitionedFolder):
    """A table that supports upserts and deletes. Rows with the same ``key`` share a partition.

    A change rewrites only the partitions that contain outdated rows, and appends to the others.
    It is fully staged before the table is modified, and the next write completes an interrupted
    change, so unaffected rows in a rewritten partition are never lost.
    """

    key: tuple[str, ...] = ()

    def append(self, rows: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self.recover()
        self._save(self._laid_out(rows), self.path, "append")

    def insert_missing(self, rows: DataFrame) -> None:
        """Insert rows with new keys, without rewriting any file. Evaluates ``rows`` twice."""
        if not self.is_new():
            rows = rows.join(
                self.read(self.partitions_of(rows)), list(self.key), "left_anti"
            )
        self.append(rows)

    def upsert(self, rows: DataFrame, outdated: DataFrame | None = None) -> None:
        """Delete the existing rows whose keys are in ``outdated``, and insert ``rows``.

        ``outdated`` defaults to ``rows``. The inputs are evaluated several times.
        """
        keys = (rows if outdated is None else outdated).select(*self.key)
        if stale_partitions := self._partitions_holding(keys):
            unchanged = self.read(stale_partitions).join(
                keys, list(self.key), "left_anti"
            )
            rows = unchanged.unionByName(rows.select(unchanged.columns))
        self._change(rows, stale_partitions)

    def exchange(self, existing: DataFrame, rows: DataFrame) -> None:
        """Replace the ``existing`` rows with ``rows``. Rows present in both trigger no write."""
        if self.is_new():
            self._change(rows, set())
            return
        columns = self._struct.names
        old, new = (
            df.select(*columns, F.lit(df is rows).alias("_is_new"))
            for df in (existing, rows)
        )
        versions = (
            old.unionByName(new)
            .groupBy(columns)
            .agg(F.collect_set("_is_new").alias("_in"))
        )
        with materialized(versions.filter(F.size("_in") == 1)) as changes:
            self.upsert(changes.filter(F.col("_in")[0]), outdated=changes)

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Merge rows with unique keys; ``combine`` reduces existing and new rows to one per key."""
        if self.is_new():
            self.append(rows)
            return
        with materialized(rows.select(self._struct.names)) as incoming:
            stale_partitions = self._partitions_holding(incoming)
            self._change(
                combine(self.read(stale_partitions).unionByName(incoming)),
                stale_partitions,
            )

    def delete(
        self, condition: Column, partitions: Collection[str] | None = None
    ) -> None:
        """Delete the rows matching ``condition`` from the given partitions (all by default)."""
        self.recover()
        if stale_partitions := self.partitions_of(
            self.read(partitions).filter(condition)
        ):
            self._change(
                self.read(stale_partitions).filter(~condition.eqNullSafe(True)),
                stale_partitions,
            )

    def replace(self, rows: DataFrame, expected_rows: int | None = None) -> None:
        """Overwrite the table with ``rows``, aborting if the count is not ``expected_rows``."""
        partition_values = F.collect_set(self.partitioning.name)
        stale_partitions = (
            set()
            if self.is_new()
            else set(self.scan().agg(partition_values).first()[0])
        )
        self._change(rows, stale_partitions, expected_rows)

    def mirror(self, rows: DataFrame) -> None:
        """Like :meth:`replace`, but write only the partitions whose count or checksum differs."""
        if self.is_new():
            self._change(rows, set())
            return
        # Seed each hash with the column name, as nulls would otherwise not affect the checksum.
        column_hashes = (F.xxhash64(F.lit(name), name) for name in self._struct.names)
        checksum = F.xxhash64(*column_hashes).cast("decimal(20)")
        sign = F.col("_sign")
        incoming = rows.select(self._struct.names).withColumn("_sign", F.lit(1))
        diffs = (
            incoming.unionByName(self.read().withColumn("_sign", F.lit(-1)))
            .groupBy(self.partitioning.value.alias("partition"))
            .agg(((F.sum(sign) != 0) | (F.sum(sign * checksum) != 0)).alias("differs"))
        )
        if stale_partitions := set(
            diffs.filter("differs").agg(F.collect_set("partition")).first()[0]
        ):
            self._change(
                rows.filter(self.partitioning.value.isin(stale_partitions)),
                stale_partitions & self.partitions(),
            )

    def is_new(self) -> bool:
        """Return whether the table has no partitions, after recovering any interrupted change."""
        self.recover()
        return not self.partitions()

    def recover(self) -> None:
        """Complete any change that an earlier job staged but did not finish committing."""
        staging_root = posixpath.join(self.path, _STAGING)
        for name in files.list_child_names(self.spark, staging_root):
            staged_path = posixpath.join(staging_root, name)
            if files.exists(self.spark, posixpath.join(staged_path, _PENDING)):
                self._publish(staged_path)

    def _partitions_holding(self, keys: DataFrame) -> set[str]:
        if self.is_new():
            return set()
        existing_keys = self.read(self.partitions_of(keys)).select(*self.key).distinct()
        return self.partitions_of(existing_keys.join(keys, list(self.key), "left_semi"))

    def _change(
        self,
        rows: DataFrame,
        stale_partitions: set[str],
        expected_rows: int | None = None,
    ) -> None:
        """Stage and commit ``rows``, overwriting stale partitions and appending to the others."""
        staging_root = posixpath.join(self.path, _STAGING)
        with files.temporary_folder(self.spark, staging_root, "change") as staged_path:
            self._save(self._laid_out(rows), staged_path, "append")
            if (
                expected_rows is not None
                and (count := self._scan(staged_path).count()) != expected_rows
            ):
                raise RowCountMismatch(
                    f"{staged_path} holds {count} rows instead of {expected_rows}"
                )
            # Rename the manifest of stale partitions to pending only once it is complete.
            draft_path = posixpath.join(staged_path, _DRAFT)
            for folder in (
                draft_path,
                *(
                    self._folder_of(partition, draft_path)
                    for partition in stale_partitions
                ),
            ):
                files.make_folder(self.spark, folder)
            files.rename(self.spark, draft_path, posixpath.join(staged_path, _PENDING))
            self._publish(staged_path)

    def _publish(self, staged_path: str) -> None:
        """Commit a staged change. Every step is idempotent."""
        pending_path = posixpath.join(staged_path, _PENDING)
        stale_partitions = self._partitions_in(pending_path)
        staged_partitions = self._partitions_in(staged_path)
        if stale_partitions & staged_partitions:
            self._save(
                self._scan(staged_path, stale_partitions), self.path, "overwrite"
            )
        # Dynamic overwrite skips partitions with no incoming rows, so truncate those explicitly.
        paths_to_truncate = (
            self._folder_of(partition, self.path)
            for partition in stale_partitions - staged_partitions
        )
        files.run_concurrently(
            lambda path: self._writer(self.read(())).save(path, mode="overwrite"),
            paths_to_truncate,
        )
        for partition in staged_partitions - stale_partitions:
            source, target = (
                self._folder_of(partition, parent)
                for parent in (staged_path, self.path)
            )
            files.move_contents(self.spark, source, target)
        files.rename(self.spark, pending_path, posixpath.join(staged_path, _PUBLISHED))


def store(
    rows: DataFrame,
    path: str,
    partitioning: Partitioning,
    expected_rows: int | None = None,
) -> Table:
    """Create or overwrite the Parquet table at ``path`` with ``rows``."""
    table = Table(rows.sparkSession, path, rows.schema, partitioning)
    table.replace(rows, expected_rows)
    return table
