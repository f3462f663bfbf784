"""A query result cache under ``results/``, with lookup by execution id and TTL-based expiry."""

import hashlib
import posixpath
import re
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist.sources import files
from cambist.sources.catalog import run_sql
from cambist.sources.tables import Table, partition_by_day, list_day_partitions_until

# How long a cached result may be reused instead of rerunning its query, and its retention period.
MAX_RESULT_AGE = timedelta(minutes=10)
RESULT_TTL = timedelta(days=1)

_TIME_FORMAT = "%Y%m%dT%H%M%S.%fZ"
_QUERY_FOLDER_PATTERN = re.compile("[0-9a-f]{32}")
# Prefix of the timestamped commit marker, created in a query's folder once its result is complete.
_STORED_AT_PREFIX = "_stored_at-"


class Execution(NamedTuple):
    """The id of a query's stored result, and whether it was a cache hit."""

    id: str
    reused: bool


class ResultStore:
    """Runs SQL and caches the results. Also stores the results of external executions.

    Each query has one folder, named by a hash of the database and SQL text, that holds its latest
    result. The execution id is that hash plus a timestamp. External results, which are text lines
    with a numeric id, number in the millions and share the ``recorded`` table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = posixpath.join(folder, "results")
        self.recorded = Table(
            spark,
            posixpath.join(self.path, "recorded"),
            "query_execution_id bigint, stored_at timestamp, result_lines array<string>",
            partition_by_day("stored_at"),
            key=("query_execution_id", "stored_at"),
        )

    def execute(
        self,
        sql: str,
        database: str,
        now: datetime,
        max_age: timedelta = MAX_RESULT_AGE,
    ) -> Execution:
        """Reuse the cached result if newer than ``max_age``, else run the query and overwrite it.

        With a ``max_age`` of zero the query always runs.
        """
        now = now.astimezone(UTC)
        query_hash = hashlib.sha256(f"{database}\0{sql}".encode()).hexdigest()[:32]
        stored_at = self._stored_at(query_hash)
        if stored_at and timedelta(0) <= now - stored_at < max_age:
            return Execution(f"{query_hash}-{stored_at:{_TIME_FORMAT}}", reused=True)

        folder = posixpath.join(self.path, query_hash)
        _rename_columns_by_position(run_sql(self.spark, sql, database)).write.parquet(
            folder, mode="overwrite"
        )
        files.make_folder(
            self.spark,
            posixpath.join(folder, f"{_STORED_AT_PREFIX}{now:{_TIME_FORMAT}}"),
        )
        return Execution(f"{query_hash}-{now:{_TIME_FORMAT}}", reused=False)

    def read(self, execution_id: str) -> DataFrame:
        """Read the result of a successful execution that has not been overwritten or expired."""
        if not execution_id:
            raise ValueError("An execution id is required")
        query_hash, _, timestamp = execution_id.partition("-")
        folder = posixpath.join(self.path, query_hash)
        if not files.exists(
            self.spark, posixpath.join(folder, _STORED_AT_PREFIX + timestamp)
        ):
            raise RuntimeError(f"No result is stored for execution {execution_id}")
        stored_df = self.spark.read.parquet(folder)
        return stored_df.toDF(*(field.metadata["name"] for field in stored_df.schema))

    def record(self, results_df: DataFrame) -> None:
        """Idempotently insert ``(query_execution_id, stored_at, result_lines)`` rows."""
        self.recorded.insert_missing(results_df)

    def recorded_lines(self, ids_df: DataFrame) -> DataFrame:
        """Join each ``query_execution_id`` to its result, one ``line`` per 1-based ``position``.

        A missing result is flagged ``expired``. Missing and empty results get one row, position 0.
        """
        stored_df = (
            self.recorded.read().drop("stored_at").withColumn("expired", F.lit(False))
        )
        joined_df = ids_df.join(stored_df, "query_execution_id", "left").fillna(
            {"expired": True}
        )
        lines = F.posexplode_outer("result_lines").alias("position", "line")
        position = F.coalesce(F.col("position") + 1, F.lit(0))
        return joined_df.select(*ids_df.columns, "expired", lines).withColumn(
            "position", position
        )

    def expire(self, as_of: datetime, ttl: timedelta = RESULT_TTL) -> None:
        """Delete the rows of every result stored more than ``ttl`` before ``as_of``."""
        cutoff = as_of.astimezone(UTC) - ttl
        day_partitions = list_day_partitions_until(self.recorded, cutoff)
        self.recorded.delete(F.col("stored_at") < F.lit(cutoff), day_partitions)

        def expire_query(query_hash: str) -> None:
            if (stored_at := self._stored_at(query_hash)) and stored_at < cutoff:
                self.spark.range(0).write.parquet(
                    posixpath.join(self.path, query_hash), "overwrite"
                )

        names = files.list_child_names(self.spark, self.path)
        files.run_concurrently(
            expire_query, filter(_QUERY_FOLDER_PATTERN.fullmatch, names)
        )

    def _stored_at(self, query_hash: str) -> datetime | None:
        for name in files.list_child_names(
            self.spark, posixpath.join(self.path, query_hash)
        ):
            if name.startswith(_STORED_AT_PREFIX):
                return datetime.strptime(
                    name, _STORED_AT_PREFIX + _TIME_FORMAT
                ).replace(tzinfo=UTC)
        return None


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Number the columns and keep their names in metadata: Parquet disallows duplicate names."""
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    names = zip(renamed_df.columns, df.columns)
    return renamed_df.select(
        *(F.col(c).alias(c, metadata={"name": name}) for c, name in names)
    )
