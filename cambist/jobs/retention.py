"""Retention: keep query results for 1 day, workflow logs for 30 and audit logs for 90."""

import posixpath
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist import schemas
from cambist.functions.times import DAY_S, shift_timestamp, utc_day
from cambist.sources.scratch import materialize
from cambist.sources.tables import Table, partition_by_day, list_day_partitions_until

# Retention period in days for each table.
RETENTION_DAYS = {"query_executions": 1, "workflow_events": 30, "audit_log": 90}


def get_retained_table(spark: SparkSession, base_path: str, name: str) -> Table:
    """Return a table's retained copy, partitioned by day so expiry touches only the oldest days."""
    return Table(
        spark,
        posixpath.join(base_path, name),
        schemas.TABLES[name],
        partition_by_day(_retention_timestamp(name)),
    )


def apply_retention(
    tables: Mapping[str, DataFrame],
    base_path: str,
    as_of: datetime,
    retention_days: Mapping[str, int] = RETENTION_DAYS,
) -> DataFrame:
    """Sync each table's copy under ``base_path`` so it contains only unexpired rows.

    Only changed day partitions are written: between runs, the new days and the cutoff day.
    Returns the copy's ``kept_rows`` count and the ``expired_rows`` count per table and day.
    """

    def count_by_day(name: str, df: DataFrame, retained: bool) -> DataFrame:
        day = utc_day(_retention_timestamp(name)).alias("day")
        return df.groupBy(
            F.lit(name).alias("table_name"), day, F.lit(retained).alias("kept")
        ).count()

    # Count expired rows first, because the input may be the copy that is about to be overwritten.
    expired_counts = (
        count_by_day(
            name, df.filter(_has_expired(name, as_of, retention_days)), retained=False
        )
        for name, df in tables.items()
    )
    counts = [materialize(reduce(DataFrame.unionByName, expired_counts))]
    for name, df in tables.items():
        table = get_retained_table(df.sparkSession, base_path, name)
        table.mirror(df.filter(~_has_expired(name, as_of, retention_days)))
        counts.append(count_by_day(name, table.read(), retained=True))

    grouped_counts = reduce(DataFrame.unionByName, counts).groupBy("table_name", "day")
    report = grouped_counts.pivot("kept", [True, False]).sum("count").fillna(0)
    return report.toDF("table_name", "day", "kept_rows", "expired_rows")


def delete_expired_rows(
    spark: SparkSession,
    base_path: str,
    as_of: datetime,
    retention_days: Mapping[str, int] = RETENTION_DAYS,
) -> None:
    """Delete expired rows from the copies in place, without listing partitions after the cutoff."""
    for name in retention_days:
        table = get_retained_table(spark, base_path, name)
        cutoff = as_of.astimezone(UTC) - timedelta(retention_days[name])
        table.delete(
            _has_expired(name, as_of, retention_days),
            list_day_partitions_until(table, cutoff),
        )


def _retention_timestamp(name: str) -> Column:
    return (
        F.coalesce("finished_at", "submitted_at")
        if name == "query_executions"
        else F.col("ts")
    )


def _has_expired(
    name: str, as_of: datetime, retention_days: Mapping[str, int]
) -> Column:
    return _retention_timestamp(name) < shift_timestamp(
        F.lit(as_of), -retention_days[name] * DAY_S
    )
