"""Register the rate table in the Spark catalog and run SQL against it."""

import posixpath
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from cambist import schemas
from cambist.functions.naming import RATE_TABLE
from cambist.sources import files
from cambist.sources.tables import READ_OPTIONS

_CURRENT_DATABASE_LOCK = threading.Lock()


def register_rates(
    spark: SparkSession, database: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Register ``<database>.exchange_rates`` as an external table over a folder of rate files.

    The table exposes only the four rate columns. Registering it again points it at ``path`` and
    picks up newly written files. A table in another format needs a separate database.
    """
    location = _ensure_folder_and_database(spark, database, path)
    table = f"{_quote_identifier(database)}.{RATE_TABLE}"
    options = {"recursiveFileLookup": "true", **READ_OPTIONS[file_format]}
    options_sql = ", ".join(
        f"{name} = {_quote_literal(value)}" for name, value in options.items()
    )

    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schemas.RATES}) USING {file_format} "
        f"OPTIONS ({options_sql}) LOCATION {_quote_literal(location)}"
    )
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_literal(location)}")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def register_rates_by_month(spark: SparkSession, database: str, path: str) -> DataFrame:
    """Declare ``<database>.exchange_rates_by_month`` over a copy that ``compact_by_month`` wrote.

    Its partitions are in the catalog, so a query that names a ``month`` lists and reads no other.
    Declaring it again points it at ``path`` and adds the months that are new.
    """
    location = _ensure_folder_and_database(spark, database, path)
    table = f"{_quote_identifier(database)}.{RATE_TABLE}_by_month"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schemas.EXCHANGE_RATES}, month string) "
        f"USING parquet PARTITIONED BY (month) LOCATION {_quote_literal(location)}"
    )
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_literal(location)}")
    for folder in spark.sql(f"SHOW PARTITIONS {table}").toArrow()[0].to_pylist():
        month = folder.removeprefix("month=")
        month_path = posixpath.join(location, folder)
        partition_spec = f"PARTITION (month = {_quote_literal(month)})"
        spark.sql(
            f"ALTER TABLE {table} {partition_spec} SET LOCATION {_quote_literal(month_path)}"
        )
    spark.catalog.recoverPartitions(table)
    return spark.table(table)


def run_sql(spark: SparkSession, sql: str, database: str) -> DataFrame:
    """Resolve a statement against ``database``, then restore the session's current database."""
    with _CURRENT_DATABASE_LOCK:
        previous_database = spark.catalog.currentDatabase()
        spark.sql(f"USE {_quote_identifier(database)}")
        try:
            return spark.sql(sql)
        finally:
            spark.sql(f"USE {_quote_identifier(previous_database)}")


def generate_database_name() -> str:
    """Generate a unique database name so that a trial run's tables don't collide with others."""
    return f"cambist_{uuid.uuid4().hex}"


def _ensure_folder_and_database(spark: SparkSession, database: str, path: str) -> str:
    """Create the table folder and a sibling database if missing; return the table location."""
    files.make_folder(spark, path)
    location = files.qualify_path(spark, path)
    db_location = posixpath.join(posixpath.dirname(location), f"{database}.db")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(db_location)}"
    )
    return location


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
