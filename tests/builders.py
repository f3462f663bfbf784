"""Helpers for building small test inputs."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cambist import schemas

START = datetime(2024, 6, 1, tzinfo=UTC)


class SimulatedFailure(Exception):
    """Raised to simulate a job failing partway through."""


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START`` (midnight UTC)."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from rows, filling omitted trailing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_rate_document(rates: dict, base: str | None = "EUR") -> str:
    """Return the JSON body of an exchange rate document."""
    return json.dumps({"base": base, "rates": rates})


def raw_zone(
    spark: SparkSession, bodies: dict[str, str], landed_s: float = 0
) -> DataFrame:
    """Build a DataFrame of raw documents with null metadata."""
    rows = [
        (key, body, None, None, None, None, at(landed_s))
        for key, body in bodies.items()
    ]
    return make_df(spark, schemas.RAW_DOCUMENTS, rows)


def stop(*_args, **_kwargs):
    """Raise :class:`SimulatedFailure`. Patch this over any function to fail the job at that call."""
    raise SimulatedFailure
