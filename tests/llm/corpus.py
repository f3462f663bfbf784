"""Small synthetic corpora and helpers for testing the corpus operators."""

import random
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_same_rows

SYLLABLES = "ba de ki lo mu na pe ri so tu va we".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random pseudo-words interleaved with English stop words."""
    return " ".join(
        (
            rng.choice(["the", "of", "and", "to", "in"])
            if i % 3 == 1
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for i in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a DataFrame of the texts, with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def make_docs_with_source(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and temporary columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*column_names.split(), "a.b"]}
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect one column's values, ordered by ``doc_id``."""
    return [row[0] for row in df.orderBy("doc_id").select(column).collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_columns_match_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches the SQL result on the columns the query selects."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        expected = connection.sql(sql)
        actual = result_df.select(*expected.columns).collect()
        assert_same_rows(list(map(tuple, actual)), expected.fetchall())
