"""Text column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASCII_WHITESPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{ASCII_WHITESPACE}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows with duplicate or null ids by content."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(*content_cols).alias("content")
    )


def to_keyed_rows(df: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return df.select(key.alias("key"), F.struct("*").alias("row"))


def first_row_per_group(
    df: DataFrame, group_col: Column | str, *order_by: Column
) -> DataFrame:
    """Return the first row per group of :func:`to_keyed_rows` output, with deterministic ties.

    Each task prunes its own rows before the shuffle, so groups can be arbitrarily large.
    """
    window = Window.partitionBy(group_col).orderBy(
        *order_by, F.xxhash64(F.to_json("row"))
    )
    return (
        df.withColumn("rank", F.row_number().over(window))
        .filter("rank = 1")
        .drop("rank")
    )
