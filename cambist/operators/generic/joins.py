"""Joins on potentially skewed keys, before or after an aggregation on the same keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *also: Column,
) -> DataFrame:
    """Perform an inner or left equi-join that lets AQE split a skewed key across tasks.

    Spark optimizes a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. An aggregation on the same keys, before or after, rules
    that out. Also joining on the key hash forces separate shuffles without changing the result.
    A side that is small enough is still broadcast. ``also`` holds additional join conditions.
    """
    right_keys = [f"_right_{key}" for key in keys]
    key_conditions = [
        F.col(key) == F.col(right_key) for key, right_key in zip(keys, right_keys)
    ]
    conditions = [F.hash(*keys) == F.hash(*right_keys), *key_conditions, *also]
    renamed = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    return left.join(renamed, conditions, how).drop(*right_keys)
