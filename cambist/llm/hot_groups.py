"""Skew-aware joins between rows and a table of their groups.

A group is hot if it holds more than 0.1% of the rows. There are always fewer than 1,000 hot
groups, so they are broadcast and their rows are not shuffled. Only the remaining rows may be
shuffled, and they contain no hot keys. This does not rely on adaptive query execution (AQE).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambist.operators.generic.joins import splittable_join

MAX_HOT_GROUPS = 1000


def split_hot_groups(
    df: DataFrame, groups: DataFrame, join_key: str, size_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of hot groups joined to their group columns, and the other rows unchanged.

    ``groups`` must have at most one narrow row per ``join_key``, with the group's row count in
    ``size_col``. Both inputs are scanned multiple times. Null keys match no group.
    """
    hot_groups = groups.filter(F.col(size_col) > df.count() // MAX_HOT_GROUPS)
    return df.join(F.broadcast(hot_groups), join_key), df.join(
        F.broadcast(hot_groups), join_key, "left_anti"
    )


def join_groups(
    df: DataFrame, groups: DataFrame, join_key: str, size_col: str
) -> DataFrame:
    """Left join ``df`` to ``groups``, broadcasting the hot groups. See :func:`split_hot_groups`."""
    hot_rows, other_rows = split_hot_groups(df, groups, join_key, size_col)
    return hot_rows.unionByName(splittable_join(other_rows, groups, [join_key], "left"))
