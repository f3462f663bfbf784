"""Helpers for metric dimensions: sets of name/value pairs, with null treated as the empty set."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cambist import schemas
from cambist.functions.values import ColumnOrName


def build_dimensions(values: Mapping[str, Column]) -> Column:
    """Build a dimensions array from names and their values."""
    pairs = [F.struct(F.lit(name), value) for name, value in values.items()]
    return F.array(*pairs).cast(schemas.DIMENSIONS)


def normalize_dimensions(dimensions: ColumnOrName) -> Column:
    """Deduplicate and sort dimensions so that equal sets match in comparisons and joins."""
    return F.sort_array(F.array_distinct(F.coalesce(dimensions, build_dimensions({}))))


def format_dimensions(dimensions: ColumnOrName) -> Column:
    """Format dimensions as a sorted, comma-separated string of distinct ``name=value`` pairs."""
    labels = F.transform(
        dimensions, lambda pair: F.concat(pair["name"], F.lit("="), pair["value"])
    )
    return F.concat_ws(",", F.sort_array(F.array_distinct(labels)))
