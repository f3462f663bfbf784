"""Column helpers with no direct built-in Spark equivalent."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a double is neither NaN nor infinite. Returns null for null input.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    return (column(value) > float("-inf")) & (column(value) < float("inf"))


def is_finite_positive(value: ColumnOrName) -> Column:
    """Check whether a double is finite and positive. Returns null for null input."""
    return (column(value) > 0) & (column(value) < float("inf"))


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every 64-bit integer."""
    value, divisor = column(value), F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def ceil_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding towards positive infinity."""
    return -floor_div(-column(value), divisor)


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, column(value))), F.lit(0))


def explode_rows(rows: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Explode each input row into one output row per mapping of column names to values.

    Unlike a union of several selects, this reads and computes the input only once.
    """
    structs = [
        F.struct(*(column(v).alias(name) for name, v in row.items())) for row in rows
    ]
    return F.inline(F.array(*structs))
