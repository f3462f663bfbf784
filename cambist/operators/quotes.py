"""Clean and deduplicate the rate table into quotes: one valid rate per currency pair and date.

The rate table keeps every source record, including duplicates and invalid values, so analyses use
quotes instead. A pair has at most one quote per calendar day, however often it was loaded,
which makes it safe to partition a window by pair.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cambist.functions.times import parse_iso_date
from cambist.functions.values import is_finite_positive

PAIR_KEYS = ("base_currency", "target_currency")


def is_valid_rate() -> Column:
    """Check for a base currency, a valid YYYY-MM-DD date and a finite positive rate. Never null."""
    return (
        F.isnotnull("base_currency")
        & F.isnotnull("rate")
        & is_finite_positive("rate")
        & parse_iso_date("date").isNotNull()
    )


def filter_valid_rates(rates: DataFrame) -> DataFrame:
    """Return the valid rows. Their date strings sort chronologically."""
    return rates.filter(is_valid_rate())


def get_current_quotes(rates: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the last loaded valid rate per pair and date, breaking ties by highest rate."""
    return _max_per_key(
        filter_valid_rates(rates),
        (*PAIR_KEYS, "date"),
        "loaded_at",
        "rate",
        *tie_breakers,
    )


def get_quotes_as_of(rates: DataFrame, as_of: datetime) -> DataFrame:
    """Return the quotes that were current at ``as_of``. The filter is pushed down to the scan."""
    return get_current_quotes(rates.filter(F.col("loaded_at") <= F.lit(as_of))).drop(
        "loaded_at"
    )


def newest_quotes(rates: DataFrame) -> DataFrame:
    """Return the quote with the latest date for each pair."""
    return _max_per_key(
        filter_valid_rates(rates), PAIR_KEYS, "date", "loaded_at", "rate"
    )


def pair_date_window() -> WindowSpec:
    """Return a window partitioned by currency pair and ordered by date."""
    return Window.partitionBy(*PAIR_KEYS).orderBy("date")


def with_returns(quotes: DataFrame) -> DataFrame:
    """Add ``previous_date``, ``ratio`` and ``log_return``, relative to the previous quote."""
    ratio = F.col("rate") / F.lag("rate").over(pair_date_window())
    with_ratio = quotes.withColumns(
        {"previous_date": F.lag("date").over(pair_date_window()), "ratio": ratio}
    )
    return with_ratio.withColumn("log_return", F.log("ratio"))


def summarize_source_contributions(rates: DataFrame) -> DataFrame:
    """Count the invalid, superseded and current rows in each source file.

    Overlapping loads accumulate because each date range is a separate source. A source with no
    current quotes is flagged ``is_redundant``: archiving it does not affect any quote analysis.
    """
    totals = rates.groupBy("source_file").agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_valid_rate()).alias("unusable_rows"),
    )
    current_counts = (
        get_current_quotes(rates, "source_file").groupBy("source_file").count()
    )
    current_rows = F.coalesce("count", F.lit(0))
    return totals.join(current_counts, "source_file", "left").select(
        *totals.columns,
        (F.col("row_count") - F.col("unusable_rows") - current_rows).alias(
            "superseded_rows"
        ),
        current_rows.alias("current_rows"),
        (current_rows == 0).alias("is_redundant"),
    )


def _max_per_key(df: DataFrame, keys: tuple[str, ...], *order_cols: str) -> DataFrame:
    """Return the lexicographically greatest tuple of ``order_cols`` for each key."""
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*order_cols)).alias("greatest"))
    return max_rows.select(*keys, "greatest.*")
