"""Date and period expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cambist.functions.values import ColumnOrName, column, floor_div

MICROS_PER_SECOND = 1_000_000
HOUR_S = 3_600
DAY_S = 86_400

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD string, returning null for invalid dates and other formats."""
    text = column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_date(date: ColumnOrName) -> Column:
    """Format a date as YYYY-MM-DD."""
    return column(date).cast("string")


def format_month(date: ColumnOrName) -> Column:
    """Format a date as YYYY-MM."""
    return F.substring(format_date(date), 1, 7)


def period_index(ts: ColumnOrName, period_s: Column | int) -> Column:
    """Return the index of the half-open period containing ``ts``, counted from the epoch."""
    return floor_div(F.unix_seconds(ts), period_s)


def period_start(period: ColumnOrName, period_s: Column | int) -> Column:
    """Return the start timestamp for a period index."""
    return F.timestamp_seconds(column(period) * period_s)


def truncate_to_period(ts: ColumnOrName, period_s: Column | int) -> Column:
    """Truncate ``ts`` to the start of its period."""
    return period_start(period_index(ts, period_s), period_s)


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(ts, DAY_S).cast("int"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end`` as an integer, for exact comparisons."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift_timestamp(
    ts: ColumnOrName, seconds: Column | int = 0, micros: int = 0
) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    offset = F.lit(seconds).cast("bigint") * MICROS_PER_SECOND + micros
    return F.timestamp_micros(F.unix_micros(ts) + offset)
