"""Naming conventions for request URLs, raw document keys and output keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cambist.functions.values import ColumnOrName, column

DOCUMENT_SUFFIX = ".json"
RATE_TABLE = "exchange_rates"


def form_encode(text: ColumnOrName) -> Column:
    """URL-encode a query parameter as UTF-8, keeping alphanumerics and ``_.-~``; space is ``+``."""
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def build_request_url(
    api_url: ColumnOrName,
    start_date: ColumnOrName,
    end_date: ColumnOrName,
    base: ColumnOrName,
) -> Column:
    """Build the request URL for a date range: ``<api>/<start>..<end>?base=<base>``."""
    return F.concat(
        api_url,
        F.lit("/"),
        start_date,
        F.lit(".."),
        end_date,
        F.lit("?base="),
        form_encode(base),
    )


def raw_key(
    base: ColumnOrName, start_date: ColumnOrName, end_date: ColumnOrName
) -> Column:
    """Build the deterministic raw zone key ``exchange_rates_<base>_<start>_to_<end>.json``."""
    return F.concat(
        F.lit(f"{RATE_TABLE}_"),
        base,
        F.lit("_"),
        start_date,
        F.lit("_to_"),
        end_date,
        F.lit(DOCUMENT_SUFFIX),
    )


def is_document(key: ColumnOrName) -> Column:
    """Check whether a raw zone key has the rate document suffix (case-sensitive)."""
    return column(key).endswith(DOCUMENT_SUFFIX)


def file_name(key: ColumnOrName) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(key, "/", -1)


def output_key(key: ColumnOrName, file_format: str) -> Column:
    """Build the output key for lineage, replacing every ``.json`` with the format's extension."""
    output_name = F.replace(
        file_name(key), F.lit(DOCUMENT_SUFFIX), F.lit(f".{file_format}")
    )
    return F.concat(F.lit(f"{RATE_TABLE}/"), output_name)
