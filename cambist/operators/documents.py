"""Validate rate documents, flatten them into rows, and rebuild them from rows.

A document is one JSON object: ``{"base": "EUR", "rates": {date: {currency: number}}}``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist.functions import naming
from cambist.functions.strict_json import (
    exceeds_parser_limits,
    is_json_number_or_null,
    is_json_object,
    json_string,
    to_json_number,
    to_json_string,
    with_parsed_json,
)
from cambist.operators.generic.joins import splittable_join


def parse_documents(
    raw: DataFrame, source_file_fn: Callable[[str], Column] = naming.file_name
) -> DataFrame:
    """Parse and validate every ``.json`` object in a raw zone, in one pass and without a shuffle.

    The columns of ``raw`` are kept, and these are added:

    * ``source_file``: the name under which its rows are loaded, ``source_file_fn("raw_key")``;
    * ``status``: ``ok``, ``empty`` or ``invalid``, with a ``reason`` if invalid;
    * ``base``: null unless the document provides it as a string;
    * ``rates``: date -> currency -> rate, and ``entries``, the rate count; both null if invalid.
    """
    documents = with_parsed_json(
        raw.filter(naming.is_document("raw_key")), "body", "_json", allow_nan=True
    )
    base, rates = (
        F.try_variant_get("_json", path, "variant") for path in ("$.base", "$.rates")
    )
    # The cast yields null at any nesting level that is not a JSON object.
    documents = documents.withColumn(
        "_days", rates.try_cast("map<string, map<string, variant>>")
    )
    days = F.map_values("_days")

    def has_invalid_rate(day: Column) -> Column:
        return F.exists(F.map_values(day), lambda rate: ~is_json_number_or_null(rate))

    reason = (
        F.when(F.isnull("_json") & exceeds_parser_limits("body"), "over_parser_limit")
        .when(F.isnull("_json"), "not_json")
        .when(~is_json_object("_json"), "root_not_object")
        .when(rates.isNotNull() & F.isnull("_days"), "rates_not_object")
        .when(F.exists(days, lambda day: day.isNull()), "day_not_object")
        .when(F.exists(days, has_invalid_rate), "rate_not_number")
    )
    is_valid = F.isnull("reason")
    entry_count = F.aggregate(
        days, F.lit(0).cast("bigint"), lambda total, day: total + F.size(day)
    )
    numeric_rates = F.col("_days").cast("map<string, map<string, double>>")
    status = (
        F.when(~is_valid, "invalid")
        .when(F.col("entries") == 0, "empty")
        .otherwise("ok")
    )
    return (
        documents.withColumn("reason", reason)
        .select(
            *raw.columns,
            source_file_fn("raw_key").alias("source_file"),
            "reason",
            json_string(base).alias("base"),
            F.when(is_valid, F.coalesce(numeric_rates, F.create_map())).alias("rates"),
            F.when(is_valid, F.coalesce(entry_count, F.lit(0))).alias("entries"),
        )
        .withColumn("status", status)
    )


def validate_documents(raw: DataFrame) -> DataFrame:
    """Return each document's validation status and, if it is invalid, the reason."""
    return parse_documents(raw).select("raw_key", "status", "reason")


def find_superseded_documents(parsed: DataFrame) -> DataFrame:
    """Return ``raw_key`` and ``landed_at`` of valid documents superseded for their source file.

    Documents in different folders can share a file name. The greatest key takes precedence,
    with ties broken by the latest ``landed_at``.
    """
    valid_versions = parsed.filter(F.isnull("reason")).select(
        "source_file", F.struct("raw_key", "landed_at").alias("version")
    )
    duplicate_sources = (
        valid_versions.groupBy("source_file")
        .agg(F.max("version").alias("winner"), F.count("*").alias("documents"))
        .filter(F.col("documents") > 1)
    )
    candidates = splittable_join(valid_versions, duplicate_sources, ["source_file"])
    return candidates.filter(F.col("version") < F.col("winner")).select("version.*")


def select_current_documents(parsed: DataFrame, superseded: DataFrame) -> DataFrame:
    """Return the current valid document for each source file, to be loaded into the rate table.

    Anti-joining the few superseded versions avoids shuffling document content, as grouping would.
    """
    superseded_keys = superseded.select(F.struct("raw_key", "landed_at").alias("loser"))
    is_superseded = F.struct("raw_key", "landed_at") == F.col("loser")
    return parsed.filter(F.isnull("reason")).join(
        superseded_keys, is_superseded, "left_anti"
    )


def flatten_rates(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode to one row per document, date and target; no validation, sorting or deduplication."""
    leading_cols = ["source_file", *extra_cols]
    days = parsed.select(*leading_cols, "base", F.explode("rates").alias("date", "day"))
    entries = days.select(
        *leading_cols, "base", "date", F.explode("day").alias("target_currency", "rate")
    )
    return conform_rates(
        entries.withColumnRenamed("base", "base_currency"), *leading_cols
    )


def conform_rates(rates: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols``, then the four rate columns ordered and cast to the table schema."""
    return rates.select(
        *leading_cols,
        F.col("base_currency").cast("string"),
        F.col("target_currency").cast("string"),
        F.col("rate").cast("double"),
        F.col("date").cast("string"),
    )


def transform_manifest(parsed: DataFrame, file_format: str = "parquet") -> DataFrame:
    """Build a lineage manifest with each document's output name, row count and outcome."""
    superseded = find_superseded_documents(parsed).select(
        "raw_key", F.lit(True).alias("shadowed")
    )
    outcome = (
        F.when(F.isnotnull("reason"), "invalid")
        .when(F.col("shadowed"), "shadowed")
        .otherwise("written")
    )
    return parsed.join(superseded, "raw_key", "left").select(
        "raw_key",
        naming.output_key("raw_key", file_format).alias("output_key"),
        F.col("entries").alias("rows"),
        outcome.alias("outcome"),
    )


def audit_metadata(parsed: DataFrame) -> DataFrame:
    """Check each valid document's key and content against its request metadata."""
    start = F.col("start_date")
    end = F.col("end_date")
    base = F.col("base_currency")
    has_metadata = start.isNotNull() & end.isNotNull() & base.isNotNull()
    out_of_range_dates = F.filter(
        F.map_keys("rates"), lambda date: (date < start) | (date > end)
    )
    return parsed.filter(F.isnull("reason")).select(
        "raw_key",
        has_metadata.alias("has_metadata"),
        (F.col("raw_key") == naming.raw_key(base, start, end)).alias("key_matches"),
        F.when(has_metadata, F.col("base").eqNullSafe(base)).alias("base_matches"),
        F.when(has_metadata, F.size(out_of_range_dates).cast("bigint")).alias(
            "days_outside"
        ),
    )


def reconcile_with_table(current_documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare current documents with the rate table and count row differences per source file."""
    join_keys = ["source_file", "date", "target_currency"]
    # Inside a struct, null equals null and NaN equals NaN.
    content = F.struct("base_currency", "rate")
    expected = F.col("expected")
    stored = F.col("stored")
    differences = (
        flatten_rates(current_documents)
        .select(*join_keys, content.alias("expected"))
        .join(rates.select(*join_keys, content.alias("stored")), join_keys, "full")
        .groupBy("source_file")
        .agg(
            F.count(stored).alias("stored_rows"),
            F.count_if(stored.isNull()).alias("missing_rows"),
            F.count_if(expected.isNull()).alias("extra_rows"),
            F.count_if(expected != stored).alias("changed_rows"),
        )
    )
    count_cols = ["missing_rows", "extra_rows", "changed_rows"]
    status = (
        F.when(F.isnull("raw_key"), "no_document")
        .when(F.greatest(*count_cols) == 0, "equal")
        .when(F.col("stored_rows") == 0, "not_loaded")
        .otherwise("different")
    )
    return (
        differences.join(
            current_documents.select("source_file", "raw_key"), "source_file", "full"
        )
        .fillna(0)
        .select("source_file", status.alias("status"), *count_cols)
    )


def encode_documents(rates: DataFrame) -> DataFrame:
    """Rebuild one document per source file and base: the inverse of :func:`flatten_rates`.

    Each day is serialized first, in parallel. The final concatenation is no larger than the
    document that the rows were originally loaded from.
    """

    def collect_json_object(key: str, value: Column) -> Column:
        members = F.collect_set(F.concat(to_json_string(key), F.lit(":"), value))
        return F.concat(F.lit("{"), F.concat_ws(",", F.sort_array(members)), F.lit("}"))

    document_keys = ["source_file", "base_currency"]
    days = rates.groupBy(*document_keys, "date").agg(
        collect_json_object("target_currency", to_json_number("rate")).alias("day"),
        F.count("*").alias("entries"),
    )
    body = F.concat(
        F.lit('{"base":'),
        to_json_string("base_currency"),
        F.lit(',"rates":'),
        collect_json_object("date", F.col("day")),
        F.lit("}"),
    )
    return days.groupBy(*document_keys).agg(
        body.alias("body"),
        F.count("*").alias("days"),
        F.sum("entries").alias("entries"),
    )
