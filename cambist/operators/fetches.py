"""Classify fetch responses and select the one to land in the raw zone for each key."""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist.functions import naming
from cambist.functions.strict_json import exceeds_parser_limits, with_parsed_json
from cambist.functions.times import format_month, utc_day
from cambist.operators.generic.joins import splittable_join

# Feed response timeout, in seconds.
TIMEOUT_S = 30

# Request metadata stored with each document.
_METADATA = ("start_date", "end_date", "base_currency", "source")


def with_urls(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add the ``url`` to fetch and the destination ``raw_key``."""
    return requests.distinct().select(
        "*",
        naming.build_request_url(
            "api_url", "start_date", "end_date", "base_currency"
        ).alias("url"),
        naming.raw_key("base_currency", "start_date", "end_date").alias("raw_key"),
    )


def classify_responses(responses: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """Return each ``url`` with its ``status``, ``http_status``, ``error_text`` and ``body``.

    The status is ``timeout``, ``no_response``, ``http_error``, ``over_parser_limit``, ``not_json``
    or ``ok``. Any JSON value is accepted; the transform step checks whether it contains rates.
    """
    defaults = {"error_text": F.lit(None).cast("string"), "timed_out": F.lit(False)}
    missing = {
        name: value for name, value in defaults.items() if name not in responses.columns
    }
    parsed = with_parsed_json(
        responses.withColumns(missing), "body", "json", allow_nan=True
    )

    http_status = F.col("http_status")
    status = F.col("status")
    classified = parsed.withColumn(
        "status",
        F.when(F.col("timed_out") | (F.col("elapsed_ms") > timeout_s * 1000), "timeout")
        .when(http_status.isNull(), "no_response")
        .when(http_status.between(400, 599), "http_error")
        .when(F.isnotnull("json"), "ok")
        .when(exceeds_parser_limits("body"), "over_parser_limit")
        .otherwise("not_json"),
    )
    default_error = (
        F.when(
            status == "timeout", F.format_string("Answered after %d ms", "elapsed_ms")
        )
        .when(status == "http_error", F.format_string("HTTP Error %d", http_status))
        .when(
            status == "over_parser_limit", "The body is beyond the JSON parser's limits"
        )
    )
    return classified.select(
        "url",
        status,
        F.when(status != "timeout", http_status).alias("http_status"),
        F.coalesce("error_text", default_error).alias("error_text"),
        "body",
    )


def with_status(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the response's ``status``, ``http_status`` and ``error_text`` to each request."""
    is_invalid_json = F.col("status") == "not_json"
    invalid = responses.where(is_invalid_json).withColumn(
        "error_text", _json_decode_error("body")
    )
    statuses = responses.where(~is_invalid_json).unionByName(invalid).drop("body")
    # Scheduled requests repeat the same URL, which skews the join key.
    joined = splittable_join(requests, statuses, ["url"], "left").fillna(
        {"status": "no_response"}
    )
    no_response_error = F.when(
        F.col("status") == "no_response", "The URL was not answered"
    )
    return joined.withColumn("error_text", F.coalesce("error_text", no_response_error))


def resolve_request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``status`` and ``is_landed``, which flags the latest successful request for each key."""
    outcomes = with_status(requests, responses)
    latest = (
        outcomes.where(F.col("status") == "ok")
        .groupBy("raw_key")
        .agg(F.max(F.struct("requested_at", "request_id")).alias("latest"))
        .select("latest.request_id", F.lit(True).alias("is_landed"))
    )
    return outcomes.join(latest, "request_id", "left").fillna({"is_landed": False})


def build_raw_documents(outcomes: DataFrame, responses: DataFrame) -> DataFrame:
    """Build the raw zone rows: one response body per key, with its request metadata."""
    return (
        outcomes.where("is_landed")
        .join(responses, "url")
        .select("raw_key", "body", *_METADATA)
    )


def fetched_versions(outcomes: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each successful response with its key and the metadata of its latest request.

    The result includes that request's ``request_id``, and its timestamp as ``landed_at``.
    """
    request = F.struct(
        F.col("requested_at").alias("landed_at"), "request_id", *_METADATA
    )
    return (
        outcomes.where(F.col("status") == "ok")
        .groupBy("url", "raw_key")
        .agg(F.max(request).alias("last"))
        .join(responses, "url")
        .select("raw_key", "body", "last.*")
    )


def ingest_receipts(outcomes: DataFrame) -> DataFrame:
    """Build a receipt per request. Only successes have a key; no response counts as a timeout."""
    return outcomes.replace("no_response", "timeout", "status").select(
        "request_id",
        "status",
        F.when(F.col("status") == "ok", F.col("raw_key")).alias("key"),
        "start_date",
        "end_date",
        F.col("base_currency").alias("base"),
        "is_landed",
    )


def failed_requests(receipts: DataFrame) -> DataFrame:
    """Return the stored receipts of failed requests, with the ``reason`` and error message."""
    return receipts.where(F.col("status") != "ok").select(
        "request_id",
        "source",
        "requested_at",
        F.col("status").alias("reason"),
        "http_status",
        "error_text",
    )


def feed_health(receipts: DataFrame) -> DataFrame:
    """Summarize request outcomes and the last success time per feed and month."""
    status = F.col("status")
    monthly = receipts.groupBy(
        "source", format_month(utc_day("requested_at")).alias("month")
    )
    return monthly.agg(
        F.count("*").alias("requests"),
        F.count_if(status.isin("timeout", "no_response")).alias("timeouts"),
        F.count_if(status == "http_error").alias("http_errors"),
        F.count_if(status == "not_json").alias("not_json"),
        F.avg((status == "ok").cast("int")).alias("success_rate"),
        F.max(F.when(status == "ok", F.col("requested_at"))).alias("last_success_at"),
    )


def _json_decode_error(body_col: str) -> Column:
    """Return Python's JSON decode error for a body, since Spark's parser reports no reason."""

    def get_decode_error(text: str) -> str:
        try:
            json.loads(text)
        except (ValueError, RecursionError) as error:
            return str(error)
        return "The body is not exactly one JSON value"

    @F.pandas_udf("string")
    def decode_error_udf(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(get_decode_error)

    return decode_error_udf(F.make_valid_utf8(body_col))
