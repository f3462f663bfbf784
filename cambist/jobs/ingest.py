"""Fetch rates by date range, land the responses in the raw zone and record request receipts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambist.operators import fetches
from cambist.sources.raw_zone import raw_table, receipt_table
from cambist.sources.scratch import materialize, materialized
from cambist.sources.transports import Transport


def fetch_ranges(requests: DataFrame, transport: Transport) -> DataFrame:
    """Fetch each distinct request URL and classify the responses.

    Materialize the result before reusing it; otherwise each action would fetch again.
    """
    urls = fetches.with_urls(requests).select("url").distinct()
    return fetches.classify_responses(transport(urls))


def upsert_raw_documents(
    documents: DataFrame,
    raw_path: str,
    now: datetime | None = None,
    buckets: int | None = None,
) -> None:
    """Upsert documents into the raw zone by key."""
    landed = documents.withColumn(
        "landed_at", F.lit(now) if now else F.current_timestamp()
    )
    raw_table(documents.sparkSession, raw_path, buckets).upsert(landed)


def ingest(
    requests: DataFrame,
    transport: Transport,
    raw_path: str,
    now: datetime | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Fetch and land the requested documents, upsert the receipts and return condensed receipts.

    A failed request neither blocks other requests nor overwrites a document. Rerunning a request
    replaces its receipt.
    """
    with materialized(fetch_ranges(requests, transport)) as responses:
        outcomes = materialize(
            fetches.resolve_request_outcomes(fetches.with_urls(requests), responses)
        )
        upsert_raw_documents(
            fetches.build_raw_documents(outcomes, responses), raw_path, now, buckets
        )
    receipt_table(requests.sparkSession, raw_path).upsert(outcomes)
    return fetches.ingest_receipts(outcomes)
