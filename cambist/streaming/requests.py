"""Fetch requests as they arrive and keep the rate table in sync with updated documents."""

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambist.jobs.ingest import fetch_ranges
from cambist.jobs.pipeline import PipelineConfig
from cambist.jobs.transform import replace_by_source
from cambist.operators import documents, fetches
from cambist.operators.generic.joins import splittable_join
from cambist.sources.raw_zone import receipt_table, table_partitioned_by_filename
from cambist.sources.scratch import materialized
from cambist.sources.tables import Table
from cambist.sources.transports import Transport
from cambist.streaming.runner import for_each_batch

_VERSION_SCHEMA = "raw_key string, landed_at timestamp, request_id bigint"


class RequestTables:
    """The data lake zones and the state tables maintained by :func:`stream_requests`.

    Each successful request is a version of its key, ordered by request time and then request ID.
    ``landed`` tracks the version in the raw zone, ``loaded`` tracks the version in the rate table,
    and ``invalid`` quarantines every version that could not be loaded.
    """

    def __init__(self, spark: SparkSession, config: PipelineConfig):
        self.raw = config.raw_zone(spark)
        self.zone = config.processed_zone(spark)
        self.folder = posixpath.join(self.zone.path, "requests")

        def build_table(name: str, schema: str, *extra_keys: str) -> Table:
            path = posixpath.join(self.folder, name)
            return table_partitioned_by_filename(
                spark, path, schema, ("raw_key", *extra_keys), config.buckets
            )

        self.landed = build_table("landed", _VERSION_SCHEMA)
        self.loaded = build_table("loaded", _VERSION_SCHEMA)
        quarantine_schema = f"{_VERSION_SCHEMA}, reason string, body string"
        self.invalid = build_table(
            "invalid", quarantine_schema, "landed_at", "request_id"
        )

    def rates_by_request(self) -> DataFrame:
        """Return the rates loaded by the stream, each with its ``raw_key`` and ``request_id``."""
        loaded = self.loaded.read().withColumn(
            "source_file", self.zone.source_of("raw_key")
        )
        rates = splittable_join(self.zone.rates.read(), loaded, ["source_file"])
        return documents.conform_rates(rates, "raw_key", "request_id")


def stream_requests(
    requests: DataFrame,
    transport: Transport,
    config: PipelineConfig,
    every: str | None = None,
) -> StreamingQuery:
    """Fetch, land and load a stream of requests. Results are independent of arrival order.

    A key's latest version replaces its document, and its latest valid version replaces its rows,
    even if that version is empty. Failed requests and invalid versions never delete rows.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        tables = RequestTables(batch.sparkSession, config)
        with (
            materialized(fetch_ranges(batch, transport)) as responses,
            materialized(
                fetches.with_status(fetches.with_urls(batch), responses)
            ) as outcomes,
        ):
            receipt_table(batch.sparkSession, config.raw_path).upsert(outcomes)
            fetched = fetches.fetched_versions(outcomes, responses)
            with materialized(
                documents.parse_documents(fetched, tables.zone.source_of)
            ) as parsed:
                _apply_versions(parsed, tables)

    folder = RequestTables(requests.sparkSession, config).folder
    return for_each_batch(requests, process_batch, folder, every)


def _apply_versions(parsed: DataFrame, tables: RequestTables) -> None:
    """Write each version before recording it, so that a retry completes an interrupted batch."""
    tables.invalid.insert_missing(parsed.filter(F.isnotnull("reason")))
    with materialized(
        _filter_newer_versions(parsed.drop("rates"), tables.landed)
    ) as latest:
        tables.raw.upsert(latest)
        tables.landed.upsert(latest)
    valid = parsed.filter(F.isnull("reason")).drop("body")
    with materialized(_filter_newer_versions(valid, tables.loaded)) as latest:
        replace_by_source(latest, tables.zone)
        tables.loaded.upsert(latest)


def _filter_newer_versions(versions: DataFrame, state_table: Table) -> DataFrame:
    state_table.recover()
    version = F.struct("landed_at", "request_id")
    existing = state_table.read(state_table.partitions_of(versions)).select(
        "raw_key", version.alias("held")
    )
    row_num = F.row_number().over(Window.partitionBy("raw_key").orderBy(version.desc()))
    latest = versions.withColumn("age", row_num).filter(F.col("age") == 1)
    return latest.join(existing, "raw_key", "left").filter(
        F.isnull("held") | (version > F.col("held"))
    )
