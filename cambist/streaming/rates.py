"""Streaming queries over documents and rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cambist.jobs import transform
from cambist.operators import documents, quotes
from cambist.sources.inputs import ensure_parallelism
from cambist.sources.processed_zone import ProcessedZone
from cambist.sources.scratch import materialized
from cambist.sources.tables import Table, resolve_bucket_count, partition_by_hash
from cambist.streaming.runner import for_each_batch


def stream_rates(
    raw: DataFrame,
    processed_path: str,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Load each document into the processed zone once, as it lands.

    A document replaces its source file's rows unless the load log has a greater key for that file,
    or a later version of the same key. A file stream only detects new files: run ``load_changed``
    for documents that are overwritten in place.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        zone = ProcessedZone(batch.sparkSession, processed_path, buckets=buckets)
        zone.loads.recover()
        loaded_version = F.struct(
            "raw_key", F.col("loaded_at").alias("landed_at")
        ).alias("loaded")
        should_load = F.isnull("loaded") | (
            F.struct("raw_key", "landed_at") >= F.col("loaded")
        )
        with materialized(
            transform.parse_for_load(ensure_parallelism(batch), zone.source_of)
        ) as parsed:
            loads = zone.loads.read(zone.loads.partitions_of(parsed)).select(
                "source_file", loaded_version
            )
            transform.quarantine_invalid(parsed, zone)
            current_docs = documents.select_current_documents(
                parsed, documents.find_superseded_documents(parsed)
            )
            with materialized(
                current_docs.join(loads, "source_file", "left").filter(should_load)
            ) as docs_to_load:
                transform.replace_by_source(docs_to_load, zone)

    return for_each_batch(raw, process_batch, processed_path, every)


def latest_rates_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> Table:
    """Return the :func:`stream_latest_rates` lookup table, with one row per currency pair."""
    schema = (
        "base_currency string, target_currency string, date string, rate double, "
        "loaded_at timestamp"
    )
    partitioning = partition_by_hash(
        *quotes.PAIR_KEYS, buckets=resolve_bucket_count(spark, path, buckets)
    )
    return Table(spark, path, schema, partitioning, key=quotes.PAIR_KEYS)


def stream_latest_rates(
    rates: DataFrame, path: str, every: str | None = None, buckets: int | None = None
) -> StreamingQuery:
    """Maintain the latest rate per currency pair. Corrections overwrite it; backfills do not."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        table = latest_rates_table(batch.sparkSession, path, buckets)
        table.merge(quotes.newest_quotes(batch), quotes.newest_quotes)

    return for_each_batch(rates, process_batch, path, every)
