"""Transform: flatten raw documents into the rate table, upserting by source file."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist.functions.naming import file_name, is_document
from cambist.operators import documents
from cambist.operators.generic.joins import splittable_join
from cambist.sources.processed_zone import ProcessedZone
from cambist.sources.raw_files import list_raw_files, read_raw_files, scan_raw_json
from cambist.sources.scratch import materialize, materialized
from cambist.sources.tables import Table


class InvalidDocumentsError(ValueError):
    """Raised when a transform in strict mode finds invalid documents."""


def transform_all(
    raw: DataFrame | str, zone: ProcessedZone, strict: bool = False
) -> DataFrame:
    """Run a full load of the raw zone (a DataFrame or directory path) and return the manifest.

    Each valid document replaces its source file's rows; an empty one deletes them. Other sources
    are unchanged. Invalid documents are quarantined, or raise before any write if ``strict`` is set.
    """
    if isinstance(raw, str):
        raw = scan_raw_json(zone.rates.spark, raw)
    parsed_docs = materialize(parse_for_load(raw, zone.source_of))
    if strict:
        _raise_if_invalid(parsed_docs)
    quarantine_invalid(parsed_docs, zone)
    with materialized(
        documents.find_superseded_documents(parsed_docs)
    ) as superseded_docs:
        replace_by_source(
            documents.select_current_documents(parsed_docs, superseded_docs), zone
        )
    return documents.transform_manifest(parsed_docs, zone.file_format)


def load_changed(raw: DataFrame | str, zone: ProcessedZone) -> DataFrame:
    """Incrementally load sources that are new or whose document landed after their last load.

    Changes are detected from the load history, without scanning the rate table or parsing
    unchanged sources. If ``raw`` is a directory, only the files of changed sources are opened.
    Returns the action taken for each source.
    """
    zone.loads.recover()
    loads = zone.loads.read().select(
        "source_file", "loaded_at", F.col("rows").alias("rows_before")
    )

    def filter_new_or_updated(df: DataFrame) -> DataFrame:
        is_newer = F.isnull("loaded_at") | (F.col("landed_at") > F.col("loaded_at"))
        return df.join(loads, "source_file", "left").filter(is_newer).drop("loaded_at")

    is_directory = isinstance(raw, str)
    listing = list_raw_files(zone.rates.spark, raw) if is_directory else raw
    with_source = listing.withColumn("source_file", zone.source_of("raw_key"))
    changed_sources = materialize(
        filter_new_or_updated(with_source).select("source_file").distinct()
    )
    candidates = splittable_join(
        with_source, changed_sources, ["source_file"], "left_semi"
    )
    with_bodies = read_raw_files(candidates, raw) if is_directory else candidates
    parsed_docs = materialize(parse_for_load(with_bodies, zone.source_of))
    quarantine_invalid(parsed_docs, zone)

    current_docs = documents.select_current_documents(
        parsed_docs, documents.find_superseded_documents(parsed_docs)
    )
    pending_docs = materialize(
        filter_new_or_updated(current_docs).fillna({"rows_before": 0})
    )
    replace_by_source(pending_docs, zone)
    action = (
        F.when(F.col("rows_before") == 0, "insert")
        .when(F.col("entries") == 0, "clear")
        .otherwise("replace")
    )
    rows_after = F.col("entries").alias("rows_after")
    return pending_docs.select(
        "source_file", "raw_key", action.alias("action"), "rows_before", rows_after
    )


def find_pending_documents(
    raw: Table, zone: ProcessedZone, current_landed_at: datetime
) -> DataFrame:
    """Return all documents of sources that have a version not yet loaded or quarantined.

    Timestamps are compared only for equality, so backdated documents are detected too. A document
    that landed at ``current_landed_at`` is always pending, as it may be a second response with the
    same timestamp. Detection reads only keys and timestamps; bodies are read only from the
    affected partitions.
    """
    zone.loads.recover()
    zone.quarantine.recover()
    version_cols = ["raw_key", "landed_at"]
    loaded = zone.loads.read().select("raw_key", F.col("loaded_at").alias("landed_at"))
    processed = loaded.union(zone.quarantine.read().select(version_cols))
    processed = processed.filter(F.col("landed_at") != F.lit(current_landed_at))

    keys = raw.read().filter(is_document("raw_key")).select(version_cols)
    keys = keys.withColumn("source_file", zone.source_of("raw_key"))
    pending_sources = (
        keys.join(processed, version_cols, "left_anti").select("source_file").distinct()
    )
    pending_keys = materialize(
        splittable_join(keys, pending_sources, ["source_file"], "left_semi")
    )
    return raw.read(raw.partitions_of(pending_keys)).join(
        pending_keys, "raw_key", "left_semi"
    )


def parse_for_load(
    raw: DataFrame, source_file_fn: Callable[[str], Column] = file_name
) -> DataFrame:
    """Parse raw documents, retaining ``body`` only for invalid ones so they can be quarantined."""
    parsed_docs = documents.parse_documents(
        raw.select("raw_key", "body", "landed_at"), source_file_fn
    )
    return parsed_docs.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))


def quarantine_invalid(parsed_docs: DataFrame, zone: ProcessedZone) -> None:
    """Upsert invalid documents into the quarantine table and remove those that are now valid."""
    zone.quarantine.upsert(
        parsed_docs.filter(F.isnotnull("reason")), outdated=parsed_docs
    )


def replace_by_source(current_docs: DataFrame, zone: ProcessedZone) -> None:
    """Replace the rate rows of each document's source file, then update the load history.

    ``loaded_at`` is set to the landing time of the document version. This makes reruns
    idempotent, and a document that is overwritten during a load remains pending afterwards.
    """
    zone.settle_naming()
    current_docs = current_docs.withColumnRenamed("landed_at", "loaded_at")
    zone.rates.upsert(
        documents.flatten_rates(current_docs, "loaded_at"), outdated=current_docs
    )
    zone.loads.upsert(current_docs.withColumnRenamed("entries", "rows"))


def _raise_if_invalid(parsed_docs: DataFrame) -> None:
    invalid_docs = parsed_docs.filter(F.isnotnull("reason"))
    count, example = invalid_docs.agg(
        F.count("*"), F.min(F.struct("raw_key", "reason"))
    ).first()
    if count:
        raise InvalidDocumentsError(
            f"{count} invalid document(s), e.g. {example.raw_key}: {example.reason}"
        )
