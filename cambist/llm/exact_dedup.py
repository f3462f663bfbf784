"""Exact deduplication of byte-identical texts.

Each partition counts the 64-bit fingerprints of its texts in counting quotient filters, one per
fingerprint range, and a single task merges the filters for each range. A text whose fingerprint
occurs once is unique. Only the remaining candidates are compared byte for byte, so a fingerprint
collision adds work but never drops a document.

The counts also identify hot groups. Their texts go directly to the byte comparison, where
map-side aggregation means each text is shuffled once per task rather than once per row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist.llm.hot_groups import join_groups, split_hot_groups
from cambist.llm.quotient_filter import CountingQuotientFilter
from cambist.llm.text import first_row_per_group, to_keyed_rows, null_to_empty
from cambist.operators.generic.joins import splittable_join
from cambist.sources.scratch import materialize

_ROWS_PER_RANGE = 2**19
_MIN_RANGE_BITS = 5


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Group identical texts and mark the row with the largest id in each group as the one to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input
    row; only the id and text columns are read. Null text is treated as empty, and null ids sort
    lowest. Duplicate rows each count towards the group size, and every row whose id matches its
    group's ``keep_id`` is ``kept``. ``fingerprint_bits`` (8 to 64) does not affect the result:
    fewer bits give smaller filters but more candidates to compare.
    """
    fingerprinted = docs.select(
        F.col(id_col).alias("doc_id"),
        null_to_empty(text_col).alias("text"),
        _fingerprint(text_col, fingerprint_bits).alias("fingerprint"),
    )
    duplicate_fingerprints = materialize(
        find_duplicate_fingerprints(fingerprinted, fingerprint_bits)
    )
    is_candidate = F.col("count").isNotNull()
    with_counts = materialize(
        join_groups(
            fingerprinted, duplicate_fingerprints, "fingerprint", "count"
        ).select(
            "doc_id",
            "count",
            F.sha2("text", 256).alias("text_sha256"),
            F.when(is_candidate, F.col("text").cast("binary")).alias("bytes"),
        )
    )

    # Group by the exact bytes, then join back on the digest so that the join carries no text.
    candidates = with_counts.filter(is_candidate)
    groups = candidates.groupBy("bytes", "text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    verified = join_groups(
        candidates, materialize(groups.drop("bytes")), "text_sha256", "group_size"
    )
    unique_rows = with_counts.filter(~is_candidate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return verified.unionByName(unique_rows).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_exact_duplicates` group.

    Unique texts are not shuffled as long as the duplicate fingerprints are few enough to broadcast.
    """
    fingerprinted = to_keyed_rows(docs, _fingerprint(text_col, fingerprint_bits)).toDF(
        "fingerprint", "row"
    )
    duplicate_fingerprints = materialize(
        find_duplicate_fingerprints(fingerprinted, fingerprint_bits)
    )
    hot_rows, other_rows = split_hot_groups(
        fingerprinted, duplicate_fingerprints, "fingerprint", "count"
    )
    unique_rows, other_candidates = (
        splittable_join(other_rows, duplicate_fingerprints, ["fingerprint"], how)
        for how in ("anti", "semi")
    )
    candidates = hot_rows.drop("count").unionByName(other_candidates)
    row = F.col("row")
    deduplicated = first_row_per_group(
        candidates, null_to_empty(row[text_col]).cast("binary"), row[id_col].desc()
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def find_duplicate_fingerprints(fingerprints: DataFrame, bits: int = 64) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once, with its ``count``.

    Fingerprints should be uniformly distributed over ``bits`` bits. The number of ranges grows
    with the row count to keep each merged filter at a few megabytes.
    """
    range_bits = (fingerprints.count() // _ROWS_PER_RANGE).bit_length()
    low_bits = max(2, bits - max(range_bits, _MIN_RANGE_BITS))
    shift = np.uint64(low_bits)
    low_mask = np.uint64(2**low_bits - 1)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_fingerprints = pa.chunked_array(
            [batch["fingerprint"] for batch in batches], pa.int64()
        )
        values, counts = np.unique(
            partition_fingerprints.to_numpy().view(np.uint64), return_counts=True
        )
        range_ids, range_starts = np.unique(values >> shift, return_index=True)
        by_range = zip(
            np.split(values & low_mask, range_starts)[1:],
            np.split(counts, range_starts)[1:],
        )
        filters = [
            CountingQuotientFilter.build(*part, low_bits).to_bytes()
            for part in by_range
        ]
        yield pa.record_batch(
            {
                "range": range_ids.view(np.int64),
                "filter": pa.array(filters, pa.binary()),
            }
        )

    def merge_filters(partial_filters: pa.Table) -> pa.Table:
        filters = map(
            CountingQuotientFilter.from_bytes, partial_filters["filter"].to_pylist()
        )
        values, counts = CountingQuotientFilter.merge(filters, low_bits).items()
        full_fingerprints = (
            np.uint64(partial_filters["range"][0].as_py()) << shift | values
        ).view(np.int64)
        return pa.table(
            {"fingerprint": full_fingerprints[counts > 1], "count": counts[counts > 1]}
        )

    filters = fingerprints.select("fingerprint").mapInArrow(
        build_filters, "range long, filter binary"
    )
    return filters.groupBy("range").applyInArrow(
        merge_filters, "fingerprint long, count long"
    )


def _fingerprint(text_col: str, bits: int) -> Column:
    if not 8 <= bits <= 64:
        raise ValueError("fingerprint_bits must be from 8 to 64")
    return F.shiftrightunsigned(F.xxhash64(null_to_empty(text_col)), 64 - bits)
