"""Near-duplicate detection using 64-bit SimHash fingerprints.

Fingerprints are split into ``k // 2 + 1`` segments, so any pair within Hamming distance ``k`` has a
segment that differs in at most one bit (Zhang et al., "HmSearch", 2013). Each segment value is
indexed by its one-bit deletion variants, an equi-join on those variants finds values one bit apart,
and the candidate fingerprints with equal or neighboring values are verified.

Duplicate groups of any size are never collected in a single task or expanded into all pairs:

* Only distinct fingerprints are searched, and only distinct segment values are indexed. A variant
  therefore maps to at most two values.
* Fingerprints that share a value are hash-partitioned into blocks and verified per block pair.
* Each task emits only a spanning forest of its verified edges, which preserves connectivity.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist.llm.arrays import map_texts, concat_ranges, iter_slices
from cambist.llm.text import first_row_per_group, to_keyed_rows, row_key
from cambist.operators.generic.graphs import connected_components
from cambist.operators.generic.joins import splittable_join
from cambist.sources.scratch import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16
_PAIR_BATCH_SIZE = 2**20


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting repeated
    shingles each time. Text is split on ASCII whitespace, and only A-Z is lowercased. Text with
    fewer than ``shingle_words`` words is one shingle; null text or text with no words hashes to 0.
    """

    def hash_text(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        hashes = np.fromiter(digests, np.uint64)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.cast(pa.large_binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(hash_batch, text, pa.int64())


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row, including duplicates, with ``doc_id``, ``fingerprint``,
    ``component_id`` (the group's minimum id), ``row_key`` and ``keep_key`` (the ``row_key`` of the
    group's canonical row). Only the id and text columns are read. Null and empty texts have
    fingerprint zero and are matched normally. Rows with a null id are also matched normally, and
    ``component_id`` is null only if every id in the group is null.
    """
    fingerprinted = materialize(
        docs.select(
            row_key(id_col, text_col).alias("row_key"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.col("row_key.id").isNull().alias("lacks_id"), "row_key")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )

    components = connected_components(
        find_spanning_edges(distinct, max_distance), scope=[]
    )
    members = components.toDF("fingerprint", "component").join(distinct, "fingerprint")
    canonical_keys = members.groupBy("component").agg(F.min("least").alias("leader"))
    assignments = splittable_join(members.drop("least"), canonical_keys, ["component"])
    keep_keys = distinct.join(assignments, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "least")["row_key"].alias("keep_key")
    )
    return splittable_join(fingerprinted, keep_keys, ["fingerprint"]).select(
        F.col("row_key.id").alias("doc_id"),
        "fingerprint",
        F.col("keep_key.id").alias("component_id"),
        "row_key",
        "keep_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping all columns of the row with the minimum id.

    No text is shuffled as long as the set of dropped rows is small enough to broadcast.
    """
    groups = find_near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    is_canonical = (F.col("row_key") == F.col("keep_key")).alias("leads")
    key_counts = groups.groupBy(F.col("row_key").alias("key"), is_canonical).count()
    dup_keys = materialize(
        key_counts.filter(~F.col("leads") | (F.col("count") > 1)).drop("count")
    )

    rows = to_keyed_rows(docs, row_key(id_col, text_col))
    canonical_dups = splittable_join(
        rows, materialize(dup_keys.filter("leads")), ["key"], "semi"
    )
    canonical_unique = splittable_join(rows, dup_keys, ["key"], "left_anti")
    return canonical_unique.unionByName(
        first_row_per_group(canonical_dups, "key")
    ).select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, block_size: int = 512
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the near-duplicate graph of distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within ``max_distance`` would.
    ``block_size`` is the average block size for a skewed segment value; it does not affect groups.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    segments = fingerprints.select(
        "fingerprint", F.inline(_segments(max_distance // 2 + 1))
    )
    segment_keys = ["first_bit", "last_bit", "value"]
    values = materialize(
        segments.groupBy(*segment_keys).agg(
            F.count("*").alias("n_members"),
            F.ceil(F.count("*") / block_size).alias("n_blocks"),
        )
    )
    blocks = (
        splittable_join(segments, values, segment_keys)
        .groupBy(
            "first_bit",
            "value",
            F.pmod(F.xxhash64("fingerprint"), "n_blocks").alias("block"),
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    def join_blocks(pairs: DataFrame, side: str) -> DataFrame:
        join_keys = ["first_bit", f"value_{side}", f"block_{side}"]
        block_id = F.explode(F.sequence(F.lit(0), F.col(f"n_blocks_{side}") - 1))
        # Use a sort-merge join, never a broadcast, to spread a skewed value's blocks across tasks.
        side_blocks = blocks.toDF(*join_keys, side).hint("merge")
        return pairs.withColumn(join_keys[2], block_id).join(side_blocks, join_keys)

    self_pairs = values.filter(F.col("n_members") > 1).select(
        "first_bit", *_suffixed_columns("a"), *_suffixed_columns("b")
    )
    pairs = join_blocks(
        join_blocks(_join_one_bit_apart(values).unionByName(self_pairs), "a"), "b"
    )
    is_unique = (F.col("value_a") != F.col("value_b")) | (
        F.col("block_a") <= F.col("block_b")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = np.empty((2, 0), np.int64)
        for batch in batches:
            for edges in _near_pairs(batch["a"], batch["b"], max_distance):
                forest = _spanning_forest(np.hstack([forest, edges]))
                if forest.shape[1] > _PAIR_BATCH_SIZE // 8:
                    yield pa.record_batch(list(forest), ["a", "b"])
                    forest = forest[:, :0]
        yield pa.record_batch(list(forest), ["a", "b"])

    # Materialize because a recomputed task may emit different edges for the same components.
    return materialize(
        pairs.filter(is_unique).select("a", "b").mapInArrow(verify, "a long, b long")
    )


def _segments(n_segments: int) -> Column:
    """Split the fingerprint into ``n_segments`` near-equal segments, masked but not shifted."""
    segments = []
    for i in range(n_segments):
        start = 64 * i // n_segments
        end = 64 * (i + 1) // n_segments
        mask = int.from_bytes((2**end - 2**start).to_bytes(8), signed=True)
        segments.append(
            F.struct(
                F.lit(start).alias("first_bit"),
                F.lit(end - 1).alias("last_bit"),
                F.col("fingerprint").bitwiseAND(mask).alias("value"),
            )
        )
    return F.array(*segments)


def _suffixed_columns(side: str) -> list[Column]:
    return [F.col(name).alias(f"{name}_{side}") for name in ("value", "n_blocks")]


def _join_one_bit_apart(values: DataFrame) -> DataFrame:
    """Self-join on deletion variants, pairing values with a 0 and a 1 at the wildcard bit."""
    variants = values.withColumn(
        "wildcard", F.explode(F.sequence("first_bit", "last_bit"))
    )
    variants = variants.withColumn(
        "variant", F.expr("value & ~shiftleft(1L, wildcard)")
    )
    join_keys = ["wildcard", "variant"]
    is_bit_zero = F.col("variant") == F.col("value")
    zeros = variants.filter(is_bit_zero).select(
        *join_keys, "first_bit", *_suffixed_columns("a")
    )
    ones = variants.filter(~is_bit_zero).select(*join_keys, *_suffixed_columns("b"))
    return zeros.join(ones.hint("merge"), join_keys).drop(*join_keys)


def _near_pairs(
    left: pa.Array, right: pa.Array, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs within ``max_distance`` from each row's left and right blocks."""
    left_values = left.flatten().to_numpy()
    right_values = right.values.to_numpy()
    offsets = right.offsets.to_numpy()
    left_sizes = left.value_lengths().to_numpy()
    starts = np.repeat(offsets[:-1], left_sizes)
    counts = np.repeat(np.diff(offsets), left_sizes)
    for chunk in iter_slices(counts, _PAIR_BATCH_SIZE):
        a = np.repeat(left_values[chunk], counts[chunk])
        b = right_values[concat_ranges(starts[chunk], counts[chunk])]
        is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
            a != b
        )
        yield np.stack([a[is_match], b[is_match]])


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return np.stack([nodes[children], nodes[parent[children]]])
