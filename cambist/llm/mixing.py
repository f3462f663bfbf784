"""Weighted source mixing using only built-in Spark expressions.

1. Each source's documents are concatenated and split into fixed-length blocks of words.
2. For each output shard, the number of slots per source is sampled from a multinomial distribution
   conditioned on the source totals, so sampling can neither miss a target nor exceed a cap.
3. A source's slots are numbered across shards and mapped to its blocks by a pseudorandom
   permutation that changes every epoch. No block repeats until all have been used.
4. Slots and blocks are joined on source and block index.

These steps use only sizes and offsets; text is shuffled once, and only if the mix is written out.
All randomness comes from seeded hashes, so reruns and task retries are deterministic. The input may
be skewed towards one source or have one source per document: no single task processes all of a
dominant source or all of the sources.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambist.functions.values import ceil_div, floor_div, sum_if
from cambist.llm.hot_groups import join_groups
from cambist.llm.text import (
    ASCII_WHITESPACE,
    WORD_PATTERN,
    first_row_per_group,
    to_keyed_rows,
    null_to_empty,
    row_key,
    words,
)
from cambist.sources.scratch import materialize

_SHUFFLE_STEPS = 32


@dataclass(frozen=True)
class MixSettings:
    """Size and layout settings for a mix.

    The mix contains ``total_share`` times the corpus word count. Each source contributes at most
    ``max_epochs`` times its own word count.
    """

    total_share: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        if (
            self.total_share < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "The share must not be negative, and the counts must be positive"
            )


class Mix(NamedTuple):
    """An assignment of document word spans to output slots.

    ``packed`` has each input row's ``key``, ``source``, ``size`` and ``start`` offset within its
    source, plus ``source_size`` and ``target``. ``spans`` has one row per document span in a slot:
    ``shard``, ``slot``, ``epoch``, the document's ``key``, ``source_no`` and ``start``, and the
    span's ``first_word`` (zero-based) and ``n_words``.
    """

    docs: DataFrame
    key: Column
    text_col: str
    packed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, sizes, target and sampled word count.

        The count, ``taken``, includes repeats across epochs.
        """
        join_keys = ["source_no", "start", "key"]
        sampled_counts = self.spans.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return self.packed.join(sampled_counts, join_keys, "left").select(
            F.col("key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with only the sampled words.

        A fully sampled text is unchanged. Otherwise, each word keeps its trailing whitespace.
        """
        doc_spans = self.spans.groupBy("key", "source_no", "start", "epoch").agg(
            (F.sum("n_words") == F.max("size")).alias("is_whole"),
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "parts"
            ),
        )
        text = F.col("row")[self.text_col]
        words_with_whitespace = F.regexp_extract_all(
            text, F.lit(f"{WORD_PATTERN}[{ASCII_WHITESPACE}]*"), 0
        )
        joined = first_row_per_group(to_keyed_rows(self.docs, self.key), "key").join(
            doc_spans, "key"
        )
        sampled_words = _evaluate_once(
            words_with_whitespace,
            lambda all_words: F.flatten(_slice_words(all_words, F.col("parts"))),
        )
        sampled_text = F.when(F.col("is_whole"), text).otherwise(
            F.array_join(sampled_words, "")
        )
        row = F.col("row").withField(f"`{self.text_col}`", sampled_text)
        return joined.select(F.inline(F.array(row)))

    def blocks(self) -> DataFrame:
        """Return the packed training blocks: ``shard``, ``slot``, ``doc_ids`` and ``words``.

        A block is partial only at the end of its source or where the source reaches its target.
        """
        span = F.struct("first_word", "n_words", "shard", "slot")
        doc_spans = self.spans.groupBy("key", "source_no", "start").agg(
            F.collect_list(span).alias("parts")
        )
        all_words = words(F.col("row")[self.text_col])
        word_slices = _evaluate_once(
            all_words, lambda value: _slice_words(value, F.col("parts"))
        ).alias("words")
        segments = (
            first_row_per_group(to_keyed_rows(self.docs, self.key), "key")
            .join(doc_spans, "key")
            .select("start", "key.id", F.inline(F.arrays_zip("parts", word_slices)))
        )
        sorted_segments = F.sort_array(F.collect_list(F.struct("start", "id", "words")))
        return segments.groupBy("parts.shard", "parts.slot").agg(
            sorted_segments["id"].alias("doc_ids"),
            F.flatten(sorted_segments["words"]).alias("words"),
        )


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name. Unlisted sources are excluded from the mix."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code-point order, with null last."""
    return F.lit(list(weights))[(F.col("source_no") % len(weights)).cast("int")]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> Mix:
    """Sample a mix in which each source contributes its target word count, rounded to an integer.

    ``weight`` is an expression over ``source``, ``source_no`` and ``source_size``, such as
    :func:`weights_by_name` or ``F.sqrt("source_size")``. Targets are proportional to the weights,
    up to each source's cap; any excess is redistributed to the other sources by weight. Sources
    with a null or non-positive weight are excluded. No word is sampled more than ``max_epochs``
    times.

    Null is treated as a regular source. A null or empty text has size 0 and is never sampled.
    Duplicate rows and rows with a null ID count as separate documents. Other columns do not affect
    sampling.
    """
    key = row_key(id_col, source_col, text_col)
    word_count = F.regexp_count(null_to_empty(text_col), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    doc_sizes = materialize(
        docs.select(
            key.alias("key"),
            F.col(source_col).alias("source"),
            word_count.alias("size"),
        )
    )
    # Wrap the source in a struct to get a non-null join key that sorts the null source last.
    doc_sizes = doc_sizes.withColumn(
        "name", F.struct(F.isnull("source").alias("is_null"), "source")
    )
    targets = _with_targets(_index_sources(doc_sizes), weight, settings)
    sources = materialize(_with_quotas(targets, settings))
    n_rows, n_slots = (
        n or 0 for n in sources.agg(F.sum("rows"), F.sum("quota")).first()
    )

    source_stats = sources.select("name", "rows", "source_no", "source_size", "target")
    doc_stats = join_groups(doc_sizes, source_stats, "name", "rows").drop(
        "name", "rows"
    )
    bucket = F.pmod(
        F.xxhash64("key", F.lit(settings.seed)), F.lit(math.isqrt(n_rows) + 1)
    )
    packed = materialize(
        _with_running_total(doc_stats, "size", bucket, "key", "start", "source_no")
    )

    slots = _assign_blocks(
        _sample_shard_slots(sources, n_slots, settings), n_slots, settings
    )
    spans = _join_blocks(slots, packed, settings.block_words)
    return Mix(docs, key, text_col, packed, spans)


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map an index through a pseudorandom permutation of ``0 .. size - 1``, for any size.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012): each round pairs up all
    indices, and a hash determines whether each pair is swapped.
    """

    def apply_round(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_no), size) - position, size)
        return F.when(
            F.xxhash64(seed, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_STEPS)), index.cast("long"), apply_round
    )


def _index_sources(doc_sizes: DataFrame) -> DataFrame:
    """Return each source's totals, ``source_no`` (in name order) and ``range`` partition ID."""
    totals = doc_sizes.groupBy("name", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    # Materialize because range boundaries are sampled and could change on recomputation.
    partitioned = materialize(
        totals.repartitionByRange("name").withColumn("range", F.spark_partition_id())
    )
    with_ones = partitioned.withColumn("one", F.lit(1))
    return _with_running_total(
        with_ones, "one", F.col("range"), "name", "source_no"
    ).drop("one")


def _with_targets(
    sources: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by weight, limiting each source's ``target`` to its cap."""
    clamped_weight = F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.when(
        F.col("weight") > 0, settings.max_epochs * F.col("source_size")
    ).otherwise(0)
    with_caps = materialize(
        sources.withColumn("weight", clamped_weight).withColumn("cap", cap)
    )
    uncapped_target = F.col("weight") * _solve_words_per_weight(
        with_caps, settings.total_share
    )
    return with_caps.withColumn(
        "target", F.least(F.col("cap").cast("double"), uncapped_target)
    )


def _solve_words_per_weight(sources: DataFrame, total_share: float) -> float:
    """Find the words per unit weight at which capped targets sum to ``total_share`` of all words.

    Each iteration distributes the budget left by the capped sources among the others. This is
    Newton's method on a concave function, so the estimate increases monotonically and converges
    exactly in a few iterations.
    """
    max_weight, n_words = sources.agg(F.max("weight"), F.sum("source_size")).first()
    if max_weight == math.inf:
        raise ValueError("A source's weight must be finite")
    # Decimal sums are order-independent, which keeps reruns deterministic.
    relative_weight = F.try_divide("weight", F.lit(max_weight)).cast("decimal(27, 26)")
    estimate = 0.0
    while True:
        is_capped = F.col("cap") <= estimate * F.col("weight")
        capped_words, uncapped_weight = sources.agg(
            sum_if(is_capped, "cap"), sum_if(~is_capped, relative_weight)
        ).first()
        next_estimate = (
            (total_share * n_words - capped_words)
            / (float(uncapped_weight) * max_weight)
            if uncapped_weight
            else estimate
        )
        if next_estimate <= estimate:
            return estimate
        estimate = next_estimate


def _with_quotas(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's slot ``quota`` and the running total of the preceding quotas."""
    block_words = settings.block_words
    source_size = F.greatest("source_size", F.lit(1))
    target_words = F.round("target").cast("long")
    n_blocks = ceil_div(source_size, block_words)
    quota = floor_div(target_words, source_size) * n_blocks + ceil_div(
        target_words % source_size, block_words
    )
    quotas = sources.withColumns(
        {"wanted": target_words, "n_blocks": n_blocks, "quota": quota}
    )
    return _with_running_total(
        quotas, "quota", F.col("range"), "source_no", "quotas_before"
    )


def _sample_shard_slots(
    sources: DataFrame, n_slots: int, settings: MixSettings
) -> DataFrame:
    """Sample the ``slots`` that each source fills in each ``shard``, along with their ``count``.

    Independent multinomial draws conditioned on their totals are equivalent to randomly permuting
    all sources' slot indices and splitting the result into shards. The permutation is computed
    per index, in parallel.
    """
    source_cols = ["source_no", "source_size", "wanted", "n_blocks"]
    batch_size = math.isqrt(n_slots) + 1
    last_index = F.col("quotas_before") + F.col("quota") - 1
    batches = sources.filter(F.col("quota") > 0).select(
        *source_cols,
        last_index.alias("last"),
        F.explode(F.sequence("quotas_before", last_index, F.lit(batch_size))).alias(
            "first"
        ),
    )
    repartitioned = batches.repartition(
        sources.sparkSession.sparkContext.defaultParallelism, "first"
    )
    slot_index = F.explode(
        F.sequence("first", F.least(F.col("first") + batch_size - 1, "last"))
    )
    position = permute_index(
        F.col("ticket"), F.lit(max(n_slots, 1)), F.lit(settings.seed)
    )
    positions = repartitioned.withColumn("ticket", slot_index).select(
        *source_cols, position.alias("place")
    )
    shard = floor_div(F.col("place"), settings.shard_blocks)
    slot = F.col("place") % settings.shard_blocks
    return materialize(
        positions.groupBy(shard.alias("shard"), *source_cols).agg(
            F.count("*").alias("count"),
            F.sort_array(F.collect_list(slot)).alias("slots"),
        )
    )


def _assign_blocks(
    shard_slots: DataFrame, n_slots: int, settings: MixSettings
) -> DataFrame:
    """Assign each slot an ``epoch``, a ``block`` and the ``length`` in words to read from it."""
    bucket = floor_div(F.col("shard"), math.isqrt(n_slots // settings.shard_blocks) + 1)
    slots = (
        _with_running_total(
            shard_slots, "count", bucket, "shard", "drawn_before", "source_no"
        )
        .repartition(shard_slots.sparkSession.sparkContext.defaultParallelism, "shard")
        .select("*", F.posexplode("slots").alias("number", "slot"))
    )
    sample_index = F.col("drawn_before") + F.col("number")
    slots = slots.withColumns(
        {
            "epoch": floor_div(sample_index, F.col("n_blocks")),
            "turn": sample_index % F.col("n_blocks"),
        }
    )

    # A source's partial block comes last in each epoch, so a step's word offset follows from its index.
    block_words = settings.block_words
    source_size = F.col("source_size")
    step = F.col("turn")
    n_full_blocks = floor_div(source_size, block_words)
    seed = F.xxhash64(F.lit(settings.seed), "source_no", "epoch")
    block = F.when(
        step < n_full_blocks, permute_index(step, n_full_blocks, seed)
    ).otherwise(step)
    remaining_words = (
        F.least(source_size, F.col("wanted") - F.col("epoch") * source_size)
        - step * block_words
    )
    slot_length = F.least(F.lit(block_words), remaining_words).alias("length")
    return slots.select(
        "shard", "slot", "source_no", "epoch", block.alias("block"), slot_length
    )


def _join_blocks(slots: DataFrame, packed: DataFrame, block_words: int) -> DataFrame:
    doc_start = F.col("start")
    doc_end = F.col("start") + F.col("size")
    overlapping_blocks = F.sequence(
        floor_div(doc_start, block_words), floor_div(doc_end - 1, block_words)
    )
    block = F.explode(overlapping_blocks).alias("block")
    doc_blocks = packed.filter(F.col("size") > 0).select(
        "source_no", "key", "start", "size", block
    )

    block_start = F.col("block") * block_words
    span_start = F.greatest(doc_start, block_start)
    span_end = F.least(doc_end, block_start + F.col("length"))
    return (
        slots.join(doc_blocks.hint("merge"), ["source_no", "block"])
        .filter(span_start < span_end)
        .withColumns(
            {"first_word": span_start - doc_start, "n_words": span_end - span_start}
        )
        .drop("length")
    )


def _with_running_total(
    df: DataFrame,
    value_col: str,
    bucket: Column,
    order_col: str,
    output_col: str,
    *group_cols: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col`` per group, ordered by bucket and ``order_col``.

    One window runs within each bucket and another over the bucket totals, so no single task
    processes an entire group.
    """

    def sum_preceding(
        sum_col: str, partition_cols: Sequence[str], sort_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(sum_col).over(window) - F.col(sum_col)

    bucket_keys = [*group_cols, "stretch"]
    df = df.withColumn("stretch", bucket)
    bucket_totals = df.groupBy(*bucket_keys).agg(F.sum(value_col).alias("sum"))
    bucket_offsets = bucket_totals.select(
        *bucket_keys, sum_preceding("sum", group_cols, "stretch").alias("base")
    )
    running_total = F.col("base") + sum_preceding(value_col, bucket_keys, order_col)
    return (
        df.join(bucket_offsets, bucket_keys)
        .withColumn(output_col, running_total)
        .drop("stretch", "base")
    )


def _slice_words(all_words: Column, spans: Column) -> Column:
    return F.transform(
        spans, lambda span: F.slice(all_words, span["first_word"] + 1, span["n_words"])
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), func)[0]
