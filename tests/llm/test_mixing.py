"""Tests for source mixing, using hand-computed targets and exact word counts."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cambist.llm import mixing, queries
from cambist.llm.mixing import MixSettings
from cambist.session import setting
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    get_executed_plan,
    make_docs_with_source,
    with_conflicting_columns,
    split_words,
)

CYCLE = (5, 2, 1)


def numbered_text(source: str, doc_id: int, size: int) -> str:
    return "\n ".join(f"{source}-{doc_id}-{n}" for n in range(size))


def targets(mix: mixing.Mix) -> dict:
    return dict(mix.usage().select("source", "target").collect())


def reference_targets(
    sizes: list[int], weights: list[float], share: float
) -> list[float]:
    """Cap each target at twice its source's size, redistributing the excess until all fit."""
    capped = set()
    while True:
        remaining_budget = share * sum(sizes) - sum(2 * sizes[n] for n in capped)
        scale = remaining_budget / sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        over_cap = {
            n for n, weight in enumerate(weights) if scale * weight > 2 * sizes[n]
        }
        if over_cap <= capped:
            return [
                min(2 * size, scale * weight) for size, weight in zip(sizes, weights)
            ]
        capped |= over_cap


def test_permutations_are_bijections_that_differ_by_seed(spark):
    sizes = spark.range(1).select(F.explode(F.lit([1, 2, 3, 64, 1000])).alias("size"))
    indices = sizes.withColumn(
        "index", F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    )
    permuted_cols = [
        mixing.permute_index(F.col("index"), F.col("size"), F.lit(seed))
        for seed in (1, 2)
    ]
    rows = indices.select("size", "index", *permuted_cols).collect()
    for column in (2, 3):
        assert sorted((row[0], row[column]) for row in rows) == sorted(
            row[:2] for row in rows
        )
    assert sum(len(set(row[1:])) == 3 for row in rows) > 1000


@pytest.mark.parametrize(
    "share, expected",
    [
        (0.1, {"B": 20, "a": 14.5, "é": 7.25, None: 36.25}),
        (1.5, {"B": 20, "a": 540, "é": 410, None: 200}),
        (9.0, {"B": 20, "a": 540, "é": 800, None: 200}),
    ],
)
def test_excess_from_capped_sources_is_redistributed_by_weight(spark, share, expected):
    sizes = {"a": 270, "B": 10, None: 100, "é": 400}
    docs = make_docs_with_source(
        spark, [(n, "w " * sizes[source], source) for n, source in enumerate(sizes)]
    )
    mix = mixing.mix_sources(
        docs, mixing.cyclic_weights(CYCLE), MixSettings(total_share=share)
    )
    assert targets(mix) == pytest.approx(expected)


def test_scales_to_one_source_per_document(spark):
    num_docs = 120_000
    docs = spark.range(num_docs).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 23)) AS text",
        "string(nullif(id, 7)) AS source",
    )
    sorted_ids = sorted(range(num_docs), key=lambda n: (n == 7, str(n)))
    expected = reference_targets(
        [n % 23 for n in sorted_ids], CYCLE * (num_docs // 3), 1.5
    )
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        usage = (
            queries.build_standard_mix(docs)
            .usage()
            .toPandas()
            .set_index("doc_id")
            .loc[sorted_ids]
        )
    assert (usage.target - expected).abs().max() < 1e-9
    assert (usage.taken - usage.target).abs().max() <= 0.5


def test_targets_are_invariant_to_weight_scale(spark):
    docs = make_docs_with_source(spark, [(1, "w " * 30, "a"), (2, "w " * 30, "b")])
    for scale in (1e-40, 1e40):
        mix = mixing.mix_sources(
            docs, mixing.weights_by_name({"a": scale, "b": 2 * scale})
        )
        assert targets(mix) == pytest.approx({"a": 20, "b": 40})
    with pytest.raises(ValueError, match="finite"):
        mixing.mix_sources(docs, F.lit(float("inf")))


@pytest.fixture(scope="module")
def small_mix(spark):
    rng = random.Random(1)
    sources = rng.choices("abcd", [6, 2, 2, 1], k=150)
    rows = [
        (n, numbered_text(s, n, rng.randrange(40)), s) for n, s in enumerate(sources)
    ]
    settings = MixSettings(total_share=1.2, block_words=16, shard_blocks=20)

    def build_mix(docs):
        return mixing.mix_sources(docs, mixing.cyclic_weights(CYCLE), settings)

    return (
        rows,
        build_mix(make_docs_with_source(spark, rows)),
        build_mix(make_docs_with_source(spark, rows[::-1]).repartition(5)),
    )


def test_word_counts_match_across_usage_documents_and_blocks(small_mix):
    rows, mix, _ = small_mix
    block_word_counts = Counter(
        word for block in mix.blocks().collect() for word in block.words
    )
    documents = mix.documents().collect()
    assert (
        Counter(word for doc in documents for word in split_words(doc.text))
        == block_word_counts
    )
    assert max(block_word_counts.values()) == 2
    assert sum(tuple(doc) in rows for doc in documents) > len(documents) / 2

    counts_by_doc = Counter(
        int(word.split("-")[1]) for word in block_word_counts.elements()
    )
    assert collect_sorted_rows(mix.usage(), "doc_id", "taken") == [
        (n, counts_by_doc[n]) for n, _, _ in rows
    ]
    counts_by_source = Counter(word[0] for word in block_word_counts.elements())
    assert counts_by_source == {
        source: int(target + 0.5) for source, target in targets(mix).items()
    }


def test_shards_are_full_and_mixed_with_no_repeats_in_first_epoch(small_mix):
    blocks = small_mix[1].blocks().orderBy("shard", "slot").collect()
    assert [(b.shard, b.slot) for b in blocks] == [
        divmod(n, 20) for n in range(len(blocks))
    ]
    assert sum(len(block.words) != 16 for block in blocks) <= 2 * 4
    counts_by_shard = Counter(
        block.shard for block in blocks if block.words[0][0] == "a"
    )
    assert len(set(counts_by_shard.values())) > 2 and max(counts_by_shard.values()) < 20
    for source in "abcd":
        first_words = [
            block.words[0] for block in blocks if block.words[0][0] == source
        ]
        assert len(set(first_words[: len(set(first_words))])) == len(set(first_words))


def test_mix_is_independent_of_row_order_and_partitioning(small_mix):
    _, mix, repartitioned_mix = small_mix
    assert collect_sorted_rows(mix.blocks()) == collect_sorted_rows(
        repartitioned_mix.blocks()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "z", None),
    ]
    rows += [(4, "w " * 300_000, "long"), (5, "not named", "other"), (1, None, "a")]
    docs = with_conflicting_columns(
        make_docs_with_source(spark, rows),
        "key size start row parts epoch weight target",
    )
    weight = mixing.weights_by_name({"a": 1, "empty": 1, "long": 1, None: 1})
    mix = mixing.mix_sources(docs, weight, MixSettings(total_share=2))
    assert Counter(
        map(tuple, mix.usage().select("doc_id", "taken").collect())
    ) == Counter(
        [(1, 0), (1, 0), (2, 0), (3, 4), (3, 4), (None, 2), (4, 600_000), (5, 0)]
    )
    assert mix.documents().columns == docs.columns
    assert Counter(row[:3] for row in mix.documents().collect()) == Counter(
        2 * rows[2:6]
    )

    for empty_docs in (docs.limit(0), docs.where("text IS NULL")):
        empty_mix = mixing.mix_sources(empty_docs, weight)
        assert empty_mix.documents().collect() == empty_mix.blocks().collect() == []
        assert {(row.target, row.taken) for row in empty_mix.usage().collect()} <= {
            (0, 0)
        }


def test_report_meets_every_source_target(spark, sample_dir):
    report = queries.source_mix(spark, sample_dir)
    assert not any(
        node in get_executed_plan(report)
        for node in ("Python", "NestedLoop", "Cartesian")
    )
    docs = queries.read_corpus_table(spark, sample_dir, "documents").collect()
    rows = report.collect()
    assert {r.doc_id: r.size for r in rows} == {
        d.doc_id: len(split_words(d.text)) for d in docs
    }
    assert all(0 <= row.taken <= 2 * row.size for row in rows)

    sources = (
        report.groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    )
    assert all(abs(source.taken - source.target) <= 0.5 for source in sources)
    assert sum(s.target for s in sources) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
