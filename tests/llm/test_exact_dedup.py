"""Tests for counting quotient filters and exact deduplication."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cambist.llm import exact_dedup, queries
from cambist.llm.quotient_filter import CountingQuotientFilter
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_match_sql,
    documents,
    make_docs_with_source,
    with_conflicting_columns,
)


def stored(counts: dict[int, int], bits: int) -> CountingQuotientFilter:
    keys = sorted(counts)
    values = np.array([counts[key] for key in keys], np.int64)
    cqf = CountingQuotientFilter.build(np.array(keys, np.uint64), values, bits)
    return CountingQuotientFilter.from_bytes(cqf.to_bytes())


@pytest.mark.parametrize("bits", [3, 9, 59, 64])
@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_filter_merge_is_lossless(bits, data):
    counts_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1), st.just(1) | st.integers(1, 2**40)
    )
    partial_counts = data.draw(st.lists(counts_strategy, min_size=1, max_size=4))
    keys, totals = CountingQuotientFilter.merge(
        [stored(p, bits) for p in partial_counts], bits
    ).items()
    expected = sum(map(Counter, partial_counts), Counter())
    assert list(zip(keys.tolist(), totals.tolist())) == sorted(expected.items())


def test_run_is_shifted_past_counter_slot_of_previous_run():
    cqf = stored({0b001_00001: 1, 0b001_00010: 7, 0b010_00011: 1}, 8)
    assert cqf.slots.tolist() == [0, 1, 2, 7, 3]
    assert cqf.is_home.tolist() == [False, True, True, False, False]
    assert cqf.ends_run.tolist() == [False, False, False, True, True]
    assert cqf.is_counter.tolist() == [False, False, False, True, False]


@pytest.mark.parametrize("bits", [8, 64])
def test_fingerprint_collisions_do_not_drop_distinct_documents(spark, bits):
    texts = ["hot" if i % 3 == 0 else f"text {i % 700}" for i in range(1500)]
    docs = documents(spark, texts).repartition(7)
    groups_df = exact_dedup.find_exact_duplicates(docs, fingerprint_bits=bits)
    max_ids = {text: i for i, text in enumerate(texts)}
    group_sizes = Counter(texts)
    expected = [
        (i, max_ids[text], group_sizes[text], i == max_ids[text])
        for i, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(groups_df, "doc_id", "keep_id", "group_size", "kept")
        == expected
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs, fingerprint_bits=bits)
    assert collect_sorted_rows(deduped_df) == sorted(
        (doc_id, text) for text, doc_id in max_ids.items()
    )


def test_returns_only_duplicate_fingerprints(spark):
    rows = [(-1,), (-1,), (0,), (2**63 - 1,), (5,), (5,), (5,)]
    fingerprints_df = spark.createDataFrame(rows, "fingerprint long").repartition(4)
    assert collect_sorted_rows(
        exact_dedup.find_duplicate_fingerprints(fingerprints_df)
    ) == [(-1, 2), (5, 3)]


def test_handles_edge_case_rows(spark):
    long_text = "x" * 3_000_000
    rows = [
        *[
            (1, None, "a"),
            (2, "", None),
            (3, " ", "a"),
            (4, "é", "a"),
            (5, "e\u0301", "a"),
        ],
        *[(6, long_text, "a"), (7, long_text, "a"), (8, long_text + "y", "a")],
        *[
            (9, "twice", "a"),
            (9, "twice", "a"),
            (None, "twice", "a"),
            (None, "no id", "a"),
        ],
        *[(1, "an id that lost elsewhere", "a"), (2, None, "b")],
    ]
    conflicting_names = "count fingerprint key row rank kept row_key suspect"
    docs = with_conflicting_columns(
        make_docs_with_source(spark, rows), conflicting_names
    )
    groups_df = exact_dedup.find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (2, 2, 3, True),
            (6, 7, 2, False),
            (7, 7, 2, True),
        ]
        + [(9, 9, 3, True), (9, 9, 3, True), (None, 9, 3, False)]
        + [(doc_id, doc_id, 1, True) for doc_id in (1, 3, 4, 5, 8, None)]
    )
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 2, 3, 4, 5, 7, 8, 9, None]
    )
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    report_df = queries.exact_duplicate_groups(spark, sample_dir)
    assert_columns_match_sql(report_df, queries.EXACT_DUPLICATE_GROUPS_SQL, sample_dir)
