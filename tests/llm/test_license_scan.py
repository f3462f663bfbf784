"""Tests for the suffix automaton (against brute-force search) and licence notice detection."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cambist.llm import license_scan, queries
from cambist.llm.license_templates import NOTICES, STANDARD_TEMPLATES, Template
from cambist.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    assert_columns_match_sql,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

TOKENS = st.lists(st.integers(0, 2), max_size=12)


def spans(text: str, templates=STANDARD_TEMPLATES) -> list[tuple]:
    scanner = license_scan.LicenseScanner(templates, min_match=4, max_gap=20)
    matches = scanner.scan(pa.array([text])).to_pylist()[0]["licenses"]
    return [
        (s["label"], s["first_word"], s["end_word"], s["coverage"]) for s in matches
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_matching_statistics_match_brute_force(sequences, text):
    def common_suffix_length(a: list, b: list) -> int:
        return next(
            (n for n in range(min(len(a), len(b)), 0, -1) if a[-n:] == b[-n:]), 0
        )

    automaton = SuffixAutomaton(sequences)
    for end, (length, state) in enumerate(automaton.matching_statistics(text), 1):
        expected = {
            (sequence_id, stop): suffix_length
            for sequence_id, sequence in enumerate(sequences)
            for stop in range(len(sequence) + 1)
            if (suffix_length := common_suffix_length(text[:end], sequence[:stop]))
        }
        assert length == max(expected.values(), default=0)
        assert automaton.occurrences(state, length, 1) == expected


def test_finds_every_complete_phrase_and_ignores_partial_matches():
    assert spans("x CC-BY_nc, cc by nc") == [
        ("cc-by-nc", 1, 4, 1),
        ("cc-by-nc", 4, 7, 1),
    ]
    assert spans("cc by ncé; under the mit licenses; apache license version 20") == []
    notice_excerpt = "Licensed under the Apache License, Version 2.0."
    assert spans(notice_excerpt) == [("apache-2", 3, 7, 1)]


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.label)
def test_reformatted_notice_matches_only_its_own_label(notice):
    commented = "// " + "\n// ".join(notice.text.upper().split())
    assert {span[0] for span in spans(f"int main\n{commented}\nreturn")} == {
        notice.label
    }


def test_matches_are_chained_in_order_over_short_gaps():
    template = [Template("t", "a b c d e f g h i j", 0.8)]
    assert spans("x a b c d NAME OF OWNER f g h i j x", template) == [("t", 1, 13, 0.9)]
    assert spans("a b c d e f e f g h i j", template) == [("t", 0, 12, 1)]
    assert spans(f"a b c d e {'x ' * 20} f g h i j", template) == [("t", 0, 30, 1)]
    assert spans(f"a b c d e {'x ' * 21} f g h i j", template) == []
    assert spans("f g h i j a b c d e", template) == []
    assert [span[1] for span in spans("a b c d e f g h i j " * 2, template)] == [0, 10]


def test_ties_are_broken_by_template_order():
    templates = [
        Template("first", "a b c d e 1", 0.6),
        Template("second", "a b c d e 2", 0.6),
    ]
    assert [span[0] for span in spans("a b c d e", templates)] == ["first"]
    assert [span[0] for span in spans("a b c d e 2", templates)] == ["second"]


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(random.Random(1), 300_000)} under the MIT license"
    notice_prefix = " ".join(NOTICES[0].text.split()[:20])
    texts = [
        None,
        "",
        "...",
        "under the",
        "mit license",
        *["cc by nc"] * 2,
        long_text,
        notice_prefix,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "n_words licenses label")
    rows = license_scan.find_licenses(docs).orderBy("doc_id").collect()
    assert [row.n_words for row in rows] == [0, 0, 0, 2, 2, 3, 3, 300_004, 20]
    span_starts = [[span.first_word for span in row.licenses] for row in rows]
    assert span_starts == [[], [], [], [], [], [0], [0], [300_000], []]
    assert [row.license_score for row in rows[:-1]] == [0, 0, 0, 0, 0, 1, 1, 1]
    assert 0 < rows[-1].license_score < 0.6
    assert license_scan.find_licenses(docs.limit(0)).collect() == []


def test_report_matches_reference_sql(spark, sample_dir):
    report = queries.license_findings(spark, sample_dir)
    assert get_executed_plan(report).count(
        "in_slices("
    ) == 1 and "Exchange" not in get_executed_plan(report)
    assert_columns_match_sql(report, queries.LICENSE_PHRASES_SQL, sample_dir)
    rows = report.collect()
    assert all(
        set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in rows
    )
    assert any("gpl-3" in row.labels for row in rows)
