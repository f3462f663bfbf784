"""Tests for secret scanning against a brute-force regex scan. All credentials here are fake."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cambist.llm import queries, secret_scan
from cambist.llm.trigrams import MATCH_ALL, TrigramIndex, regex_to_query
from tests.llm.corpus import (
    documents,
    collect_by_doc_id,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

# Fake credentials for testing.
ACCESS_KEY = "AKIA" + "TEST" * 4
HEX = "0123456789abcdef" * 2


def candidates(pattern: str, texts: list[str]) -> list[int]:
    query = regex_to_query(re.compile(pattern, re.ASCII))
    return (
        TrigramIndex(pa.array(texts, pa.string()), query.trigrams())
        .candidates(query)
        .tolist()
    )


def full_scan(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(secret_scan.STANDARD_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan(spark, texts: list[str | None]) -> list[list[tuple]]:
    docs = with_conflicting_columns(documents(spark, texts), "secrets kind")
    return [
        [s[:3] for s in spans]
        for spans in collect_by_doc_id(secret_scan.find_secrets(docs), "secrets")
    ]


def test_candidates_contain_all_trigrams_of_a_regex_branch():
    texts = ["my API_KEY", "apikey", "api key", "tok", "en", "token", "ken oke tok", ""]
    assert candidates("(?i)(token|api_?key).*", texts) == [0, 1, 5, 6]
    assert candidates("éa+bcd", ["éabcd", "bcd", "éa"]) == [0, 1]


def test_only_hex_rule_requires_full_scan():
    rules = secret_scan.STANDARD_RULES
    assert [
        r.kind
        for r in rules
        if regex_to_query(re.compile(r.pattern, re.A)) == MATCH_ALL
    ] == ["hex"]


def combined(parts: st.SearchStrategy) -> st.SearchStrategy:
    templates = [
        "{}{}",
        "{}{}",
        "(?:{}|{})",
        "(?:{})?{}",
        "({})+{}",
        "(?:{}){{2}}{}",
        "(?:{})*{}",
    ]
    templates += ["{}(?:{}){{2,4}}", "(?!{}){}", "(?i:{}){}"]
    return st.builds(str.format, st.sampled_from(templates), parts, parts)


ATOMS = st.sampled_from(["a", "b", "aB", "abb", "é", "[ab]", "[^a]", ".", r"\b"])
PATTERNS = st.recursive(ATOMS, combined, max_leaves=5)
RNG = random.Random(3)
SHORT_TEXTS = ["".join(RNG.choices("aabbBé ", k=RNG.randrange(9))) for _ in range(600)]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(PATTERNS)
def test_trigram_query_has_no_false_negatives(pattern):
    matching_ids = {
        n for n, text in enumerate(SHORT_TEXTS) if re.search(pattern, text, re.ASCII)
    }
    assert matching_ids <= set(candidates(pattern, SHORT_TEXTS))


def test_finds_expected_spans(spark):
    cases = {
        f'🙂 TOKEN = "{HEX}"': [("assign", 2, 43), ("hex", 11, 43)],
        f"api_key:{ACCESS_KEY}": [("assign", 0, 28), ("access", 8, 28)],
        "password=12345 passwd=123456": [("assign", 15, 28)],
        "token=token: hidden-by-the-short-match": [],
        "to\u212aen=kelvin-sign": [],
        f"{ACCESS_KEY[:-1]} {HEX[:23]} {HEX[:24]}": [("hex", 44, 68)],
        "db://user:made-up@host": [("url_password", 2, 18)],
        "-----BEGIN PRIVATE KEY-----\nAAAA\n-----END PRIVATE KEY----- x": [
            ("private_key", 0, 58)
        ],
        "ghp_" + "X" * 36: [("github_token", 0, 40)],
    }
    assert scan(spark, list(cases)) == list(cases.values())


def test_spans_with_same_start_follow_rule_order_and_include_value_offsets(spark):
    rules = [
        secret_scan.SecretRule("z", "key=(.+);", group=1),
        secret_scan.SecretRule("a", "key"),
    ]
    spans = (
        secret_scan.find_secrets(documents(spark, ["é key=made-up;"]), rules)
        .first()
        .secrets
    )
    assert spans == [("z", 2, 14, 6, 13), ("a", 2, 5, 2, 5)]


def test_edge_case_rows_match_full_scan(spark):
    long_text = f"{generate_text(random.Random(1), 300_000)} {ACCESS_KEY}"
    texts = [
        None,
        "",
        "AK",
        "IA" + "T" * 16,
        ACCESS_KEY,
        ACCESS_KEY,
        long_text,
        "eyJ" * 200_000,
    ]
    assert scan(spark, texts) == list(map(full_scan, texts))
    assert scan(spark, []) == []


@pytest.mark.parametrize("rules", [(), secret_scan.BASE_RULES[2:]])
def test_handles_rules_without_trigrams(spark, rules):
    spans = secret_scan.find_secrets(documents(spark, [HEX]), rules).first().secrets
    assert len(spans) == len(rules)


def test_report_matches_full_scan(spark, sample_dir):
    def build_expected_row(text: str) -> tuple:
        spans = full_scan(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    report = queries.secret_findings(spark, sample_dir)
    assert get_executed_plan(report).count(
        "in_slices("
    ) == 1 and "Exchange" not in get_executed_plan(report)
    docs = queries.read_corpus_table(spark, sample_dir, "documents").collect()
    assert {r[0]: r[1:] for r in report.collect()} == {
        d.doc_id: build_expected_row(d.text) for d in docs
    }
