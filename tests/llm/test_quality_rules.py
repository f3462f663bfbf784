"""Tests for document quality rules and host rejection, using hand-computed expected values."""

import random

import pytest

from cambist.llm import quality_rules, queries
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_match_sql,
    get_executed_plan,
    generate_text,
    make_docs_with_source,
    with_conflicting_columns,
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def distinct_words(count: int) -> str:
    return " ".join(f"word{n}" for n in range(count))


def test_computes_text_stats(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        "🙂\xa0é <b>": (2, 6, 2, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c y A b c": (11, 11, 0, 0, 6),
        "a bc d x ab c d": (7, 9, 0, 0, 0),
        "x\n\n\n \n \nx\nx\r\ny\nx": (5, 5, 0, 2, 0),
        "one two " * 100_000: (200_000, 600_000, 0, 0, 200_000),
    }
    docs = make_docs_with_source(
        spark, [(n, text, "s") for n, text in enumerate(cases)]
    )
    stats_df = quality_rules.compute_text_stats(docs)
    assert [
        row[1:] for row in collect_sorted_rows(stats_df, "doc_id", *COUNTS)
    ] == list(cases.values())
    plan = get_executed_plan(stats_df)
    assert (
        "Exchange" not in plan
        and "EvalPython" not in plan
        and plan.count("sort_array") == 1
    )


def test_values_at_threshold_pass(spark):
    cases = {
        distinct_words(49): ["too_short"],
        distinct_words(50): [],
        f"{distinct_words(30)} {'same ' * 30}": [],
        f"{distinct_words(30)} {'same ' * 31}": ["repetitive"],
        distinct_words(50) + "#" * 5: [],
        distinct_words(50) + "#" * 6: ["symbols"],
        distinct_words(60) + "\nagain" * 3: [],
        distinct_words(60) + "\nagain" * 4: ["duplicate_lines"],
        distinct_words(50) + "x" * 500: ["long_words"],
    }
    docs = make_docs_with_source(
        spark, [(n, text, None) for n, text in enumerate(cases)]
    )
    evaluated_df = quality_rules.evaluate_quality(docs).orderBy("doc_id")
    assert evaluated_df.select("failed_rules", "base_failed", "kept").collect() == [
        (failed, failed in (["too_short"], ["repetitive"]), not failed)
        for failed in cases.values()
    ]


def test_low_quality_host_is_rejected_only_with_enough_documents(spark):
    hosts = {f"fine{n}": (36, 4) for n in range(20)} | {
        "junk": (20, 40),
        "small": (1, 2),
    }
    hosts[None] = (1, 30)
    clean_text = generate_text(random.Random(1), 80)
    rows = [
        (0, t, h)
        for h, (n_passing, n_failing) in hosts.items()
        for t in [clean_text] * n_passing + [""] * n_failing
    ]
    docs = with_conflicting_columns(
        make_docs_with_source(spark, rows), "host words lines windows kept n_words"
    )
    results = quality_rules.evaluate_quality(docs).collect()

    assert len(results) == len(rows)
    assert {row.host for row in results if row.host_rejected} == {"junk"}
    assert {row.host for row in results if row.kept} == set(hosts) - {"junk"}
    rates = {row.host: row.host_failure_rate for row in results}
    assert (
        0.1 < rates["fine0"] < rates["small"] < 0.5 < rates["junk"] < 2 / 3
        and rates[None] is None
    )


@pytest.mark.parametrize(
    "failures, expected",
    [
        # Mean 0.5; correlation (0.8 / 0.25 - 1) / (20 - 10 - 1) = 11 / 45; prior strength 34 / 11.
        ((3, 7), (50 / 144, 94 / 144)),
        ((5, 5), (0.5, 0.5)),
        ((0, 0), (0.0, 0.0)),
        ((10,), (1.0,)),
    ],
)
def test_host_failure_rates_shrink_toward_the_mean(spark, failures, expected):
    rows = [
        (host, ["x"] * (n < n_failing))
        for host, n_failing in enumerate(failures)
        for n in range(10)
    ]
    evaluated_df = spark.createDataFrame(rows, "host int, failed_rules array<string>")
    rates = collect_sorted_rows(
        quality_rules.host_failure_rates(evaluated_df), "host", "host_failure_rate"
    )
    assert [rate for _, rate in rates] == pytest.approx(expected)


def test_handles_empty_input_and_all_null_row(spark):
    assert (
        quality_rules.evaluate_quality(make_docs_with_source(spark, [])).collect() == []
    )
    evaluated_df = quality_rules.evaluate_quality(
        make_docs_with_source(spark, [(None, None, None)])
    )
    assert collect_sorted_rows(evaluated_df, "doc_id", "base_failed", "kept") == [
        (None, True, False)
    ]


def test_report_matches_reference_sql_and_labels(spark, sample_dir):
    report = queries.quality_verdicts(spark, sample_dir)
    assert_columns_match_sql(report, queries.QUALITY_COUNTS_SQL, sample_dir)
    labelled = report.join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = labelled.filter("NOT base_failed").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.98 * len(rows)
