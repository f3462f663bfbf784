"""Tests for URL filter rules, using hand-written cases and a brute-force reference."""

import random

from pyspark.sql import functions as F

from cambist.llm import queries, url_filter
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_columns_match_sql,
    get_executed_plan,
    with_conflicting_columns,
)


def collect_url_verdicts(spark, urls, rules, *columns):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages = with_conflicting_columns(pages, "host path rule token verdict address best")
    return [
        row[1:]
        for row in collect_sorted_rows(
            url_filter.classify_urls(pages, rules), "page_id", *columns
        )
    ]


def test_site_rules(spark):
    cases = {
        "http://Example.COM/en/a?x#y": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "s://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://a.org/x.net/es/": ("a.org", "/x.net/es/", None, "allow"),
        "://net/fr/\n://b.com/": ("net", "/fr/\n://b.com/", "net/fr/", "block"),
        "http://É.net/es/": ("É.net", "/es/", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = url_filter.build_rules_from_lists(spark, queries.SITE_RULES)
    assert collect_url_verdicts(
        spark, cases, rules, "host", "path", "rule", "verdict"
    ) == list(cases.values())


def test_falls_back_to_patterns_when_no_site_rule_matches(spark):
    cases = {
        "http://a.org/Login?next=1": ("/login^", "block"),
        "http://a.org/logins": (None, "allow"),
        "http://a.com/login": ("com/", "allow"),
        "http://ads.a.org/": ("|ads.", "block"),
        "http://roads.a.org/": (None, "allow"),
        "http://a.org/get/setup.exe": ("/*.exe|", "block"),
        "http://a.org/setup.exe.html": (None, "allow"),
        "http://casino.org": ("^casino^", "block"),
        "http://a.org/" + "x/" * 200_000 + "cart": ("/cart^", "block"),
    }
    rules = url_filter.build_rules_from_lists(spark, queries.SITE_RULES)
    assert collect_url_verdicts(spark, cases, rules, "rule", "verdict") == list(
        cases.values()
    )


def test_handles_ties_duplicates_and_nulls(spark):
    site_rules = [
        ("allow", "a.org", "/"),
        ("block", "a.org", "/"),
        ("block", "a.org", "/"),
    ]
    site_rules += [("block", None, "/"), (None, "b.org", "/"), ("block", "c.org", None)]
    rules = url_filter.build_rules_from_lists(spark, site_rules, [])
    urls = ["http://a.org/", "http://a.org/", "http://b.org/", "http://c.org"]
    assert collect_url_verdicts(spark, urls, rules, "verdict") == [
        ("block",),
        ("block",),
        ("allow",),
        ("block",),
    ]
    assert collect_url_verdicts(spark, [], rules) == []
    assert collect_url_verdicts(
        spark, urls[:1], url_filter.build_rules_from_lists(spark, [], []), "rule"
    ) == [(None,)]


def test_rule_is_indexed_by_its_rarest_required_token(spark):
    rules = url_filter.build_rules_from_lists(
        spark, [("block", "a.com", "/en/x")], ["/com/en/", "*ad*"]
    )
    tokens = spark.createDataFrame(
        [(t,) for t in "com com com a a en".split()], "token string"
    )
    assert set(
        collect_sorted_rows(url_filter.index_rules(rules, tokens), "rule", "token")
    ) == {
        ("a.com/en/x", "en"),
        ("/com/en/", "en"),
        ("*ad*", ""),
    }


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(1)
    addresses = [
        "h/" + "".join(rng.choices("aAb1/.-é", k=rng.randrange(9))) for _ in range(300)
    ]
    patterns = {
        "".join(rng.choices("aab1/.-^*|é", k=rng.randint(3, 6))) for _ in range(150)
    }
    rules = url_filter.build_rules_from_lists(spark, [], sorted(patterns))

    address_col = F.explode(F.lit(addresses)).alias("address")
    matches = (
        rules.select("*", address_col)
        .filter(F.regexp_like("address", "expression"))
        .collect()
    )
    expected_rules = {
        row.address: row.rule
        for row in sorted(matches, key=lambda r: (len(r.rule), r.rule))
    }
    assert len(set(expected_rules.values())) > 20
    actual = collect_url_verdicts(
        spark, [f"http://{address}" for address in addresses], rules, "rule"
    )
    assert actual == [(expected_rules.get(address),) for address in addresses]


def test_report_matches_reference_sql(spark, sample_dir):
    report = queries.url_verdicts(spark, sample_dir)
    assert not any(
        node in get_executed_plan(report)
        for node in ("Python", "NestedLoop", "Cartesian")
    )
    assert_columns_match_sql(report, queries.SITE_RULE_MATCHES_SQL, sample_dir)
