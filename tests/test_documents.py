"""Tests for document validation, flattening and encoding. The malformed JSON is synthetic."""

import json
import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from cambist import schemas
from cambist.functions import naming
from cambist.operators import documents
from cambist.plans import transform
from cambist.sources.inputs import read_table
from tests.builders import make_rate_document, make_df, raw_zone
from tests.compare import assert_same_rows, collect_sorted_rows

VALIDATION_CASES = {
    '{"base": "EUR", "rates": {"d": {"USD": 1.1}}}': ("ok", None),
    '\r\n\t{ "rates" : { "d" : { "USD" : null } } }\n': ("ok", None),
    '{"rates": {"d": {"INF": NaN, "+Infinity": -Infinity, "\\"INF": 1e+999}}}': (
        "ok",
        None,
    ),
    '{"rates": null, "rates": {"d": 1, "d": {"USD": "x", "USD": 1}}}': ("ok", None),
    '{"r\\u0061tes": {"d": {"USD": 1}}, "meta": {"rates": [1]}}': ("ok", None),
    "{}": ("empty", None),
    '{"Rates": 1}': ("empty", None),
    '{"rates": {"d": {}}}': ("empty", None),
    "": ("invalid", "not_json"),
    " ": ("invalid", "not_json"),
    "{} {}": ("invalid", "not_json"),
    "{},{}": ("invalid", "not_json"),
    "{},1]": ("invalid", "not_json"),
    "{}]": ("invalid", "not_json"),
    "[{}": ("invalid", "not_json"),
    "{'rates': {}}": ("invalid", "not_json"),
    '{"rates": {},}': ("invalid", "not_json"),
    '{"rates": {"d": {"USD": 01}}}': ("invalid", "not_json"),
    '{"rates": {"d": {"USD": nan}}}': ("invalid", "not_json"),
    '{"rates": {"d": {"USD": -INF}}}': ("invalid", "not_json"),
    '{"rates": {"d": {"USD": +Infinity}}}': ("invalid", "not_json"),
    '{"rates": 1, "note": "raw\ttab"}': ("invalid", "not_json"),
    "null": ("invalid", "root_not_object"),
    "NaN": ("invalid", "root_not_object"),
    '"{}"': ("invalid", "root_not_object"),
    '[{"rates": {}}]': ("invalid", "root_not_object"),
    '{"rates": null}': ("invalid", "rates_not_object"),
    '{"rates": []}': ("invalid", "rates_not_object"),
    '{"rates": "{}"}': ("invalid", "rates_not_object"),
    '{"rates": {"a": {"USD": "1"}, "b": null}}': ("invalid", "day_not_object"),
    '{"rates": {"USD": 1.5}}': ("invalid", "day_not_object"),
    '{"rates": {"d": {"USD": "NaN"}}}': ("invalid", "rate_not_number"),
    '{"rates": {"d": {"USD": true}}}': ("invalid", "rate_not_number"),
    '{"rates": {"d": {"USD": [1]}}}': ("invalid", "rate_not_number"),
}


def flatten_in_python(body: str) -> list[tuple] | None:
    """Flatten a document with Python's JSON parser, or return None if it is invalid."""
    try:
        document = json.loads(body)
        base = document.get("base") if isinstance(document.get("base"), str) else None
        rows = [
            (base, target, rate, date)
            for date, daily_rates in document.get("rates", {}).items()
            for target, rate in daily_rates.items()
        ]
    except (ValueError, AttributeError):
        return None
    if any(type(rate) not in (int, float, type(None)) for _, _, rate, _ in rows):
        return None
    return [(b, t, None if rate is None else float(rate), d) for b, t, rate, d in rows]


def to_exact_strings(rows: list[tuple]) -> list[str]:
    """Convert rows to sorted strings for exact comparison of doubles, ignoring the sign of zero."""
    return sorted(
        repr([v + 0.0 if isinstance(v, float) else v for v in row]) for row in rows
    )


def test_validation_returns_expected_status_and_reason(spark):
    bodies = {f"{i}.json": body for i, body in enumerate(VALIDATION_CASES)}
    actual = documents.validate_documents(raw_zone(spark, bodies)).collect()
    assert {
        bodies[key]: (status, reason) for key, status, reason in actual
    } == VALIDATION_CASES


def test_validation_skips_keys_without_json_extension(spark):
    keys = ["a.json", "b.JSON", "c.json.tmp", "d.txt", "json"]
    validated = documents.validate_documents(raw_zone(spark, dict.fromkeys(keys, "{}")))
    assert collect_sorted_rows(validated, "raw_key") == [("a.json",)]


def test_parsing_fuzzed_documents_matches_python(spark):
    rng = random.Random(7)
    valid = '{"base": "EUR", "rates": {"d1": {"A": 1.5, "B": -2e3, "A": null}, "d2": {"C": NaN}}}'
    bodies = {}
    for i in range(4000):
        chars = list(valid)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(chars) + 1)
            chars[offset : offset + rng.randint(0, 2)] = rng.choice(
                ["", *'{}[]",: 012.eE-+\\n']
            )
        bodies[f"{i}.json"] = "".join(chars)
    expected = {key: flatten_in_python(body) for key, body in bodies.items()}

    parsed = documents.parse_documents(raw_zone(spark, bodies))

    invalid_keys = {
        key
        for key, status in collect_sorted_rows(parsed, "raw_key", "status")
        if status == "invalid"
    }
    assert invalid_keys == {key for key, rows in expected.items() if rows is None}
    rows = [(key, *row) for key, rows in expected.items() for row in rows or []]
    assert len(rows) > 1000
    assert to_exact_strings(
        collect_sorted_rows(documents.flatten_rates(parsed))
    ) == to_exact_strings(rows)


def test_numbers_parse_to_nearest_double(spark):
    rng = random.Random(3)
    literals = [repr(struct.unpack("d", rng.randbytes(8))[0]) for _ in range(300)]
    literals += [
        f"{rng.random() * 10 ** rng.randint(-20, 30):.{n % 45}f}" for n in range(900)
    ]
    literals += [
        "9007199254740993",
        "1" + "0" * 21,
        "1" + "0" * 37,
        "0." + "0" * 37 + "1",
    ]
    members = ",".join(
        f'"{n}":{text}' for n, text in enumerate(literals) if text != "nan"
    )
    body = f'{{"rates": {{"d": {{{members}}}}}}}'

    parsed = documents.parse_documents(raw_zone(spark, {"a.json": body}))
    flattened = documents.flatten_rates(parsed)

    assert to_exact_strings(
        collect_sorted_rows(flattened.drop("source_file"))
    ) == to_exact_strings(flatten_in_python(body))


def test_large_document_with_duplicate_keys_is_fully_parsed(spark):
    rng = random.Random(2)
    codes = ["INF", "\\uff21", "\U0001f4b6", *(f"C{i}" for i in range(300))]

    def make_object(keys: list[str], make_value) -> str:
        return (
            "{"
            + ",".join(f'"{key}":{make_value()}' for key in rng.choices(keys, k=300))
            + "}"
        )

    body = (
        '{"rates":' + make_object(codes, lambda: make_object(codes, rng.random)) + "}"
    )
    parsed = documents.parse_documents(raw_zone(spark, {"a.json": body}))
    flattened = documents.flatten_rates(parsed).drop("source_file")
    assert to_exact_strings(collect_sorted_rows(flattened)) == to_exact_strings(
        flatten_in_python(body)
    )


def test_file_name_collision_keeps_greatest_valid_key(spark):
    one_rate = make_rate_document({"d": {"USD": 1}})
    bodies = {
        "a.json": one_rate,
        "sub/a.json": "{}",
        "z/a.json": "{",
        "b.json.x.json": one_rate,
    }
    parsed = documents.parse_documents(raw_zone(spark, bodies))
    assert collect_sorted_rows(documents.transform_manifest(parsed, "csv")) == [
        ("a.json", "exchange_rates/a.csv", 1, "shadowed"),
        ("b.json.x.json", "exchange_rates/b.csv.x.csv", 1, "written"),
        ("sub/a.json", "exchange_rates/a.csv", 0, "written"),
        ("z/a.json", "exchange_rates/a.csv", None, "invalid"),
    ]


def assert_encodes(encoded, rates):
    decoded = []
    for source_file, base, body, day_count, entry_count in encoded.collect():
        document = json.loads(body)
        assert document == {"base": base, "rates": document["rates"]}
        rows = flatten_in_python(body)
        assert (day_count, entry_count) == (len(document["rates"]), len(rows))
        decoded += [(source_file, *row) for row in rows]
    assert to_exact_strings(decoded) == to_exact_strings(
        collect_sorted_rows(documents.conform_rates(rates, "source_file"))
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_encoded_documents_match_source_table(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rates = read_table(spark, data_dir, "exchange_rates")
    assert_encodes(transform.encode_documents(spark, data_dir), rates)


def test_encode_and_flatten_round_trip(spark):
    texts = ["", "[x]", '"', "\\", "\x00\n", "null", "€\U0001f4b6"]
    numbers = [None, math.nan, math.inf, -math.inf, 5e-324, 1e22, 0.1 + 0.2]
    rows = [
        (text, text, rate, text, f"{rate}.json") for text, rate in zip(texts, numbers)
    ]
    rates = make_df(spark, schemas.EXCHANGE_RATES, rows)

    encoded = documents.encode_documents(rates)

    assert_encodes(encoded, rates)
    raw = encoded.select(F.col("source_file").alias("raw_key"), "body")
    flattened = documents.flatten_rates(documents.parse_documents(raw))
    assert_same_rows(
        collect_sorted_rows(flattened), collect_sorted_rows(rates, *flattened.columns)
    )


def test_base_is_url_encoded_in_request_url_but_not_in_raw_key(spark):
    schema = "api string, start string, end string, base string"
    request = make_df(spark, schema, [("h", "s", "e", "a €&*~")])
    url = naming.build_request_url("api", "start", "end", "base")
    assert tuple(
        request.select(url, naming.raw_key("base", "start", "end")).first()
    ) == (
        "h/s..e?base=a+%E2%82%AC%26%2A~",
        "exchange_rates_a €&*~_s_to_e.json",
    )
