"""Detect passwords, keys and tokens in text.

Each task builds a trigram index one slice of texts at a time, and runs a rule's regex only on the
candidates returned by the rule's trigram query. A rule with no required trigrams scans every text.
The index is local to the task that holds the texts, so no shuffle is needed.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from cambist.llm.arrays import map_texts
from cambist.llm.trigrams import TrigramIndex, regex_to_query


class SecretRule(NamedTuple):
    """A regex rule whose ``group`` captures a secret value of at least ``min_length`` characters.

    Matches are leftmost and non-overlapping; a match that is too short still consumes its input.
    Character classes such as ``\\w`` and case-insensitive matching are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Password and token assignments, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer\x20+([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)@", group=1),
)

STANDARD_RULES = BASE_RULES + FORMAT_RULES

_OFFSET_FIELDS = dict.fromkeys(("start", "end", "value_start", "value_end"), pa.int64())
_SPANS_TYPE = pa.list_(pa.struct({"kind": pa.string(), **_OFFSET_FIELDS}))


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = STANDARD_RULES,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every match in the text.

    ``value_start`` and ``value_end`` locate the secret value itself, for redaction. Offsets are
    zero-based, in code points, with exclusive ends. Spans are sorted by start, then by rule order;
    spans from different rules may overlap. Null or empty text yields no spans.
    Duplicate rows are each scanned, and an existing ``secrets`` column is replaced.
    """
    regexes = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    queries = [regex_to_query(regex) for regex in regexes]
    query_trigrams = set().union(*(query.trigrams() for query in queries))

    def scan_batch(texts: pa.Array) -> pa.Array:
        index = TrigramIndex(texts, query_trigrams)
        strings = texts.to_pylist()
        spans_by_row = [[] for _ in strings]
        for rule, regex, query in zip(rules, regexes, queries):
            for row in index.candidates(query).tolist():
                for match in regex.finditer(strings[row]):
                    start, end = match.span(rule.group)
                    if end - start >= rule.min_length:
                        spans_by_row[row].append((rule.kind, *match.span(), start, end))
        return pa.array(
            [sorted(spans, key=lambda s: s[1]) for spans in spans_by_row], _SPANS_TYPE
        )

    return docs.withColumn("secrets", map_texts(scan_batch, text_col, _SPANS_TYPE))
