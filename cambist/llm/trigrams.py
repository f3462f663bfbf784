"""Trigram inverted index and conversion of regular expressions to Boolean trigram queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three bytes of
ASCII-lowercased UTF-8, so one index supports both case-sensitive and case-insensitive rules. A
query may produce false positives, but never false negatives.
"""

import re
from collections.abc import Iterable
from functools import partial, reduce
from re import _parser as syntax
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cambist.llm.arrays import flatten_bytes

# If a subexpression matches more strings than this, its exact set is treated as unknown.
_MAX_EXACT_STRINGS = 12
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


class TrigramQuery(NamedTuple):
    """A Boolean AND or OR of terms, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["bytes | Query", ...]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        per_term = (
            {term} if isinstance(term, bytes) else term.trigrams()
            for term in self.terms
        )
        return set().union(*per_term)


MATCH_ALL = TrigramQuery(True, ())


def regex_to_query(regex: re.Pattern) -> TrigramQuery:
    """Build a prefilter query for an ASCII-mode regex, or ``MATCH_ALL`` if it needs no trigrams."""
    return _analyze_sequence(syntax.parse(regex.pattern, regex.flags))[1]


class TrigramIndex:
    """An inverted index from each trigram in ``wanted`` to a sorted posting list of row indices."""

    def __init__(self, texts: pa.Array, wanted: Iterable[bytes]):
        self._everything = np.arange(len(texts))
        trigrams = sorted(wanted)
        codes = np.array([int.from_bytes(trigram) for trigram in trigrams], np.int32)
        data, offsets = flatten_bytes(pc.ascii_lower(texts))

        # A two-byte prefix lookup table fits in the CPU cache and filters out most positions.
        is_wanted_prefix = np.zeros(2**16, bool)
        is_wanted_prefix[codes >> 8] = True
        prefixes = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        positions = np.flatnonzero(is_wanted_prefix[prefixes])
        text_codes = prefixes[positions].astype(np.int64) << 8 | data[positions + 2]
        rows = np.searchsorted(offsets, positions, "right") - 1
        is_match = np.isin(text_codes, codes, kind="sort") & (
            positions + 3 <= offsets[rows + 1]
        )

        entries = np.unique(text_codes[is_match] << 32 | rows[is_match])
        postings = np.split(
            entries & 0xFFFFFFFF, np.searchsorted(entries >> 32, codes[1:])
        )
        self._postings = dict(zip(trigrams, postings))

    def candidates(self, query: TrigramQuery | bytes) -> np.ndarray:
        """Return the row indices that satisfy a query, combining posting lists shortest first."""
        if isinstance(query, bytes):
            return self._postings[query]
        if not query.terms:
            return self._everything
        combine = (
            partial(np.intersect1d, assume_unique=True)
            if query.needs_all
            else np.union1d
        )
        return reduce(combine, sorted(map(self.candidates, query.terms), key=len))


# A subexpression's exact set of matching strings (None if unknown or too large) and its query.
_RegexInfo = tuple[set[bytes] | None, TrigramQuery]


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    """Concatenate adjacent exact sets into runs, up to the size limit, and AND their queries."""
    run, clauses, is_exact = {b""}, [], True
    for node in nodes:
        exact_set, query = _analyze_node(*node)
        if exact_set and len(run) * len(exact_set) <= _MAX_EXACT_STRINGS:
            run = {prefix + suffix for prefix in run for suffix in exact_set}
        else:
            clauses += [_exact_strings_to_query(run), query]
            run, is_exact = exact_set or {b""}, False
    return run if is_exact else None, _all_of([*clauses, _exact_strings_to_query(run)])


def _analyze_node(opcode: object, value) -> _RegexInfo:
    if opcode is syntax.LITERAL:
        return {chr(value).encode(errors="surrogatepass").lower()}, MATCH_ALL
    if opcode is syntax.IN and all(
        member_opcode is syntax.LITERAL for member_opcode, _ in value
    ):
        return _analyze_alternation([_analyze_node(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE:
        return _analyze_sequence(value[3])
    if opcode in _ZERO_WIDTH:
        return {b""}, MATCH_ALL
    if opcode in _REPEATS:
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_alternation(
                [_analyze_sequence(body), _analyze_sequence([])]
            )
        # Repetitions beyond the third add no new trigrams.
        exact_set, query = _analyze_sequence(list(body) * min(min_repeats, 3))
        return exact_set if min_repeats == max_repeats <= 3 else None, query
    return None, MATCH_ALL


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    exact_sets, queries = zip(*branches)
    merged = set().union(*exact_sets) if all(exact_sets) else set()
    return merged if 0 < len(merged) <= _MAX_EXACT_STRINGS else None, _any_of(queries)


def _exact_strings_to_query(exact_set: set[bytes]) -> TrigramQuery:
    return _any_of(
        [
            TrigramQuery(True, tuple(s[i : i + 3] for i in range(len(s) - 2)))
            for s in sorted(exact_set)
        ]
    )


def _all_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = (
        term
        for query in queries
        for term in (query.terms if query.needs_all else [query])
    )
    return TrigramQuery(True, tuple(dict.fromkeys(terms)))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(queries))
    if MATCH_ALL in terms:
        return MATCH_ALL
    return terms[0] if len(terms) == 1 else TrigramQuery(False, terms)
