"""Licence notice detection that tolerates reflowed, truncated or filled-in notices.

The tokenised templates are compiled into one generalised suffix automaton. Each text is streamed
through it to compute matching statistics. Sufficiently long matches against a template are then
chained in both text and template order, and chains that meet the template's coverage threshold are
reported as spans.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cambist.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
)
from cambist.llm.license_templates import STANDARD_TEMPLATES, Template
from cambist.llm.suffix_automaton import SuffixAutomaton

_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "coverage": pa.float64(),
    }
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "licenses": pa.list_(_SPAN_TYPE),
        "license_score": pa.float64(),
    }
)


class _MatchChain(NamedTuple):
    """A text span, the template span it aligns with, and the number of matching words."""

    first_word: int
    end_word: int
    template: int
    template_first: int
    template_end: int
    covered: int


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    text_col: str = "text",
    min_match: int = 4,
    max_gap: int = 20,
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``licenses`` and ``license_score`` columns.

    A word is a run of ASCII alphanumeric or non-ASCII characters, and matching ignores ASCII case.
    Matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` words. Each
    entry in ``licenses`` has ``first_word`` (zero-based), ``end_word`` (exclusive), the
    ``template`` index, ``label`` and ``coverage``, and entries are sorted by those fields. Every
    occurrence of a phrase is reported. Among overlapping notices only the best match is reported,
    with ties going to the earlier template. The score is the maximum coverage, including partial
    notices below their template's threshold.

    A null or empty text yields no words, no spans and a score of 0. Duplicate rows are scanned
    independently, and existing output columns are overwritten. Requires no shuffle.
    """
    scanner = LicenseScanner(templates, min_match, max_gap)
    findings = map_texts(scanner.scan, text_col, _FINDINGS_TYPE)
    return docs.withColumns({name: findings[name] for name in _FINDINGS_TYPE.names})


class LicenseScanner:
    """Matches texts against licence templates using a suffix automaton and match chaining."""

    def __init__(self, templates: Sequence[Template], min_match: int, max_gap: int):
        words, offsets = _split_words(
            pa.array([template.text for template in templates], pa.string())
        )
        self._sizes = np.diff(offsets).tolist()
        if not all(self._sizes):
            raise ValueError("Every template needs a word")
        encoded = words.dictionary_encode()
        tokens = encoded.indices.to_pylist()
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(
            [tokens[start:end] for start, end in zip(offsets, offsets[1:])]
        )
        self._templates = templates
        self._min_match = min_match
        self._max_gap = max_gap
        self._needed = [template.min_coverage for template in templates]
        self._shortest = min([min_match, *self._sizes])

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count, licence spans and score for each text."""
        words, offsets = _split_words(texts)
        tokens = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        matches_by_row = defaultdict(list)
        for row, start, end in self._known_runs(tokens, offsets):
            matches_by_row[row] += self._matches(
                tokens[start:end].tolist(), start - int(offsets[row])
            )
        word_counts = enumerate(np.diff(offsets).tolist())
        return pa.array(
            [(n, *self._findings(matches_by_row[row])) for row, n in word_counts],
            _FINDINGS_TYPE,
        )

    def _known_runs(self, tokens: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
        """Return ``[row, start, end]`` for each run of in-vocabulary tokens long enough to match.

        An out-of-vocabulary token resets the automaton to its root, so everything outside these
        runs can be skipped.
        """
        positions = np.flatnonzero(tokens >= 0)
        rows = np.searchsorted(offsets, positions, "right") - 1
        starts = np.flatnonzero(np.diff(positions + rows, prepend=-2) != 1)
        lengths = np.diff(starts, append=len(positions))
        starts = starts[lengths >= self._shortest]
        lengths = lengths[lengths >= self._shortest]
        return np.column_stack(
            [rows[starts], positions[starts], positions[starts] + lengths]
        ).tolist()

    def _matches(self, tokens: list[int], first_word: int) -> Iterable[_MatchChain]:
        """Return the maximal exact matches, each as a single-match chain."""
        matches_by_start = {}
        statistics = self._automaton.matching_statistics(tokens)
        for end, (max_length, state) in enumerate(statistics, first_word + 1):
            if max_length >= self._shortest:
                occurrences = self._automaton.occurrences(
                    state, max_length, self._shortest
                )
                for (template, template_end), n in occurrences.items():
                    match = _MatchChain(
                        end - n, end, template, template_end - n, template_end, n
                    )
                    matches_by_start[
                        match.first_word, template, match.template_first
                    ] = match
        return matches_by_start.values()

    def _findings(self, matches: list[_MatchChain]) -> tuple[list[tuple], float]:
        phrase_matches, notice_matches = [], defaultdict(list)
        for match in sorted(matches):
            is_full_match = match.covered == self._sizes[match.template]
            if self._needed[match.template] >= 1:
                phrase_matches += [match] if is_full_match else []
            elif is_full_match or match.covered >= self._min_match:
                notice_matches[match.template].append(match)
        chains = [
            chain for group in notice_matches.values() for chain in self._chained(group)
        ]
        spans = [
            (*chain[:3], self._templates[chain.template].label, self._coverage(chain))
            for chain in sorted(phrase_matches + self._closest(chains))
        ]
        return spans, max(map(self._coverage, phrase_matches + chains), default=0.0)

    def _chained(self, matches: list[_MatchChain]) -> Iterator[_MatchChain]:
        """Yield the best chain ending at each match, given one template's matches in text order."""
        active_chains: list[_MatchChain] = []
        for match in matches:
            active_chains = [
                chain
                for chain in active_chains
                if match.first_word - chain.end_word <= self._max_gap
            ]
            best = match
            for chain in active_chains:
                text_advance = match.end_word - chain.end_word
                advance = min(text_advance, match.template_end - chain.template_end)
                covered = chain.covered + min(advance, match.covered)
                within_max_gap = (
                    match.template_first - chain.template_end <= self._max_gap
                )
                if advance > 0 and within_max_gap and covered > best.covered:
                    best = chain._replace(
                        end_word=match.end_word,
                        template_end=match.template_end,
                        covered=covered,
                    )
            active_chains.append(best)
            yield best

    def _closest(self, chains: list[_MatchChain]) -> list[_MatchChain]:
        """Greedily select non-overlapping chains that meet their coverage threshold.

        Candidates are ranked by matched words minus missing words.
        """
        candidates = [
            c for c in chains if self._coverage(c) >= self._needed[c.template]
        ]
        candidates.sort(
            key=lambda c: (self._sizes[c.template] - 2 * c.covered, c.template)
        )
        selected, used_positions = [], set()
        for chain in candidates:
            if used_positions.isdisjoint(
                span := range(chain.first_word, chain.end_word)
            ):
                selected.append(chain)
                used_positions.update(span)
        return selected

    def _coverage(self, chain: _MatchChain) -> float:
        return chain.covered / self._sizes[chain.template]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise the texts and return a flat word array with each text's offset into it."""
    data, byte_offsets = flatten_bytes(
        pc.ascii_lower(pc.binary_join_element_wise(texts, "", " "))
    )
    is_word_byte = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    return to_binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, byte_offsets)
