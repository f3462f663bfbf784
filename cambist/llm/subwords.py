"""Hashed character n-gram features for the words in a text.

Each word is wrapped in boundary markers and represented by its n-grams, so "<idiot>" and "<idiiot>"
share "<id", "idi", "iot>" and more (Bojanowski et al., "Enriching Word Vectors with Subword
Information", 2017).
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cambist.llm.arrays import SLICE_SIZE, lengths_to_offsets

_BOUNDARY = 0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_BMP_CODE_POINT = 0xFFFF


class SubwordHasher:
    """Hashes n-grams of ``min_n`` to ``max_n`` characters into ``2**bits`` buckets."""

    def __init__(self, min_n: int = 3, max_n: int = 6, bits: int = 22):
        if not 3 <= min_n <= max_n or not 1 <= bits <= 30:
            raise ValueError(
                "N-grams need 3 characters at least, and buckets 1 to 30 bits"
            )
        self.n_buckets = 2**bits
        self._shortest = min_n
        self._longest = max_n
        self._shift = np.uint32(32 - bits)
        # Word characters are letters, marks, digits, pictographs and anything beyond this table.
        categories = (
            unicodedata.category(chr(cp)) for cp in range(_MAX_BMP_CODE_POINT)
        )
        self._is_letter = np.array(
            [*(cat[0] in "LMN" or cat == "So" for cat in categories), True]
        )

    def buckets(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row index and bucket of every lowercased n-gram, in chunks of bounded size.

        Row indices are in ascending order within each chunk.
        """
        lowercased = [f" {text.lower()}" for text in texts.to_pylist()]
        offsets = lengths_to_offsets(np.fromiter(map(len, lowercased), np.int64))
        joined = "".join(lowercased) + " " * self._longest
        for start in range(0, offsets[-1], SLICE_SIZE):
            lengths = np.diff(offsets.clip(start, start + SLICE_SIZE))
            rows = np.repeat(np.arange(len(lowercased), dtype=np.int32), lengths)
            chunk = joined[start : start + len(rows) + self._longest]
            yield from self._hashed(
                np.frombuffer(chunk.encode("utf-32-le"), "<u4"), rows
            )

    def _hashed(self, code_points: np.ndarray, rows: np.ndarray) -> Iterator[tuple]:
        is_word_char = self._is_letter.take(code_points, mode="clip")
        code_points = np.where(is_word_char, code_points, np.uint32(_BOUNDARY))
        hashes = np.ones(len(rows), np.uint32)
        is_ngram = np.ones(len(rows), bool)
        for offset in range(self._longest):
            hashes ^= hashes >> np.uint32(15)
            hashes += code_points[offset : offset + len(rows)]
            hashes *= _HASH_MULTIPLIER
            if offset >= 2:
                is_ngram &= is_word_char[offset - 1 : offset - 1 + len(rows)]
            if offset + 1 >= self._shortest:
                starts = np.flatnonzero(is_ngram)
                yield rows[starts], (hashes[starts] >> self._shift).view(np.int32)
