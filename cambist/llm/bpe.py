"""Byte-level byte-pair encoding (BPE) and decoding with tiktoken-compatible token ids.

A regex pre-tokenizes each text into pieces. The distinct pieces in a slice of texts are bucketed
by length into padded matrices, one piece per row. Each step merges the leftmost lowest-ranked pair
in every row, compacts the rows, and removes those with no merges left.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambist.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    map_slices,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)

# Pre-tokenization pattern used to build the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PADDING = -1
_NO_MERGE = np.iinfo(np.int32).max
# Matrix merging is quadratic in row width, so longer pieces use a heap instead.
_MAX_ROW_WIDTH = 2048
# Larger than the default because duplicate pieces within a slice are encoded only once.
_SLICE_BYTES = 2**19


class MergeTable:
    """An open-addressing hash table mapping a pair of adjacent tokens to their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.zeros(2**self._bits, np.uint64)
        self._ranks = np.full(2**self._bits, _NO_MERGE, np.int32)

        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self._ranks[slots] == _NO_MERGE
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``_NO_MERGE`` (above all ranks) if it has none."""
        keys, slots = self._locate(left.ravel(), right.ravel())
        ranks = self._ranks[slots]
        pending = np.flatnonzero((ranks != _NO_MERGE) & (self._keys[slots] != keys))
        while len(pending):
            probe_slots = slots[pending] = self._next(slots[pending])
            ranks[pending] = self._ranks[probe_slots]
            pending = pending[
                (ranks[pending] != _NO_MERGE)
                & (self._keys[probe_slots] != keys[pending])
            ]
        return ranks.reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint32)
        slots = keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self._bits)
        return keys, slots.view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class Tokenizer:
    """A byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = MergeTable(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must not have capturing groups")

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a ``.tiktoken`` file, where each line is a base64 token, a space and its rank."""
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        split_texts = pa.array(
            map(self._pattern.findall, texts.to_pylist()), pa.list_(pa.string())
        )
        pieces = split_texts.values.dictionary_encode()
        ids, starts, counts = self._encode_pieces(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        offsets = lengths_to_offsets(counts[indices])[split_texts.offsets.to_numpy()]
        return pa.ListArray.from_arrays(
            offsets,
            ids[concat_ranges(starts[indices], counts[indices])],
            _TOKEN_IDS_TYPE,
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, or to null if any of its ids is null or unknown."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        data, token_offsets = flatten_bytes(tokens)
        row_offsets = lengths_to_offsets(pc.list_value_length(token_ids).to_numpy())
        unknown_cumsum = lengths_to_offsets(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )[row_offsets]
        return pc.if_else(
            np.diff(unknown_cumsum) == 0,
            to_binary_array(data, token_offsets[row_offsets]),
            None,
        )

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each piece's start offset and token count."""
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)

        # A piece found in the vocabulary becomes one token, even if merges would not produce it.
        vocab_ids = (
            pc.index_in(pieces.cast(pa.large_binary()), self._tokens)
            .fill_null(-1)
            .to_numpy()
        )
        ids[starts[vocab_ids >= 0]], counts[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )

        widths = 2 ** np.ceil(np.log2(counts.clip(1))).astype(np.int64)
        for width in np.unique(widths[(widths > 1) & (widths <= _MAX_ROW_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            matrix = np.full((len(bucket), width), _PADDING, np.int32)
            token_mask = np.arange(width) < counts[bucket, None]
            matrix[token_mask] = ids[concat_ranges(starts[bucket], counts[bucket])]
            for row_ids, merged in self._merge_rows(matrix):
                finished = bucket[row_ids]
                token_mask = merged != _PADDING
                counts[finished] = token_mask.sum(axis=1)
                ids[concat_ranges(starts[finished], counts[finished])] = merged[
                    token_mask
                ]
        for piece_idx in np.flatnonzero(widths > _MAX_ROW_WIDTH):
            merged = self._merge_wide(ids[offsets[piece_idx] : offsets[piece_idx + 1]])
            counts[piece_idx] = len(merged)
            ids[starts[piece_idx] : starts[piece_idx] + len(merged)] = merged
        return ids, starts, counts

    def _merge_rows(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply vectorized BPE merges, yielding original row indices and tokens as rows finish."""
        # Pad both sides so that every token has two neighbours.
        matrix = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_PADDING)
        ranks = self._pairs.lookup(matrix[:, :-1], matrix[:, 1:])
        row_ids = np.arange(len(matrix))
        while len(row_ids):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(merge_pos)), merge_pos]
            active = merged != _NO_MERGE
            if not active.all():
                yield row_ids[~active], matrix[~active]

            width = matrix.shape[1] - 1
            keep_mask = active[:, None] & (np.arange(width + 1) != merge_pos[:, None])
            matrix = matrix[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask[:, :-1]].reshape(-1, width - 1)
            row_ids = row_ids[active]
            merge_pos = merge_pos[active]
            merged = merged[active]

            rows = np.arange(len(row_ids))
            matrix[rows, merge_pos] = merged
            ranks[rows, merge_pos - 1] = self._pairs.lookup(
                matrix[rows, merge_pos - 1], merged
            )
            ranks[rows, merge_pos] = self._pairs.lookup(
                merged, matrix[rows, merge_pos + 1]
            )

    def _merge_wide(self, piece: np.ndarray) -> np.ndarray:
        """Merge one long piece with a heap in near-linear time, in the order ``_merge_rows`` uses."""
        tokens = np.pad(piece, 1, constant_values=_PADDING)
        ranks = self._pairs.lookup(tokens[:-1], tokens[1:])
        prev_pos = np.arange(len(tokens)) - 1
        next_pos = np.arange(len(tokens)) + 1
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks.tolist()) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos], ranks[removed_pos] = (
                rank,
                _PADDING,
                _NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            changed = [int(prev_pos[pos]), pos]
            ranks[changed] = self._pairs.lookup(
                tokens[changed], tokens[next_pos[changed]]
            )
            for entry in zip(ranks[changed].tolist(), changed):
                if entry[0] != _NO_MERGE:
                    heapq.heappush(heap, entry)
        return tokens[tokens != _PADDING]


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Tokenize each full text into a ``token_ids`` column, without a shuffle.

    Null or empty text yields an empty list, and special tokens are encoded as ordinary text. Among
    pairs of equal rank, the leftmost merges first. Duplicate rows are each encoded, and an existing
    ``token_ids`` column is replaced.
    """
    return docs.withColumn(
        "token_ids",
        map_texts(tokenizer.encode, text_col, _TOKEN_IDS_TYPE, _SLICE_BYTES),
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``, a binary column because a list of ids may end mid-character.

    A null list is treated as empty. A list with a null or unknown id decodes to null.
    """
    ids = F.coalesce(F.col(ids_col), F.array())
    return df.withColumn("decoded", map_slices(tokenizer.decode, ids, pa.binary()))


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""
    result_type = pa.struct({"token_ids": _TOKEN_IDS_TYPE, "decoded": pa.binary()})

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], fields=list(result_type)
        )

    result = map_texts(encode_and_decode, text_col, result_type, _SLICE_BYTES)
    return docs.withColumns({name: result[name] for name in result_type.names})
