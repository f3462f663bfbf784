"""A counting quotient filter with bulk build, read and merge operations.

Based on Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count" (2017). The high
bits of a fingerprint (the quotient) select a home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run that starts at the home slot or, if that is in
use, right after the previous run. Counts above one are stored as digits in counter slots after the
remainder, so a fingerprint seen a billion times takes little more space than one seen once.

All fingerprints can be enumerated in sorted order, which makes merging lossless.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from cambist.llm.arrays import merge_counts, lengths_to_offsets, concat_ranges

_MAX_LOAD_FACTOR = 0.95


class CountingQuotientFilter(NamedTuple):
    """A slot array with three metadata bits per slot: home slot, run end and counter digit."""

    remainder_bits: int
    slots: np.ndarray
    is_home: np.ndarray
    ends_run: np.ndarray
    is_counter: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "CountingQuotientFilter":
        """Build a filter from fingerprints and their counts.

        Fingerprints must be distinct, sorted ascending, unsigned and ``bits`` bits wide.
        """
        min_slots = (len(counts) + np.count_nonzero(counts > 1)) / _MAX_LOAD_FACTOR
        remainder_bits = max(1, bits - max(1, int(min_slots).bit_length()))
        mask = (1 << remainder_bits) - 1
        quotients = (fingerprints >> np.uint64(remainder_bits)).astype(np.int64)

        n_digits = np.where(counts > 1, -(-np.frexp(counts)[1] // remainder_bits), 0)
        packed_offsets = lengths_to_offsets(1 + n_digits)[:-1]
        slot_idx = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)
        size = int((slot_idx + n_digits).max(initial=-1)) + 1
        slots, (is_home, ends_run, is_counter) = np.zeros(size, np.int64), np.zeros(
            (3, size), bool
        )

        slots[slot_idx] = fingerprints & np.uint64(mask)
        is_home[quotients] = True
        ends_run[(slot_idx + n_digits)[np.diff(quotients, append=-1) != 0]] = True
        digit_idx = concat_ranges(slot_idx + 1, n_digits)
        shifts = remainder_bits * (digit_idx - np.repeat(slot_idx + 1, n_digits))
        slots[digit_idx], is_counter[digit_idx] = (
            np.repeat(counts, n_digits) >> shifts & mask,
            True,
        )
        return cls(remainder_bits, slots, is_home, ends_run, is_counter)

    @classmethod
    def merge(
        cls, filters: Iterable["CountingQuotientFilter"], bits: int
    ) -> "CountingQuotientFilter":
        """Merge one or more filters of any size, summing their counts."""
        return cls.build(*merge_counts(cqf.items() for cqf in filters), bits)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        home_slots = np.flatnonzero(self.is_home)
        ends = np.flatnonzero(self.ends_run) + 1
        starts = np.maximum(home_slots, np.concatenate(([0], ends))[:-1])
        slot_idx = concat_ranges(starts, ends - starts)
        values = self.slots[slot_idx]
        is_digit = self.is_counter[slot_idx]

        quotients = np.repeat(home_slots, ends - starts)[~is_digit]
        fingerprints = (quotients << self.remainder_bits | values[~is_digit]).view(
            np.uint64
        )
        entry_idx = np.cumsum(~is_digit)[is_digit] - 1
        shifts = self.remainder_bits * (
            slot_idx[is_digit] - slot_idx[~is_digit][entry_idx] - 1
        )
        counts = np.zeros(len(fingerprints), np.int64)
        np.add.at(counts, entry_idx, values[is_digit] << shifts)
        return fingerprints, np.maximum(counts, 1)

    def to_bytes(self) -> bytes:
        """Serialize the filter, bit-packing each slot into its remainder and three flags."""
        slot_bytes = self.slots.astype("<i8").view(np.uint8).reshape(-1, 8)
        remainders = np.unpackbits(
            slot_bytes, axis=1, count=self.remainder_bits, bitorder="little"
        )
        table = np.column_stack(
            [self.is_home, self.ends_run, self.is_counter, remainders]
        )
        header = bytes([self.remainder_bits]) + len(self.slots).to_bytes(4)
        return header + np.packbits(table).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountingQuotientFilter":
        """Deserialize a filter produced by :meth:`to_bytes`."""
        remainder_bits = data[0]
        size = int.from_bytes(data[1:5])
        table = np.unpackbits(np.frombuffer(data[5:], np.uint8))[
            : size * (3 + remainder_bits)
        ]
        table = table.reshape(size, 3 + remainder_bits)
        slot_bits = np.zeros((size, 64), np.uint8)
        slot_bits[:, :remainder_bits] = table[:, 3:]
        slots = np.packbits(slot_bits, bitorder="little").view("<i8")
        return cls(remainder_bits, slots, *table[:, :3].T.astype(bool))
