"""Helpers for processing columns with NumPy in bounded slices and for handling ragged arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cambist.llm.text import null_to_empty

SLICE_SIZE = 2**18


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: pa.DataType,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` as an Arrow UDF to a string or array column that has no nulls.

    ``func`` receives whole rows, about ``slice_size`` bytes or elements at a time, so its memory
    usage scales with the longest row rather than with Spark's batch size.
    """

    @F.arrow_udf(from_arrow_type(result_type))
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(batch.type)
                else pc.binary_length
            )
            for row_slice in iter_slices(length_fn(batch).to_numpy(), slice_size):
                yield func(batch[row_slice])
            del batch
            release_memory()

    return apply_in_slices(values)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: pa.DataType,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Run :func:`map_slices` on text, treating null as empty and malformed UTF-8 as U+FFFD."""
    return map_slices(
        func, F.make_valid_utf8(null_to_empty(text)), result_type, slice_size
    )


def release_memory() -> None:
    """Release unused Arrow memory to the OS.

    Python workers outlive their tasks, and their memory counts against the executor.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``; a larger row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key across ``(keys, counts)`` pairs, each with ascending integer keys."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    # The stable sort detects the presorted runs and merges them.
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
