"""Vectorised NumPy and Arrow helpers for processing a batch of texts within a task.

Variable-length lists are stored as one flat array plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = ord(" ")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list ``lengths`` to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each list along the last axis; an empty list sums to 0."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros((*values.shape[:-1], len(non_empty)), dtype)
    totals[..., non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=-1, dtype=dtype
    )
    return totals


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each list.

    Returns the sorted starts and ends of the merged spans, and the offsets that group them by list.
    """
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = changes(np.searchsorted(offsets, starts, "right"))
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return (
        starts[is_new_span],
        max_ends[np.roll(is_new_span, -1)],
        np.searchsorted(starts[is_new_span], offsets),
    )


def iter_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of lists totalling at most ``limit`` values; a longer list is yielded alone."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> 31)


def to_byte_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View lists of fixed-width values as an Arrow binary array with one element per list."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_byte_table(word_byte_pattern: bytes, lower: bool = False) -> bytes:
    """Build the translation table for ``split_words`` from a regex matching a single word byte."""
    table = bytes(
        code if re.match(word_byte_pattern, bytes([code])) else SPACE
        for code in range(256)
    )
    return table.lower() if lower else table


@dataclass
class TokenizedBatch:
    """The words in a batch of texts, as vocabulary ids and byte ranges within the batch."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, byte_table: bytes) -> TokenizedBatch:
    """Split ``texts`` into maximal runs of word bytes, using a table from ``build_byte_table``."""
    data, offsets = to_byte_buffer(texts)
    translated = np.frombuffer(data.tobytes().translate(byte_table), np.uint8)
    in_word = translated != SPACE
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    encoded = to_binary_array(
        translated[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    ids = encoded.indices.to_numpy()
    return TokenizedBatch(
        ids, encoded.dictionary, np.searchsorted(starts, offsets), starts, ends
    )
