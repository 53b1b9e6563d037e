"""Lazily computed text metrics used by the quality rules."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pollwright.llm import arrays

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_WORD_BYTES = arrays.build_byte_table(rb"\S")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# Every non-ASCII character starts with one of these bytes and is counted as a letter.
_LEADING_BYTES = bytes(range(0xC0, 0x100))


class Measures:
    """A batch of texts with cached ``MEASURES``, looked up by name as one count per text."""

    def __init__(self, texts: pa.Array, cached: dict[str, np.ndarray] | None = None):
        self.texts, self._known = texts, cached or {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = MEASURES[name](self)
        return self._known[name]

    def keep(self, mask: np.ndarray) -> "Measures":
        """Filter the batch by a boolean mask, preserving cached metrics."""
        if mask.all():
            return self
        cached = {name: values[mask] for name, values in self._known.items()}
        return Measures(self.texts.filter(mask), cached)

    @cached_property
    def encoded(self) -> list[bytes]:
        """The texts as UTF-8 bytes."""
        return self.texts.cast(pa.binary()).to_pylist()

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        counts = (
            len(text) - len(text.translate(None, byte_set)) for text in self.encoded
        )
        return np.fromiter(counts, np.int64)


def _words(batch: Measures) -> np.ndarray:
    data, offsets = arrays.to_byte_buffer(batch.texts)
    in_word = (
        np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8) != arrays.SPACE
    )
    after_boundary = np.append(True, ~in_word)
    after_boundary[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(in_word & after_boundary[:-1]), offsets)
    )


def _count_word_chars(batch: Measures) -> np.ndarray:
    return pc.utf8_length(batch.texts).to_numpy() - batch.count_bytes(WHITE_SPACE)


def _non_blank_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line and not line.isspace()]


def _count_lines(batch: Measures) -> np.ndarray:
    return np.fromiter(
        (len(_non_blank_lines(text)) for text in batch.encoded), np.int64
    )


def _count_duplicate_lines(batch: Measures) -> np.ndarray:
    distinct_counts = (len(set(_non_blank_lines(text))) for text in batch.encoded)
    return batch["n_lines"] - np.fromiter(distinct_counts, np.int64)


def _count_repeated_words(batch: Measures) -> np.ndarray:
    """Count words in repeated n-grams, extending word by word and pruning those unique in a text."""
    words = arrays.split_words(batch.texts, _WORD_BYTES)
    window_counts = np.maximum(np.diff(words.bounds) - REPEAT_WINDOW + 1, 0)
    starts = arrays.concat_ranges(words.bounds[:-1], window_counts)
    group_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    for step in range(REPEAT_WINDOW):
        keys = group_ids * len(words.vocabulary) + words.ids[starts + step]
        group_ids = (
            pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        repeated_idx = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
        starts = starts[repeated_idx]
        group_ids = group_ids[repeated_idx]
    span_starts, span_ends, span_offsets = arrays.merge_spans(
        starts, starts + REPEAT_WINDOW, words.bounds
    )
    return arrays.segment_sums(span_ends - span_starts, span_offsets)


MEASURES: dict[str, Callable[[Measures], np.ndarray]] = {
    # Words delimited by ASCII whitespace, and the code points in them.
    "n_words": _words,
    "word_chars": _count_word_chars,
    "n_symbols": lambda batch: batch.count_bytes(SYMBOLS),
    "n_capitals": lambda batch: batch.count_bytes(_CAPITALS),
    "n_letters": lambda batch: batch.count_bytes(
        _CAPITALS + _CAPITALS.lower() + _LEADING_BYTES
    ),
    # Non-blank lines, and those that duplicate an earlier line.
    "n_lines": _count_lines,
    "n_dup_lines": _count_duplicate_lines,
    # Words in an n-gram that occurs more than once in the text, including its first occurrence.
    "n_repeat_words": _count_repeated_words,
}
