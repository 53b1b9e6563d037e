"""An FM-index over the word ids of one shard (Ferragina and Manzini, 2000).

All operations are vectorised over queries, so an entire benchmark is searched in a few passes.
"""

import numpy as np

from pollwright.llm.arrays import lengths_to_offsets, changes

SAMPLE_EVERY = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``symbols`` must end with a unique 0 sentinel."""
    size = len(symbols)
    bits_per_symbol = max(1, int(symbols.max()).bit_length())
    prefix_length = 63 // bits_per_symbol
    padded = np.concatenate([symbols, np.zeros(prefix_length, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + size]
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_group_start = changes(keys[key_order])
        order[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """Supports rank and access queries on a sequence, storing one bit vector per tree level."""

    def __init__(self, symbols: np.ndarray):
        max_symbol = int(symbols.max())
        self._levels = []
        for bit in range(max_symbol.bit_length()):
            is_right = (symbols & (1 << bit)) != 0
            self._levels.append(BitVector(is_right))
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        leaf_starts = np.flatnonzero(changes(symbols))
        self._leaf_start = np.zeros(max_symbol + 1, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its corresponding position.

        All ``symbols`` must occur in the indexed sequence.
        """
        for bit, level in enumerate(self._levels):
            positions = self._descend(level, (symbols >> bit) & 1 == 1, positions)
        return positions - self._leaf_start[symbols]

    def access_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in enumerate(self._levels):
            is_right = level.get(positions)
            symbols |= is_right << bit
            positions = self._descend(level, is_right, positions)
        return symbols, positions - self._leaf_start[symbols]

    @staticmethod
    def _descend(
        level: BitVector, is_right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(is_right, level.zeros + ones, positions - ones)


class FmIndex:
    """Finds patterns in a sequence of positive integers without storing the original sequence."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._first_row = lengths_to_offsets(np.bincount(text))
        is_sampled = suffixes % SAMPLE_EVERY == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each pattern ``symbols[start:start + length]``.

        Every symbol in a pattern must occur in the indexed sequence. Returns the first suffix array
        row and the number of matching suffixes for each pattern.
        """
        rows = np.zeros((2, len(starts)), np.int64)
        rows[1] = self._first_row[-1]
        active = np.arange(len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step) & (rows[0, active] < rows[1, active])
            ]
            next_symbols = symbols[starts[active] + lengths[active] - step]
            rows[:, active] = self._first_row[next_symbols] + self._preceding.rank(
                next_symbols, rows[:, active]
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of suffix array ``rows`` by LF-mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_EVERY):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            if not len(pending):
                break
            symbols, ranks = self._preceding.access_and_rank(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
        return positions
