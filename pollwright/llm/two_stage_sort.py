"""Two-stage suffix sorting (Itoh and Tanaka, 1999) for a shard of short strings.

The strings are concatenated into one array of symbols from 1 to 255, each terminated by a 0. A
suffix ends at its string's terminator, and equal suffixes are ordered by position.
"""

import numpy as np

from pollwright.llm.arrays import lengths_to_offsets, changes, concat_ranges

_WORD_BYTES = 8
# Entry n is the mask that keeps the first n bytes of a big-endian word.
_PREFIX_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * n) for n in range(_WORD_BYTES + 1)], np.uint64
)


class SuffixSorter:
    """Builds the suffix array and longest common prefix (LCP) array of ``symbols``."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = symbols
        ends = np.flatnonzero(symbols == 0)
        self._lengths = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(
            len(symbols)
        )
        # Pack the first eight symbols of each suffix into a uint64 to compare them in one step.
        overlapping_words = np.ndarray(
            len(symbols), ">u8", np.pad(symbols, (0, _WORD_BYTES)), strides=1
        )
        self._words = (
            overlapping_words & _PREFIX_MASKS[np.minimum(self._lengths, _WORD_BYTES)]
        )

    def suffix_array(self) -> np.ndarray:
        """Sort the S-type suffixes (smaller than their successor), then induce the L-type ones."""
        symbols = self._symbols
        run_starts = np.flatnonzero(changes(symbols))
        is_descending = np.append(
            symbols[run_starts[:-1]] > symbols[run_starts[1:]], False
        )
        is_l_type = np.repeat(is_descending, np.diff(run_starts, append=len(symbols)))
        return self._induce(self._sort_directly(np.flatnonzero(~is_l_type)), is_l_type)

    def common_prefixes(self, order: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix in ``order`` with the preceding one."""
        lcp = np.zeros(len(order), np.int64)
        ranks = np.arange(1, len(order))
        current = order[1:]
        previous = order[:-1]
        while len(ranks):
            difference = (self._words[current] ^ self._words[previous]).byteswap()
            matching_bytes = np.bitwise_count(~difference & (difference - 1)) // 8
            step = np.minimum(matching_bytes, self._lengths[current])
            lcp[ranks] += step
            pending = np.flatnonzero(step == _WORD_BYTES)
            ranks = ranks[pending]
            current = current[pending] + _WORD_BYTES
            previous = previous[pending] + _WORD_BYTES
        return lcp

    def _sort_directly(self, suffixes: np.ndarray) -> np.ndarray:
        """Run an MSD radix sort, several symbols per pass, refining only the groups still tied."""
        order = suffixes.copy()
        ranks = np.arange(len(suffixes))
        group_ids = np.zeros(len(suffixes), np.uint64)
        depth = 0
        position_bits = len(self._symbols).bit_length()
        while len(ranks):
            step = (64 - int(group_ids[-1]).bit_length() - position_bits) // 8
            if step < 1:
                raise ValueError("too many symbols for one suffix array")
            keys = group_ids << (8 * step) | self._words[suffixes + depth] >> (
                64 - 8 * step
            )
            keys = np.sort(keys << position_bits | suffixes.view(np.uint64))
            suffixes = (keys & (2**position_bits - 1)).view(np.int64)
            order[ranks] = suffixes
            keys >>= position_bits
            is_group_start = changes(keys)
            tied = np.flatnonzero(
                ~(is_group_start & np.roll(is_group_start, -1)) & (keys & 255 != 0)
            )
            ranks, suffixes = ranks[tied], suffixes[tied]
            group_ids = np.cumsum(is_group_start[tied], dtype=np.uint64)
            depth = depth + step
        return order

    def _induce(self, s_type_suffixes: np.ndarray, is_l_type: np.ndarray) -> np.ndarray:
        """Scan the buckets in ascending order, appending each L-type predecessor to its bucket."""
        symbols = self._symbols
        bucket_offsets = lengths_to_offsets(np.bincount(symbols, minlength=256))
        s_type_counts = np.bincount(symbols[s_type_suffixes], minlength=256)
        order = np.empty(len(symbols), np.int64)
        order[concat_ranges(bucket_offsets[1:] - s_type_counts, s_type_counts)] = (
            s_type_suffixes
        )
        next_free = bucket_offsets[:-1].copy()

        def induce_range(start: int, end: int) -> None:
            predecessors = order[start:end] - 1
            predecessors = predecessors.compress(is_l_type[predecessors])
            first_symbols = symbols[predecessors]
            counts = np.bincount(first_symbols, minlength=256)
            order[concat_ranges(next_free, counts)] = predecessors[
                np.argsort(first_symbols, kind="stable")
            ]
            next_free[:] += counts

        for symbol in np.flatnonzero(np.diff(bucket_offsets)):
            cursor = bucket_offsets[symbol]
            while cursor < next_free[symbol]:
                start, cursor = cursor, next_free[symbol]
                induce_range(start, cursor)
            induce_range(cursor, bucket_offsets[symbol + 1])
        return order
