"""MinHash signatures of word shingles, LSH bands, and odd sketches (Mitzenmacher et al., 2014).

An odd sketch flips one bit per MinHash sample. Samples shared by two texts cancel in the XOR of
their sketches, so the Hamming distance estimates the number of differing samples. The estimate is
more accurate at higher similarity.
"""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pollwright.llm import arrays

SAMPLES = 256
SKETCH_BITS = 1024
# LSH false negative rate: the probability that a pair exactly at the similarity threshold shares
# no band. It drops quickly above the threshold.
BAND_MISS_RATE = 1e-5
SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, bands array<long>, sketch array<long>"
)

_WORD_BYTES = arrays.build_byte_table(rb"\S", lower=True)
# Prune a pair only if its estimated similarity is this many standard errors below the threshold.
_MARGIN = 6
_PERMUTATIONS = arrays.splitmix64(np.arange(SAMPLES)).astype(np.uint32) | 1
_SHINGLES_PER_CHUNK = 512


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches of ``width``-word shingle sets for a Jaccard threshold of ``similarity``."""

    similarity: float
    width: int

    @property
    def band_rows(self) -> int:
        """The largest number of samples per band with a miss rate of at most ``BAND_MISS_RATE``."""
        return max(
            rows
            for rows in range(1, SAMPLES + 1)
            if (1 - self.similarity**rows) ** (SAMPLES // rows) <= BAND_MISS_RATE
        )

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance between sketches at which a pair remains a candidate."""
        std_error = math.sqrt(self.similarity * (1 - self.similarity) / SAMPLES)
        estimates = estimate_similarity(np.arange(SKETCH_BITS // 2))
        return int(np.count_nonzero(estimates >= self.similarity - _MARGIN * std_error))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = arrays.split_words(texts, _WORD_BYTES)
        word_bytes, bounds = arrays.to_byte_buffer(words.vocabulary)
        offsets = arrays.concat_ranges(
            np.zeros(len(bounds) - 1, np.int64), np.diff(bounds)
        )
        word_hashes = arrays.segment_sums(
            arrays.splitmix64(offsets * 256 + word_bytes), bounds, np.uint64
        )
        # Pad after each text so that a short text yields one shingle and no shingle spans texts.
        padding = self.width - 1
        padded = np.insert(
            word_hashes[words.ids], np.repeat(words.bounds[1:], padding), 0
        )
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for i, factor in enumerate(arrays.splitmix64(np.arange(self.width)) | 1):
            hashes += padded[i : i + len(hashes)] * factor
        word_counts = np.diff(words.bounds)
        starts = words.bounds[:-1] + padding * np.arange(len(word_counts))
        ends = starts + np.maximum(word_counts - padding, word_counts > 0)
        sorted_shingles = (
            np.sort(hashes[start:end]) for start, end in zip(starts, ends)
        )
        return [shingles[arrays.changes(shingles)] for shingles in sorted_shingles]

    def sketch(self, texts: pa.Array) -> dict:
        """Compute the columns of ``SKETCH_SCHEMA``. An empty shingle set has a null fingerprint."""
        sets = self.shingle_sets(texts)
        minhashes = np.stack([_compute_minhashes(shingles) for shingles in sets])
        samples = arrays.splitmix64(
            minhashes.astype(np.int64) * SAMPLES + np.arange(SAMPLES)
        )
        rows = self.band_rows
        bands = (
            samples[:, : SAMPLES // rows * rows]
            .reshape(len(sets), -1, rows)
            .sum(axis=2)
        )
        bit_indices = (samples % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.c_[
            : len(sets)
        ]
        parity = np.bincount(bit_indices.ravel(), minlength=len(sets) * SKETCH_BITS) & 1
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [
                hashlib.sha256(s).digest()[:16] if len(s) else None for s in sets
            ],
            "bands": _to_long_list_array(bands),
            "sketch": _to_long_list_array(np.packbits(parity).reshape(len(sets), -1)),
        }


def estimate_similarity(distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log1p(-2 * distance / SKETCH_BITS)


def _compute_minhashes(shingles: np.ndarray) -> np.ndarray:
    keys = (shingles >> 32).astype(np.uint32) | 1
    minhashes = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for start in range(0, len(keys), _SHINGLES_PER_CHUNK):
        permuted = keys[start : start + _SHINGLES_PER_CHUNK, None] * _PERMUTATIONS
        np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
    return minhashes


def _to_long_list_array(matrix: np.ndarray) -> pa.Array:
    longs = matrix.view(np.int64)
    return pa.FixedSizeListArray.from_arrays(longs.ravel(), longs.shape[1])
