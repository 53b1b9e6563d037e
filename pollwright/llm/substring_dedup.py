"""Exact corpus-wide deduplication of long byte substrings, keeping the earliest document's copy.

A suffix array of the whole corpus does not fit on one machine, so the corpus is sharded such that
equal windows land in the same shard. A window's *signature* is its minimizer: the smallest hash of
its n-grams, which depends only on its content. A *chunk* is the text of consecutive windows with
the same signature.

1. Documents are hash-partitioned into groups. Each group sends its signature counts, a few bytes
   each, to the corresponding shards.
2. The shards reply with which signatures occur more than once. Other windows cannot be duplicates.
3. The groups send their distinct chunks with those signatures. To avoid skew, the windows of a very
   frequent signature are sent individually, keyed by a hash of their full content.
4. The shards build suffix arrays of these chunks. Where the longest common prefix (LCP) of adjacent
   suffixes reaches the window length, all but the earliest document's windows are duplicates.
5. The groups remove the duplicate windows from their texts.

The texts are shuffled only in the first step. A passage that occurs in every document is sent to
its shard once per group.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollwright.errors import ConfigurationError
from pollwright.llm import arrays, bundles
from pollwright.llm.documents import get_shuffle_partitions
from pollwright.llm.two_stage_sort import SuffixSorter

FAN_OUT = 512

_RESULT = """doc_id long, n_bytes long, n_removed long,
    spans array<struct<start: long, end: long>>, kept binary"""
_UNIQUE, _SHARED, _FREQUENT = range(3)
# A chunk has at most one window per bit of its duplicate bitmask.
_PIECE_WINDOWS = 32
_ALL_WINDOWS = 2**_PIECE_WINDOWS - 1
_HASH_BYTES_AT_ONCE = 2**15
_SORT_BYTES_AT_ONCE = 2**18
_NO_ID = 2**63 - 1


def remove_repeated_substrings(
    documents: DataFrame, length: int = 50, group_bytes: int = 2**23
) -> DataFrame:
    """Remove every ``length``-byte window that also occurs in a document with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes against the original input, not the deduplicated output.
    Matches never span document boundaries, and repeats within one document are kept. Tasks process
    about ``group_bytes`` of text at a time.

    Returns for each row ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed byte
    ranges) and ``kept`` (the remaining bytes; a removal may split a character). A null text is
    treated as empty. A null id sorts last, and rows with equal ids are not deduplicated against
    each other.
    """
    if length < 1:
        raise ConfigurationError("length must be at least 1")
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(
        get_shuffle_partitions(documents.sparkSession), total_bytes // group_bytes + 1
    )
    partitioned = texts.withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards))
    )
    router = bundles.PartitionRouter(shards, FAN_OUT)
    result_schema = StructType.fromDDL(_RESULT)

    def apply_per_shard(sent: DataFrame, func: Callable) -> DataFrame:
        return bundles.apply_per_partition(router.deliver(sent), func)

    def apply_per_group(
        sent: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        # Re-alias the columns to avoid an ambiguous self-join: the bundles share this lineage.
        groups = partitioned.toDF(*partitioned.columns).groupBy("part")
        return groups.cogroup(router.deliver(sent).groupBy("part")).applyInArrow(
            func, schema
        )

    signatures = bundles.apply_per_partition(
        partitioned, partial(_send_signature_counts, router, length)
    )
    frequencies = apply_per_shard(
        signatures,
        partial(_aggregate_signature_counts, router, group_bytes // (16 * length) + 1),
    )
    chunks = apply_per_group(
        frequencies,
        partial(_send_candidate_chunks, router, length),
        bundles.BUNDLE_SCHEMA,
    )
    duplicates = apply_per_shard(chunks, partial(_find_duplicates, router, length))
    return apply_per_group(
        duplicates,
        partial(_remove_duplicate_windows, length, to_arrow_schema(result_schema)),
        result_schema,
    )


def _send_signature_counts(
    router: bundles.PartitionRouter, length: int, number: int, group: pa.Table
) -> pa.Table:
    """Step 1: send each distinct signature of a group, with its count, to its shard."""
    _, _, signatures = _pieces(*arrays.to_byte_buffer(group["text"]), length)
    shard_keys, counts = np.unique(
        _to_shard_keys(signatures, router.parts), return_counts=True
    )
    keys = shard_keys.astype(np.uint32)
    counts = counts.astype(np.uint32)
    return router.send(number, shard_keys >> 32, key=keys, count=counts)


def _aggregate_signature_counts(
    router: bundles.PartitionRouter, frequent: int, shard: int, reports: pa.Table
) -> pa.Table:
    """Step 2: reply with each signature's frequency class, in the order received."""
    senders, keys, counts = bundles.read_received_columns(
        reports, "sender", "key", "count"
    )
    signature_idx = keys.dictionary_encode().indices.to_numpy()
    totals = np.bincount(signature_idx, counts)[signature_idx]
    freq_classes = np.select(
        [totals > frequent, totals > 1], [_FREQUENT, _SHARED], _UNIQUE
    )
    return router.send(shard, senders.to_numpy(), kind=freq_classes.astype(np.uint8))


def _send_candidate_chunks(
    router: bundles.PartitionRouter, length: int, group: pa.Table, answers: pa.Table
) -> pa.Table:
    """Step 3: send chunks that may contain duplicates, and record how replies map back to them."""
    group = _sort_group(group)
    data, offsets = arrays.to_byte_buffer(group["text"])
    starts, window_counts, signatures = _pieces(data, offsets, length)
    (freq_classes,) = bundles.read_received_columns(answers, "kind")
    _, signature_idx = np.unique(
        _to_shard_keys(signatures, router.parts), return_inverse=True
    )
    freq_classes = freq_classes.to_numpy()[signature_idx]
    starts, window_counts, signatures, freq_classes = (
        column[freq_classes != _UNIQUE]
        for column in (starts, window_counts, signatures, freq_classes)
    )
    ids = (
        group["doc_id"]
        .fill_null(_NO_ID)
        .to_numpy()[np.searchsorted(offsets, starts, "right") - 1]
    )
    distinct_idx, canonical_idx = _deduplicate_chunks(
        data, starts, window_counts + length - 1, signatures, ids
    )
    layout = {
        "steps": np.diff(starts, prepend=0),
        "windows": window_counts,
        "twin": canonical_idx,
    }

    # Split chunks with a frequent signature into one chunk per window to avoid skew.
    split_counts = np.where(freq_classes == _FREQUENT, window_counts, 1)[distinct_idx]
    parent_idx, starts = np.repeat(distinct_idx, split_counts), arrays.concat_ranges(
        starts[distinct_idx], split_counts
    )
    is_frequent, signatures, ids = (
        freq_classes[parent_idx] == _FREQUENT,
        signatures[parent_idx],
        ids[parent_idx],
    )
    signatures[is_frequent] = _hash_windows(_words(data), starts[is_frequent], length)
    sizes = np.where(is_frequent, 1, window_counts[parent_idx]) + length - 1
    sent_idx, sent_inverse = _deduplicate_chunks(data, starts, sizes, signatures, ids)

    group_id = group["part"][0].as_py()
    shard_keys = _to_shard_keys(signatures[sent_idx], router.parts)
    outgoing = router.send(
        group_id,
        shard_keys >> 32,
        piece=_extract_byte_ranges(data, starts[sent_idx], sizes[sent_idx]),
        lane=shard_keys.astype(np.uint8),
        doc_id=ids[sent_idx],
    )
    reply_idx = np.argsort(np.argsort(shard_keys >> 32, kind="stable"))
    layout |= {"parts": split_counts, "answer": np.append(reply_idx, -1)[sent_inverse]}
    return pa.concat_tables([outgoing, bundles.note(group_id, **layout)])


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    offsets = arrays.lengths_to_offsets(sizes)
    batches = arrays.iter_slices(offsets, _SORT_BYTES_AT_ONCE)
    buffers = [
        data[arrays.concat_ranges(starts[batch], sizes[batch])] for batch in batches
    ]
    return arrays.to_binary_array(np.concatenate([data[:0], *buffers]), offsets)


def _find_duplicates(
    router: bundles.PartitionRouter, length: int, shard: int, sent: pa.Table
) -> pa.Table:
    """Step 4: reply with a bitmask per chunk of the windows that occur in an earlier document."""
    chunks, *numeric_columns = bundles.read_received_columns(
        sent, "piece", "sender", "lane", "doc_id"
    )
    if not len(chunks):
        return bundles.filter_notes(sent)
    senders, buckets, ids = (column.to_numpy() for column in numeric_columns)
    duplicate_masks = np.empty(len(ids), np.uint32)
    # Equal windows share a bucket ("lane"), so sort a few buckets at a time to fit the CPU cache.
    bucket_order = np.argsort(buckets, kind="stable")
    bucket_offsets = arrays.lengths_to_offsets(np.bincount(buckets))
    bucket_bytes = np.bincount(
        buckets, np.diff(arrays.to_byte_buffer(chunks)[1])
    ).astype(np.int64)
    for batch in arrays.iter_slices(
        arrays.lengths_to_offsets(bucket_bytes), _SORT_BYTES_AT_ONCE
    ):
        row_idx = bucket_order[bucket_offsets[batch.start] : bucket_offsets[batch.stop]]
        if not len(row_idx):
            continue
        encoded = chunks.take(row_idx).dictionary_encode()
        chunk_idx = encoded.indices.to_numpy()
        min_doc_ids = np.full(len(encoded.dictionary), _NO_ID)
        np.minimum.at(min_doc_ids, chunk_idx, ids[row_idx])
        masks = _mark_duplicate_windows(encoded.dictionary, min_doc_ids, length)
        duplicate_masks[row_idx] = np.where(
            ids[row_idx] > min_doc_ids[chunk_idx], _ALL_WINDOWS, masks[chunk_idx]
        )
    return pa.concat_tables(
        [
            router.send(shard, senders, copied=duplicate_masks),
            bundles.filter_notes(sent),
        ]
    )


def _mark_duplicate_windows(
    chunks: pa.Array, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a bitmask per chunk of the windows that also occur under a smaller document id."""
    data, offsets = arrays.to_byte_buffer(chunks)
    # UTF-8 never uses byte 255, so bytes can be incremented to reserve 0 as the chunk terminator.
    sorter = SuffixSorter(np.insert(np.minimum(data, 254) + 1, offsets[1:], 0))
    order = sorter.suffix_array()
    matches_previous = sorter.common_prefixes(order) >= length
    ranks = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    offsets = offsets + np.arange(len(offsets))
    chunk_idx = np.searchsorted(offsets, order[ranks], "right") - 1
    is_run_start = ~matches_previous[ranks]
    min_doc_ids = np.minimum.reduceat(doc_ids[chunk_idx], np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    bits = (doc_ids[chunk_idx] > min_doc_ids) << (order[ranks] - offsets[chunk_idx])
    return np.bincount(chunk_idx, bits, len(doc_ids)).astype(np.uint32)


def _remove_duplicate_windows(
    length: int, schema: pa.Schema, group: pa.Table, answers: pa.Table
) -> pa.Table:
    """Step 5: map the bitmasks back to the original chunks and remove the marked windows."""
    group = _sort_group(group)
    data, offsets = arrays.to_byte_buffer(group["text"])
    start_deltas, window_counts, canonical_idx, split_counts, reply_idx = (
        bundles.read_note(answers)
    )
    (masks,) = bundles.read_received_columns(answers, "copied")
    masks = np.append(masks, _ALL_WINDOWS)[reply_idx] & np.where(
        split_counts > 1, 1, -1
    ).repeat(split_counts)
    masks = arrays.segment_sums(
        masks << arrays.concat_ranges(0 * split_counts, split_counts),
        arrays.lengths_to_offsets(split_counts),
    )
    masks = np.append(masks, _ALL_WINDOWS)[canonical_idx] & (2**window_counts - 1)

    def to_byte_positions(bits: np.ndarray) -> np.ndarray:
        set_bits = np.flatnonzero(
            np.unpackbits(bits.astype("<u4").view(np.uint8), bitorder="little")
        )
        return (
            np.cumsum(start_deltas)[set_bits // _PIECE_WINDOWS]
            + set_bits % _PIECE_WINDOWS
        )

    starts, ends, span_offsets = arrays.merge_spans(
        to_byte_positions(masks & ~(masks << 1)),
        to_byte_positions(masks & ~(masks >> 1)) + length,
        offsets,
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    sizes = np.diff(offsets)
    removed_bytes = arrays.segment_sums(ends - starts, span_offsets)
    doc_starts = offsets[arrays.parent_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    columns = {
        "doc_id": group["doc_id"],
        "n_bytes": sizes,
        "n_removed": removed_bytes,
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": arrays.to_binary_array(
            data[keep_mask], arrays.lengths_to_offsets(sizes - removed_bytes)
        ),
    }
    return pa.table(columns).cast(schema)


def _sort_group(group: pa.Table) -> pa.Table:
    """Sort a group so that its row order is deterministic across steps and task retries."""
    return group.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _words(data: np.ndarray) -> np.ndarray:
    """Return a view of overlapping 64-bit words, one starting at each byte position."""
    return np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)


def _hash_windows(
    words: np.ndarray, positions: np.ndarray | slice, size: int
) -> np.ndarray:
    """Hash the ``size`` bytes at each of ``positions``."""
    hashes = np.uint64(size)
    for offset in range(0, size, 8):
        hashes = hashes ^ (words[offset:][positions] << 8 * max(0, offset + 8 - size))
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    return hashes


def _pieces(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Split the texts into chunks and return their start offsets, window counts and signatures."""
    ngram_size = max(1, length // 16 * 8 or length // 2)
    ngrams_per_window = length - ngram_size + 1
    words = _words(data)
    num_positions = max(0, len(data) - length + 1)
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[start_limits] = True
    starts = [np.empty(0, np.int64)]
    signatures = [np.empty(0, np.uint64)]
    prev_signature = None
    for batch_start in range(0, num_positions, _HASH_BYTES_AT_ONCE):
        batch_end = min(batch_start + _HASH_BYTES_AT_ONCE, num_positions)
        batch_words = words[batch_start : batch_end + length].copy()
        min_hashes = _hash_windows(
            batch_words,
            slice(batch_end - batch_start + ngrams_per_window - 1),
            ngram_size,
        )
        covered = 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        run_starts = arrays.changes(min_hashes)
        run_starts[0], prev_signature = min_hashes[0] != prev_signature, min_hashes[-1]
        run_starts = np.flatnonzero(run_starts | is_boundary[batch_start:batch_end])
        starts.append(batch_start + run_starts)
        signatures.append(min_hashes[run_starts])
    starts = np.concatenate(starts)
    signatures = np.concatenate(signatures)
    window_counts = np.diff(starts, append=num_positions)
    in_text = starts < np.repeat(
        start_limits, np.diff(np.searchsorted(starts, offsets))
    )
    chunk_counts = in_text * -(-window_counts // _PIECE_WINDOWS)
    offsets_in_run = _PIECE_WINDOWS * arrays.concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    window_counts = np.minimum(
        np.repeat(window_counts, chunk_counts) - offsets_in_run, _PIECE_WINDOWS
    )
    return (
        np.repeat(starts, chunk_counts) + offsets_in_run,
        window_counts,
        np.repeat(signatures, chunk_counts),
    )


def _deduplicate_chunks(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    signatures: np.ndarray,
    ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop chunks that are identical to the first chunk with the same signature and size.

    Returns the indices of the retained chunks and, for each input chunk, the position of its
    canonical chunk among them. The position is -1 for an identical chunk in a later document,
    which is already known to be a duplicate.
    """
    keys = signatures + sizes.astype(np.uint64)
    _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
    first_idx = first_idx[inverse]
    words = _words(data)
    pending = np.flatnonzero(first_idx != np.arange(len(first_idx)))
    for offset in range(0, sizes.max(initial=0), 8):
        pending = pending[sizes[pending] > offset]
        excess_bits = 8 * np.maximum(0, offset + 8 - sizes[pending]).astype(np.uint64)
        difference = (
            words[starts[pending] + offset] ^ words[starts[first_idx[pending]] + offset]
        )
        mismatched = pending[difference << excess_bits != 0]
        first_idx[mismatched] = mismatched
    keep_mask = first_idx == np.arange(len(first_idx))
    return np.flatnonzero(keep_mask), np.where(
        ids > ids[first_idx], -1, np.cumsum(keep_mask)[first_idx] - 1
    )


def _to_shard_keys(signatures: np.ndarray, shards: int) -> np.ndarray:
    """Hash signatures to a shard id and a 32-bit key. Collisions only add candidate chunks."""
    hashes = arrays.splitmix64(signatures)
    return ((hashes >> 32) * shards >> 32 << 32 | hashes & 0xFFFFFFFF).view(np.int64)
