"""Detect and remove benchmark contamination in training documents by n-gram overlap."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.llm import arrays
from pollwright.llm.documents import map_texts
from pollwright.llm.fm_index import FmIndex
from pollwright.workspace import materialize

WORD_BYTES = arrays.build_byte_table(rb"[0-9A-Za-z\x80-\xff]", lower=True)

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)
# Terminates each document in a shard's symbol sequence. Word symbols start at the next value.
_SEPARATOR = 1


@dataclass
class _BenchmarkNgrams:
    """The n-grams of a block of benchmark items, stored as ranges over the items' words."""

    words: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = 2**21,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Flag the words in each document that are covered by an n-gram from ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case.
    An n-gram is ``ngram_size`` consecutive words of a benchmark item (``item_id``, ``text``). A
    shorter item counts as a single n-gram, and an item without words produces none.

    Each task splits its documents into shards of about ``shard_bytes``, builds an FM-index per
    shard and backward-searches it for every n-gram. Documents are never shuffled. The benchmark is
    broadcast in blocks of about ``block_bytes``, and each block costs one pass over the documents.

    Adds ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` (distinct, sorted as strings),
    ``spans`` (merged runs of matched words, as UTF-8 byte ranges) and ``clean_text`` (the text with
    those spans removed). Rows are processed independently, so null and duplicate ids are allowed.
    A null text has no words and stays null. An item with a null id still flags words but is
    omitted from ``item_ids``.
    """
    result = documents.withColumns(
        {
            "item_ids": F.array().cast("array<string>"),
            "spans": F.array().cast(_SPANS_TYPE),
        }
    )
    for block_index, block in enumerate(_collect_blocks(benchmark, block_bytes)):
        broadcast_ngrams = documents.sparkSession.sparkContext.broadcast(
            vars(_build_ngrams(block, ngram_size))
        )
        result = map_texts(
            materialize(result) if block_index else result,
            partial(_search_shard, broadcast_ngrams),
            _FINDINGS_SCHEMA,
            F.col("item_ids"),
            F.col("spans"),
            slice_bytes=shard_bytes,
        )
    gap_start = "coalesce(get(spans, gap - 1).end, 0)"
    gap_end = "coalesce(get(spans, gap).start, octet_length(text))"
    clean_text = f"""transform(array(binary(text)), bytes -> array_join(transform(
        sequence(0, size(spans)),
        gap -> string(substring(bytes, {gap_start} + 1, {gap_end} - {gap_start}))), ''))[0]"""
    return result.withColumns(
        {
            "contaminated": F.col("n_hit") > 0,
            "clean_text": F.expr(f"if(n_hit > 0, {clean_text}, text)"),
        }
    )


def _collect_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list]:
    """Collect items to the driver one block at a time; an empty benchmark yields an empty block."""
    items = benchmark.where("text IS NOT NULL").selectExpr("string(item_id)", "text")
    block, size = [], 0
    for item in items.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text.encode()) + 1
    yield block


def _build_ngrams(block: list, ngram_size: int) -> _BenchmarkNgrams:
    words = arrays.split_words(
        pa.array([text for _, text in block], pa.string()), WORD_BYTES
    )
    word_counts = np.diff(words.bounds)
    ngram_counts = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    item_indices = np.repeat(np.arange(len(block)), ngram_counts)
    return _BenchmarkNgrams(
        words=words.ids,
        vocabulary=words.vocabulary,
        starts=arrays.concat_ranges(words.bounds[:-1], ngram_counts),
        lengths=np.minimum(word_counts, ngram_size)[item_indices],
        items=item_indices,
        item_ids=pa.array([item_id for item_id, _ in block], pa.string()),
    )


def _search_shard(
    block: Broadcast, texts: pa.Array, earlier_items: pa.Array, earlier_spans: pa.Array
) -> dict:
    """Search one shard for a block's n-grams and merge the matches with those of earlier blocks."""
    ngrams = _BenchmarkNgrams(**block.value)
    words = arrays.split_words(texts, WORD_BYTES)
    text_offsets = arrays.to_byte_buffer(texts)[1]
    match_starts, match_ends, doc_item_pairs = _find_occurrences(words, ngrams)

    base_offsets = text_offsets[earlier_spans.value_parent_indices()]
    span_starts, span_ends = (
        field.to_numpy() + base_offsets for field in earlier_spans.flatten().flatten()
    )
    match_starts, match_ends, span_offsets = arrays.merge_spans(
        np.append(match_starts, np.searchsorted(words.starts, span_starts)),
        np.append(match_ends, np.searchsorted(words.starts, span_ends)),
        words.bounds,
    )
    base_offsets = text_offsets[arrays.parent_indices(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [
            words.starts[match_starts] - base_offsets,
            words.ends[match_ends - 1] - base_offsets,
        ],
        ["start", "end"],
    )

    item_ids = [set(ids) for ids in earlier_items.to_pylist()]
    matched_item_ids = ngrams.item_ids.take(doc_item_pairs["item"]).to_pylist()
    for doc_index, item_id in zip(
        doc_item_pairs["document"].to_pylist(), matched_item_ids
    ):
        item_ids[doc_index].add(item_id)
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": arrays.segment_sums(match_ends - match_starts, span_offsets),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
    }


def _find_occurrences(
    words: arrays.TokenizedBatch, ngrams: _BenchmarkNgrams
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return the word ranges of all n-gram occurrences and the distinct (document, item) pairs."""
    index = FmIndex(
        np.insert(words.ids + (_SEPARATOR + 1), words.bounds[1:], _SEPARATOR)
    )
    shard_word_ids = (
        pc.index_in(ngrams.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
    )
    symbols = shard_word_ids[ngrams.words] + (_SEPARATOR + 1)
    cumulative_missing = arrays.lengths_to_offsets(symbols == _SEPARATOR)
    candidates = np.flatnonzero(
        cumulative_missing[ngrams.starts + ngrams.lengths]
        == cumulative_missing[ngrams.starts]
    )
    rows, counts = index.search(
        symbols, ngrams.starts[candidates], ngrams.lengths[candidates]
    )

    # Deduplicate matches so that an n-gram shared by several items is located only once.
    matches = np.column_stack([rows, counts, ngrams.lengths[candidates]])[counts > 0]
    item_indices = ngrams.items[candidates][counts > 0]
    matches, item_match_indices = np.unique(matches, axis=0, return_inverse=True)
    rows, counts, lengths = matches.T
    match_indices = np.repeat(np.arange(len(matches)), counts)
    positions = index.locate(arrays.concat_ranges(rows, counts))
    doc_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    match_starts = positions - doc_indices

    doc_item_pairs = _drop_duplicates(
        pa.table({"document": doc_indices, "match": match_indices})
    ).join(
        pa.table({"match": item_match_indices, "item": item_indices}),
        "match",
        use_threads=False,
    )
    return (
        match_starts,
        match_starts + lengths[match_indices],
        _drop_duplicates(doc_item_pairs.drop_columns("match")),
    )


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
