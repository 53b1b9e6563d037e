"""Document tokenization with a pretrained tokenizer."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from pollwright.llm import arrays
from pollwright.llm.documents import use_small_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 2**21
_BYTES_PER_CALL = 2**14
_WORDS_PER_RUN = 200
_MAX_CACHED_WORDS = 2**19
# Bit flags for the types of split allowed after and before each byte. Byte-level BPE never
# merges a visible character with a following space, or a letter with following punctuation.
_SPLIT_AFTER = bytes(
    (32 < code < 127) + 2 * bytes([code]).isalpha() for code in range(256)
)
_SPLIT_BEFORE = bytes((code == 32) + 2 * (code in b".,;:!?\n") for code in range(256))


def tokenize(
    documents: DataFrame, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode each full text without special tokens and append ``end_id``. Nulls count as empty.

    Replaces ``text`` with ``doc_tokens`` and ``ids``. Ids are packed as little-endian uint16 if the
    vocabulary fits, otherwise as uint32. The tokenizer file, by default ``DEFAULT_TOKENIZER`` in
    the TOKENIZER_DIR directory, is read on the driver and then broadcast.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = path.read_text(encoding="utf-8")
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)
    encode = partial(
        _encode_batches, broadcast_definition, _is_plain_byte_level(definition), end_id
    )
    use_small_batches(documents.sparkSession)
    texts = documents.drop("doc_tokens", "ids")
    schema = (
        StructType([*texts.drop("text").schema])
        .add("doc_tokens", "long")
        .add("ids", "binary")
    )
    return texts.mapInArrow(encode, schema)


def _is_plain_byte_level(definition: str) -> bool:
    """Return whether tokens reproduce the input text exactly and never span a split point."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            _find_split_points(token["content"].encode()).any()
            for token in added_tokens
        )
    )


def _encode_batches(
    definition: Broadcast,
    by_words: bool,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Spark allocates only one core to this task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    dtype = np.dtype(
        "<u2" if max(tokenizer.get_vocab_size() - 1, end_id) < 2**16 else "<u4"
    )
    encode = (
        _CachingWordEncoder(tokenizer, dtype)
        if by_words
        else partial(_encode_texts, tokenizer, dtype)
    )
    for batch in batches:
        for row_slice in arrays.iter_slices(
            arrays.to_byte_buffer(batch["text"])[1], _SLICE_BYTES
        ):
            ids, offsets = encode(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            rows = (
                batch[row_slice]
                .drop_columns("text")
                .append_column("doc_tokens", np.diff(offsets))
            )
            yield rows.append_column(
                "ids", arrays.to_binary_array(ids, offsets).cast(pa.binary())
            )
        pa.default_memory_pool().release_unused()


def _encode_texts(
    tokenizer: Tokenizer, dtype: np.dtype, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [np.empty(0, dtype)], []
    for row_slice in arrays.iter_slices(
        arrays.to_byte_buffer(texts)[1], _BYTES_PER_CALL
    ):
        strings = texts[row_slice].fill_null("").to_pylist()
        encoded = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        ids.append(np.fromiter(chain.from_iterable(encoded), dtype))
        lengths += map(len, encoded)
    return np.concatenate(ids), arrays.lengths_to_offsets(np.array(lengths, np.int64))


class _CachingWordEncoder:
    """Produces the same ids as ``_encode_texts``, but caches them per word to avoid re-encoding."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self._tokenizer = tokenizer
        self._dtype = dtype
        self._token_bytes = _token_bytes(tokenizer)
        self._words = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.to_byte_buffer(texts)
        split_points = _find_split_points(data.tobytes())
        split_points[offsets] = True
        split_points = np.flatnonzero(split_points)
        words = arrays.to_binary_array(data, split_points).dictionary_encode()
        encoded, word_offsets = arrays.to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        text_offsets = word_offsets[np.searchsorted(split_points, offsets)]
        return encoded.view(self._dtype), text_offsets // self._dtype.itemsize

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Build the hash table from this slice's words, which are far fewer than the cached ones.
        word_idx = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_idx = np.full(len(words) + 1, -1)
        cache_idx[word_idx] = np.arange(len(word_idx))
        misses = np.flatnonzero(cache_idx[:-1] < 0)
        cache_idx[misses] = len(word_idx) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._encode_new(words.take(misses))])
        if len(ids) <= _MAX_CACHED_WORDS:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_idx[:-1])

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Concatenate words that meet at a split point, encode them, and split the ids by word."""
        data, offsets = arrays.to_byte_buffer(words)
        is_run_boundary = ~_find_split_points(data.tobytes())[offsets]
        is_run_boundary[::_WORDS_PER_RUN] = True
        runs = arrays.to_binary_array(data, offsets[is_run_boundary]).cast(
            pa.large_string()
        )
        ids, _ = _encode_texts(self._tokenizer, self._dtype, runs)
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.to_binary_array(ids, np.searchsorted(token_offsets, offsets))


def _find_split_points(text: bytes) -> np.ndarray:
    after_flags = np.frombuffer(text.translate(_SPLIT_AFTER), np.uint8)
    before_flags = np.frombuffer(text.translate(_SPLIT_BEFORE), np.uint8)
    is_split_point = np.zeros(len(text) + 1, bool)
    is_split_point[1:-1] = after_flags[:-1] & before_flags[1:]
    return is_split_point


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, by id. The vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes
