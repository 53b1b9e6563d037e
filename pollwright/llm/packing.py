"""Packing documents into training sequences that each hold a target mixture of sources.

Every source is a queue of tokens. Under deficit round-robin (Shreedhar and Varghese, 1995), each
round credits every queue with its quantum, here its share of one sequence. A queue then sends as
many whole tokens as its credit covers and carries over the rest as its deficit. The sent tokens
form a single stream, which is split into sequences.

The deficits before any round can be computed from the round number alone. So every partition
resumes exactly where a sequential scheduler would be, without waiting for earlier partitions.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwright.errors import ConfigurationError
from pollwright.llm import arrays
from pollwright.llm.documents import get_shuffle_partitions
from pollwright.llm.offsets import with_offsets
from pollwright.llm.tokens import tokenize
from pollwright.workspace import materialize

# The largest sources get a queue each, and all others share one. This bounds the broadcast size.
MAX_QUEUES = 256

# Fixed-point scale for token credit, so that results are identical on all executors.
_WEIGHT_SCALE = 2**16
_BUCKETS_PER_TASK = 16
_TOKENS_PER_BATCH = 2**20
_PIECE_SCHEMA = """doc_id long, source string, start long, length long, doc_tokens long,
    sequence_id long, offset long, ids binary"""


@dataclass(frozen=True)
class RoundRobin:
    """Deficit round-robin schedule for queues of ``totals`` tokens, served every ``periods`` rounds."""

    totals: np.ndarray
    quanta: np.ndarray
    periods: np.ndarray

    @classmethod
    def plan(
        cls, totals: np.ndarray, weights: np.ndarray, length: int, min_turn: int
    ) -> "RoundRobin":
        """Allocate ``length`` tokens per round by weight.

        Low-weight queues accumulate credit until they can send ``min_turn`` tokens.
        """
        quanta = (
            np.ceil(weights / weights.sum() * length * _WEIGHT_SCALE)
            .astype(np.int64)
            .clip(min=1)
        )
        return cls(totals, quanta, -(-min_turn * _WEIGHT_SCALE // quanta))

    def sent(self, queues: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens that ``queues`` have sent after ``rounds`` (credit minus deficit)."""
        credit_per_turn = self.quanta[queues] * self.periods[queues]
        turns_needed = self.totals[queues] * _WEIGHT_SCALE // credit_per_turn + 1
        turns = np.minimum(rounds // self.periods[queues], turns_needed)
        return np.minimum(turns * credit_per_turn // _WEIGHT_SCALE, self.totals[queues])

    def turn_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the one-based turn in which ``queues`` send their tokens at ``positions``."""
        return -(
            -(positions + 1)
            * _WEIGHT_SCALE
            // (self.quanta[queues] * self.periods[queues])
        )

    def sent_by_others(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens sent by all other queues before ``queues`` are served in ``rounds``."""
        total = -self.sent(queues, rounds - 1)
        for other_queue in range(len(self.totals)):
            total += self.sent(other_queue, rounds - (other_queue >= queues))
        return total


def pack_documents(
    documents: DataFrame,
    length: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    min_turn: int = 1,
    eos_id: int = 1,
    seed: int = 0,
    narrow_ids: bool = False,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Split all documents into pieces and pack them into sequences of ``length`` tokens.

    A source's target is its share of all tokens, multiplied by its entry in ``weights``, if any.
    Without weights, no source is exhausted early. With weights, sequences follow the targets of the
    sources that have tokens left. A source whose share of a sequence is under ``min_turn`` tokens
    skips rounds until it can send that many. So a ``min_turn`` above 1 gives longer pieces, but the
    target mixture holds only across several sequences. Document order within a source depends only
    on ``seed``.

    Returns one row per piece with ``doc_id``, ``source``, ``start``, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``ids``. Token ids are little-endian, four bytes each, or two
    with ``narrow_ids`` if the vocabulary allows it. Every token is in exactly one piece, and every
    sequence but the last is full. A null text yields only ``eos_id``, a null source is treated like
    any other, and every row is packed, even if its id is null or duplicated.
    """
    weights = weights or {}
    if min(length, min_turn) < 1 or not all(
        0 < weight < np.inf for weight in weights.values()
    ):
        raise ConfigurationError("length, min_turn and all weights must be positive")
    spark = documents.sparkSession
    inputs = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "string(source) AS source", "text"
    )
    priority = F.expr(
        f"shiftrightunsigned(xxhash64({seed}L, doc_id, ids), 33) AS priority"
    )
    tokenized = materialize(
        tokenize(inputs, eos_id, tokenizer_path).select("*", priority)
    )
    sources, totals = _plan_queues(tokenized, weights)
    targets = totals * [*(weights.get(source, 1.0) for source in sources), 1.0]
    schedule = RoundRobin.plan(
        totals, targets if totals.any() else targets + 1, length, min_turn
    )

    # Range-partition each queue by its random priority, giving longer queues more buckets.
    buckets = 1 + _BUCKETS_PER_TASK * get_shuffle_partitions(spark) * (
        totals / max(1, totals.sum())
    )
    buckets = arrays.lengths_to_offsets(buckets.astype(np.int64)).tolist()
    queue_lookup = pa.table(
        {"name": pa.array(sources, pa.string()), "queue": np.arange(len(sources))}
    )
    start, end = (F.lit(buckets)[F.col("queue") + step] for step in (0, 1))
    bucketed = (
        tokenized.join(
            F.broadcast(spark.createDataFrame(queue_lookup)),
            F.expr("source <=> name"),
            "left",
        )
        .withColumn("queue", F.coalesce("queue", F.lit(len(sources))))
        .withColumn(
            "bucket", start + F.shiftright(F.col("priority") * (end - start), 31)
        )
    )
    order_by = ["priority", "doc_id", "source", "ids"]
    docs_with_offsets = with_offsets(
        bucketed, "bucket", order_by, "doc_tokens", "before"
    )
    return docs_with_offsets.select(*tokenized.columns, "queue", "before").mapInArrow(
        partial(_split_batches, schedule, length, narrow_ids), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``pieces`` (their positions, for attention masks) and
    ``ids``. The ids are padded to ``length``, unless ``n_tokens`` is a power of two.
    """
    sorted_pieces = (
        "sort_array(collect_list(struct(offset, doc_id, source, start, length, ids)))"
    )
    bytes_per_id = "int(length(parts[0].ids) DIV parts[0].length)"
    pad_token = f"substr(X'{pad_id.to_bytes(4, 'little').hex()}', 1, {bytes_per_id})"
    # Strings hold arbitrary bytes, and unlike binaries they can be joined and repeated in one step.
    padding = f"repeat(string({pad_token}), if(bit_count(n_tokens) = 1, 0, {length} - n_tokens))"
    piece_metadata = (
        "struct(piece.offset, piece.doc_id, piece.source, piece.start, piece.length)"
    )
    return (
        pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), F.expr(f"{sorted_pieces} AS parts"))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"transform(parts, piece -> {piece_metadata}) AS pieces",
            f"binary(array_join(cast(parts.ids AS array<string>), '') || {padding}) AS ids",
        )
    )


def _plan_queues(
    tokenized: DataFrame, weights: Mapping
) -> tuple[list[str | None], np.ndarray]:
    """Return the sources with a dedicated queue, and token totals per queue (shared queue last)."""
    source_totals = materialize(
        tokenized.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    )
    weighted_sources = F.lit(list(weights)).cast("array<string>")
    has_weight = F.exists(
        weighted_sources, lambda name: name.eqNullSafe(F.col("source"))
    )
    top_sources = source_totals.orderBy(has_weight.desc(), F.desc("tokens"), "source")
    top_sources = sorted(
        top_sources.take(max(MAX_QUEUES, len(weights))), key=lambda row: -row.tokens
    )
    totals = [row.tokens for row in top_sources]
    shared_total = (source_totals.agg(F.sum("tokens")).first()[0] or 0) - sum(totals)
    return [row.source for row in top_sources], np.array(
        [*totals, shared_total], np.int64
    )


def _split_batches(
    schedule: RoundRobin,
    length: int,
    narrow_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = arrays.lengths_to_offsets(batch["doc_tokens"].to_numpy())
        for chunk in arrays.iter_slices(offsets, _TOKENS_PER_BATCH):
            yield _split_documents(schedule, length, narrow_ids, batch[chunk])


def _split_documents(
    schedule: RoundRobin, length: int, narrow_ids: bool, documents: pa.RecordBatch
) -> pa.RecordBatch:
    """Split documents at their queue's turn boundaries, and then at sequence boundaries."""
    queues = documents["queue"].to_numpy()
    doc_lengths = documents["doc_tokens"].to_numpy()
    doc_start = (
        documents["before"].to_numpy()
        - arrays.lengths_to_offsets(schedule.totals)[queues]
    )
    first_turn = schedule.turn_of(queues, doc_start)
    n_turns = schedule.turn_of(queues, doc_start + doc_lengths - 1) - first_turn + 1
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_turns)
    queues = queues[doc_idx]
    doc_start = doc_start[doc_idx]
    rounds = arrays.concat_ranges(first_turn, n_turns) * schedule.periods[queues]
    other_tokens = schedule.sent_by_others(queues, rounds)
    start = other_tokens + np.maximum(schedule.sent(queues, rounds - 1), doc_start)
    end = other_tokens + np.minimum(
        schedule.sent(queues, rounds), doc_start + doc_lengths[doc_idx]
    )

    n_pieces = (end - 1) // length - start // length + 1
    turn_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
    sequence_ids = arrays.concat_ranges(start // length, n_pieces)
    start = np.maximum(start[turn_idx], sequence_ids * length)
    lengths = np.minimum(end[turn_idx], (sequence_ids + 1) * length) - start
    encoded = arrays.to_byte_buffer(documents["ids"])[0]
    ids = encoded.view(f"<u{len(encoded) // doc_lengths.sum()}")
    ids = ids if narrow_ids else ids.astype("<u4")
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"].take(doc_idx[turn_idx]),
            "source": documents["source"].take(doc_idx[turn_idx]),
            "start": start - (other_tokens + doc_start)[turn_idx],
            "length": lengths,
            "doc_tokens": doc_lengths[doc_idx[turn_idx]],
            "sequence_id": sequence_ids,
            "offset": start - sequence_ids * length,
            "ids": arrays.to_binary_array(ids, arrays.lengths_to_offsets(lengths)).cast(
                pa.binary()
            ),
        }
    )
