"""Shuffle large numbers of small records between logical partitions in compressed bundles.

One Spark row per record would cost several times the record's size. But with a million partitions,
one bundle per sender-receiver pair would rarely hold more than one record. Each partition therefore
sends to at most ``fan_out`` others. With more partitions than that, records are rebundled over
several hops, each routing on one digit of the receiver's partition id.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pollwright.llm.arrays import changes

# A note is a bundle that holds partition-local state for a later step.
BUNDLE_SCHEMA = "part long, is_note boolean, size long, payload binary"


def apply_per_partition(
    df: DataFrame, func: Callable[[int, pa.Table], pa.Table]
) -> DataFrame:
    """Group by ``part`` and call ``func`` with each partition's id and rows to produce bundles."""

    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(group["part"][0].as_py(), group)

    return df.groupBy("part").applyInArrow(apply_to_group, BUNDLE_SCHEMA)


@dataclass(frozen=True)
class PartitionRouter:
    """Routes records between logical partitions with ids from 0 to ``parts`` - 1."""

    parts: int
    fan_out: int

    @property
    def hops(self) -> int:
        """The number of shuffles needed to deliver a record."""
        return max(1, math.ceil(math.log(self.parts, self.fan_out)))

    def send(self, sender: int, receivers: np.ndarray, **columns) -> pa.Table:
        """Bundle records for their first hop."""
        routing_columns = {
            "sender": np.full(len(receivers), sender),
            "receiver": receivers,
        }
        routing_columns = {
            name: ids.astype(np.int32) for name, ids in routing_columns.items()
        }
        return self._bundled(0, sender, pa.table(routing_columns | columns))

    def deliver(self, bundles: DataFrame) -> DataFrame:
        """Forward bundles until each one's ``part`` is the receiver of all its records."""
        for hop in range(1, self.hops):
            bundles = apply_per_partition(bundles, partial(self._relay, hop))
        return bundles

    def _relay(self, hop: int, part: int, bundles: pa.Table) -> pa.Table:
        records = _deserialize_bundles(bundles.filter(~pc.field("is_note")))
        forwarded = (
            [self._bundled(hop, part, pa.concat_tables(records))] if records else []
        )
        return pa.concat_tables([*forwarded, filter_notes(bundles)])

    def _bundled(self, hop: int, part: int, records: pa.Table) -> pa.Table:
        modulus = (int(self.parts ** (1 / self.hops)) + 1) ** (hop + 1)
        next_hops = (
            part
            - part % modulus
            + records["receiver"].to_numpy().astype(np.int64) % modulus
        )
        order = pc.sort_indices(next_hops).to_numpy()
        next_hops, records = next_hops[order], records.take(order)
        offsets = [*np.flatnonzero(changes(next_hops)), len(next_hops)]
        return _serialize_bundles(
            next_hops[offsets[:-1]],
            [records[start:end] for start, end in zip(offsets, offsets[1:])],
            False,
        )


def read_received_columns(bundles: pa.Table, *names: str) -> list[pa.Array]:
    """Return the named columns of the delivered records, sorted by ``sender``, then send order."""
    records = _deserialize_bundles(bundles.filter(~pc.field("is_note")))
    if not records:
        return [pa.array([], pa.int64()) for _ in names]
    sorted_records = pa.concat_tables(records).sort_by("sender")
    return [sorted_records[name].combine_chunks() for name in names]


def note(part: int, **arrays: np.ndarray) -> pa.Table:
    """Build a note bundle that stores ``arrays`` as partition-local state."""
    return _serialize_bundles(
        [part], [pa.table({name: [values] for name, values in arrays.items()})], True
    )


def filter_notes(bundles: pa.Table) -> pa.Table:
    """Return the note bundles, which every step must forward until they are read."""
    return bundles.filter(pc.field("is_note")).cast(
        _serialize_bundles([], [], True).schema
    )


def read_note(bundles: pa.Table) -> list[np.ndarray]:
    """Return the arrays stored in a partition's single note bundle."""
    (state,) = _deserialize_bundles(filter_notes(bundles))
    return [column[0].values.to_numpy() for column in state.columns]


def _serialize_bundles(
    partition_ids: list[int], tables: list[pa.Table], is_note: bool
) -> pa.Table:
    sizes, payloads, codec = [], [], pa.Codec("zstd")
    for table in tables:
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, table.schema) as writer:
            writer.write(table)
        sizes.append(stream.tell())
        payloads.append(codec.compress(stream.getvalue(), asbytes=True))
    return pa.table(
        {
            "part": pa.array(partition_ids, pa.int64()),
            "is_note": pa.repeat(is_note, len(sizes)),
            "size": pa.array(sizes, pa.int64()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_bundles(bundles: pa.Table) -> list[pa.Table]:
    codec = pa.Codec("zstd")
    streams = (
        codec.decompress(bundle["payload"], bundle["size"])
        for bundle in bundles.to_pylist()
    )
    return [pa.ipc.open_stream(stream).read_all() for stream in streams]
