"""Batched shuffle for large numbers of small records, such as one per n-gram.

With one row per record, the row overhead would exceed the payload. Instead, each task packs records
for the same partition into a single row (a packet) with one binary value per field, and Spark
shuffles and groups the packets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricevault.llm.arrays import (
    binary_column,
    flatten_binary_column,
    mix64,
    run_offsets,
)
from pricevault.llm.tasks import Columns, make_batch_builder
from pricevault.operators.skew import get_shuffle_partitions

RECORDS_PER_PART = 2**20

# Whether a record is the only, the first or a later occurrence of its key within a block.
_ALONE, _FIRST, _LATER = range(3)

Records = dict[str, np.ndarray]


def select(records: Records, indices: np.ndarray) -> Records:
    return {name: values[indices] for name, values in records.items()}


class PacketShuffle:
    """Shuffle records with the given fields into ``num_partitions`` equal ranges of their uint64 ``route`` key."""

    def __init__(self, num_partitions: int, **fields: type):
        self.parts, self.fields = num_partitions, fields
        self.schema = ", ".join(["part long", *(f"{name} binary" for name in fields)])
        self._make = make_batch_builder(self.schema)

    def pack(self, records: Records) -> Columns:
        partition_ids = ((records["route"] >> 32) * np.uint64(self.parts) >> 32).astype(
            np.min_scalar_type(self.parts)
        )
        order = np.argsort(partition_ids, kind="stable")
        bounds = run_offsets(partition_ids[order])
        packed = {
            name: binary_column(records[name][order].astype(dtype), bounds)
            for name, dtype in self.fields.items()
        }
        return {"part": partition_ids[order[bounds[:-1]]], **packed}

    def send(
        self,
        df: DataFrame,
        emit: Callable[[Iterator[pa.RecordBatch]], Iterable[Records]],
    ) -> DataFrame:
        """Apply ``emit`` to each task's rows and pack the resulting records into packets.

        Rows are sorted by their first column, which must be unique. This ensures that a retried task
        builds the same blocks and sends the same packets regardless of input order.
        """

        def flush(buffer: list[Records]) -> pa.RecordBatch:
            return self._make(
                self.pack(
                    {
                        name: np.concatenate([chunk[name] for chunk in buffer])
                        for name in buffer[0]
                    }
                )
            )

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, num_buffered = [], 0
            for records in emit(batches):
                buffer.append(records)
                num_buffered += len(records["route"])
                if num_buffered >= RECORDS_PER_PART:
                    yield flush(buffer)
                    buffer, num_buffered = [], 0
            if buffer:
                yield flush(buffer)

        return df.sortWithinPartitions(df.columns[0]).mapInArrow(
            pack_partition, self.schema
        )

    def receive(
        self, packets: DataFrame, function: Callable[[Records], Columns], schema: str
    ) -> DataFrame:
        """Group packets by partition and apply ``function`` to all of each partition's unpacked records."""
        build_batch = make_batch_builder(schema)

        def unpack(table: pa.Table) -> pa.Table:
            records = {
                name: flatten_binary_column(table[name])[0].view(dtype)
                for name, dtype in self.fields.items()
            }
            return pa.Table.from_batches([build_batch(function(records))])

        return packets.groupBy("part").applyInArrow(unpack, schema)


def estimate_num_partitions(df: DataFrame, expected_records: int) -> int:
    return max(expected_records // RECORDS_PER_PART + 1, get_shuffle_partitions(df))


def find_duplicate_keys(
    df: DataFrame,
    emit: Callable[[Iterator[pa.RecordBatch]], Iterable[Records]],
    fields: Mapping[str, type],
    expected_records: int,
) -> DataFrame:
    """Return the emitted records whose 64-bit ``key`` occurs more than once, with their integer ``fields``.

    ``later`` is false for each key's first record when ordered by those fields; ``emit`` must yield
    each block's records in that order. Only a key's first record in each block is sent to the key's
    partition. The rest are known duplicates and are salted across all partitions to avoid skew.
    """
    shuffle = PacketShuffle(
        estimate_num_partitions(df, expected_records),
        key=np.uint64,
        in_block=np.uint8,
        **fields,
    )
    fields_ddl = ", ".join(
        f"{name} {'long' if dtype is np.int64 else 'int'}"
        for name, dtype in fields.items()
    )

    def add_partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for records in emit(batches):
            keys = records["key"]
            order = np.argsort(records["key"])
            bounds = run_offsets(keys[order])
            occurrence = np.full(len(keys), _LATER, np.uint8)
            occurrence[np.minimum.reduceat(order, bounds[:-1])] = np.where(
                np.diff(bounds) > 1, _FIRST, _ALONE
            )
            salts = np.arange(len(keys), dtype=np.uint64) * (occurrence == _LATER)
            yield {**records, "in_block": occurrence, "route": mix64(keys + salts)}

    def find_duplicates(records: Records) -> Columns:
        occurrence = records["in_block"]
        known_duplicates = np.flatnonzero(occurrence == _LATER)
        candidates = np.flatnonzero(occurrence != _LATER)
        order = candidates[np.argsort(records["key"][candidates])]
        key_counts = np.diff(run_offsets(records["key"][order]))
        duplicates = order[
            np.repeat(key_counts > 1, key_counts) | (occurrence[order] == _FIRST)
        ]
        duplicates = duplicates[
            np.lexsort(
                [records[name][duplicates] for name in reversed(["key", *fields])]
            )
        ]
        result = select(records, np.concatenate([duplicates, known_duplicates]))
        is_later = np.ones(len(duplicates) + len(known_duplicates), bool)
        is_later[run_offsets(records["key"][duplicates])[:-1]] = False
        return {**result, "key": result["key"].view(np.int64), "later": is_later}

    return shuffle.receive(
        shuffle.send(df, add_partition_keys),
        find_duplicates,
        f"key long, later boolean, {fields_ddl}",
    )
