"""Pack documents into training sequences with best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full sequences and one remainder. Documents are
hash-partitioned by id into shards of a few thousand, and each shard is packed independently, so no
task holds more than one shard in memory and the result doesn't depend on the cluster.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.arrays import (
    binary_column,
    list_column,
    concat_ranges,
    run_offsets,
    struct_column,
)
from pricevault.llm.corpus import total_text_bytes, select_texts
from pricevault.llm.tasks import Columns, make_batch_builder, iter_blocks
from pricevault.llm.tokens import ENCODED_BYTES, Encoder, Vocabulary
from pricevault.operators.skew import get_shuffle_partitions

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, offset long"
_SEQUENCE_SCHEMA = f"sequence_id long, n_tokens long, ids binary, pieces array<struct<{_PIECE_SCHEMA}>>"
_SEQUENCES_PER_SHARD = 2**32


class OpenBins:
    """Bins that are not yet full, with a segment tree that counts them by free space."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._with_room = defaultdict(list)

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._counts[node] += delta
            node //= 2

    def add(self, bin_id: int, free_space: int) -> None:
        self._with_room[free_space].append(bin_id)
        self._count(free_space, 1)

    def take_tightest(self, required_space: int) -> tuple[int, int] | None:
        """Remove the best-fitting bin and return its id and free space, or ``None`` if no bin fits."""
        node = self._leaves + required_space
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        self._count(free_space, -1)
        return self._with_room[free_space].pop(), free_space


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id and offset of each piece. Pieces of equal length are placed in input order."""
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    open_bins, num_bins = OpenBins(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[piece_idx], offsets[piece_idx] = bin_id, capacity - free_space
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
    return bin_ids, offsets


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    pad_id: int = 0,
    shard_bytes: int = ENCODED_BYTES,
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens and return one row per sequence.

    - ``sequence_id``: unique but not consecutive; ``n_tokens``: the token count excluding padding.
    - ``ids``: all ``capacity`` token ids as little-endian unsigned 32-bit integers.
    - ``pieces``: each piece's ``doc_id``, ``start`` and ``length``, and its document's total
      ``doc_tokens``, ordered by ``offset`` in the sequence.

    Every row is packed, including duplicate rows and rows with a null id. Null text counts as empty: it
    produces only the vocabulary's end token, or no piece if there is none. An empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    encoder = Encoder(docs.sparkSession, vocabulary)
    build_batch = make_batch_builder(_SEQUENCE_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            _split_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            next_id = shard * _SEQUENCES_PER_SHARD
            # A shard spans multiple blocks only if very many rows share an id or the texts are very large.
            for block in iter_blocks(shard_batches, 2 * shard_bytes):
                sequences = build_batch(
                    _build_sequences(
                        block["doc_id"],
                        *encoder.encode(block["text"]),
                        capacity,
                        pad_id,
                        next_id,
                    )
                )
                next_id += len(sequences)
                yield sequences

    texts = select_texts(docs)
    num_shards = total_text_bytes(texts) // shard_bytes + 1
    sharded = texts.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)).cast("int")
    )
    partitioned = sharded.repartitionById(
        min(num_shards, get_shuffle_partitions(docs)), "shard"
    )
    return partitioned.sortWithinPartitions("shard", "doc_id", "text").mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of ``pack_documents`` into one row per piece, each with its slice of ``ids``."""
    pieces = sequences.selectExpr("sequence_id", "ids", "inline(pieces)")
    ids_slice_sql = "substring(ids, int(4 * offset + 1), int(4 * length)) AS ids"
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        ids_slice_sql,
    )


def _split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(run_offsets(batch["shard"].to_numpy()).tolist()):
            yield batch[start:end]


def _build_sequences(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    bounds: np.ndarray,
    capacity: int,
    pad_id: int,
    first_sequence_id: int,
) -> Columns:
    doc_lengths = np.diff(bounds)
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = concat_ranges(0, piece_counts) * capacity
    lengths = np.minimum(doc_lengths[doc_idx] - starts, capacity)
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)

    packed_ids = np.full((bin_ids.max(initial=-1) + 1) * capacity, pad_id, "<u4")
    for target, source, length in np.stack(
        [bin_ids * capacity + offsets, bounds[doc_idx] + starts, lengths], 1
    ).tolist():
        packed_ids[target : target + length] = token_ids[source : source + length]

    order = np.lexsort((offsets, bin_ids))
    sequence_bounds = run_offsets(bin_ids[order])
    pieces = struct_column(
        doc_id=doc_ids.take(doc_idx),
        start=starts,
        length=lengths,
        doc_tokens=doc_lengths[doc_idx],
        offset=offsets,
    )
    return {
        "sequence_id": first_sequence_id + np.arange(len(sequence_bounds) - 1),
        "n_tokens": (offsets + lengths)[order[sequence_bounds[1:] - 1]],
        "ids": binary_column(packed_ids, np.arange(len(sequence_bounds)) * capacity),
        "pieces": list_column(pieces.take(order), sequence_bounds),
    }
