"""Vertical partitioning: count partial overlaps between documents, one fragment at a time.

The n-gram hash space is range-partitioned into fragments, which also splits each document's set. A
fragment sees only its own n-grams, along with every document that contains them. It reports partial
overlaps per distinct *posting list* (``circle`` in column names): the exact set of documents that
contain an n-gram. A list's weight is the number of n-grams that have that list. This is equivalent to
one count per document pair, without enumerating the pairs.

Summing over all fragments gives each document a profile of posting lists and their weights. The
overlap of two documents is the total weight of the posting lists that contain both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.llm.arrays import (
    list_column,
    flatten_list_column,
    find_sorted_indices,
    mix64,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from pricevault.llm.packets import (
    PacketShuffle,
    Records,
    estimate_num_partitions,
    select,
)
from pricevault.llm.tasks import Columns, iter_blocks, map_blocks
from pricevault.llm.words import ShingleSets
from pricevault.operators.skew import get_hot_key_threshold

# Size limit for the broadcast list of hot n-grams; the most frequent ones are kept.
_MAX_HOT_NGRAMS = 1_000_000
_OCCURRENCES_PER_BLOCK = 3


def overlap_profiles(
    texts: DataFrame, shingle_words: int, total_shingles: int
) -> DataFrame:
    """Return ``doc_id``, its posting list ids (``circles``) by ascending list size, and their suffix sums (``rests``).

    A list's suffix sum is its weight plus the weights of all later lists. The document with the lowest
    id in each distinct set has a row unless it shares no n-grams; its exact duplicates may or may not.

    An n-gram that occurs in too many documents for one fragment gets its own posting list id. Its
    documents then need not be co-located, and are salted across all fragments.
    """
    num_partitions = estimate_num_partitions(texts, total_shingles)
    ngram_shuffle = PacketShuffle(num_partitions, gram=np.uint64, doc_id=np.int64)
    overlap_shuffle = PacketShuffle(
        num_partitions,
        doc_id=np.int64,
        circle=np.uint64,
        holders=np.int64,
        weight=np.int32,
    )
    hot_ngrams = texts.sparkSession.sparkContext.broadcast(
        _find_hot_ngrams(texts, shingle_words)
    )

    def emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for block in iter_blocks(batches):
            doc_ids, sets = _distinct_shingle_sets(block, shingle_words)
            ngram_doc_ids = np.repeat(doc_ids, sets.sizes)
            partition_keys = sets.hashes.copy()
            hot_indices = np.flatnonzero(
                find_sorted_indices(partition_keys, hot_ngrams.value[0]) >= 0
            )
            partition_keys[hot_indices] = mix64(ngram_doc_ids[hot_indices])
            yield {
                "route": partition_keys,
                "gram": sets.hashes,
                "doc_id": ngram_doc_ids,
            }

    partial = ngram_shuffle.receive(
        ngram_shuffle.send(texts, emit_ngrams),
        lambda records: overlap_shuffle.pack(
            _partial_overlaps(records, *hot_ngrams.value)
        ),
        overlap_shuffle.schema,
    )
    return overlap_shuffle.receive(
        partial,
        _sum_partial_overlaps,
        "doc_id long, circles array<long>, rests array<int>",
    )


def exact_overlap(
    list_ids: Column, suffix_sums: Column, other_list_ids: Column
) -> Column:
    """Compute a pair's exact overlap from one document's profile and the other's posting list ids."""

    def sum_shared_weights(
        left_lists: pa.Array, left_suffix_sums: pa.Array, right_lists: pa.Array
    ) -> pa.Array:
        (ids, bounds), (other_ids, other_bounds) = flatten_list_column(
            left_lists
        ), flatten_list_column(right_lists)
        flat_sums = left_suffix_sums.flatten().to_numpy()
        pair_ids = segment_ids(bounds)
        weights = flat_sums.copy()
        weights[:-1] -= flat_sums[1:] * (pair_ids[1:] == pair_ids[:-1])
        other_keys = np.sort(
            other_ids.to_numpy().view(np.uint64) + mix64(segment_ids(other_bounds))
        )
        return pa.array(
            segment_sums(
                weights
                * (
                    find_sorted_indices(
                        ids.to_numpy().view(np.uint64) + mix64(pair_ids), other_keys
                    )
                    >= 0
                ),
                bounds,
            )
        )

    return F.arrow_udf(sum_shared_weights, "long")(
        list_ids, suffix_sums, other_list_ids
    )


def _distinct_shingle_sets(
    block: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, ShingleSets]:
    """Deduplicate a block's shingle sets, keeping the lowest document id for each."""
    doc_ids = block["doc_id"].to_numpy()
    sets = ShingleSets.of_texts(block["text"], shingle_words)
    order = np.argsort(doc_ids)
    unique_indices = order[np.unique(sets.digests()[order], return_index=True)[1]]
    return doc_ids[unique_indices], sets.take(unique_indices)


def _find_hot_ngrams(
    texts: DataFrame, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hot n-grams and their observed counts. These affect only load balancing."""

    def count_frequent_ngrams(block: pa.RecordBatch) -> Columns:
        ngrams = np.sort(_distinct_shingle_sets(block, shingle_words)[1].hashes)
        bounds = run_offsets(ngrams)
        frequent = np.flatnonzero(np.diff(bounds) >= _OCCURRENCES_PER_BLOCK)
        return {
            "gram": ngrams[bounds[frequent]].view(np.int64),
            "seen": np.diff(bounds)[frequent],
        }

    totals = (
        map_blocks(texts, count_frequent_ngrams, "gram long, seen long")
        .groupBy("gram")
        .agg(F.sum("seen").alias("seen"))
    )
    top = (
        totals.filter(f"seen > {get_hot_key_threshold(texts)}")
        .orderBy(F.desc("seen"))
        .limit(_MAX_HOT_NGRAMS)
        .toArrow()
    )
    ngrams = top["gram"].to_numpy().view(np.uint64)
    order = np.argsort(ngrams)
    return ngrams[order], top["seen"].to_numpy()[order]


def _partial_overlaps(
    records: Records, hot_ngrams: np.ndarray, hot_counts: np.ndarray
) -> Records:
    """Emit each posting list's weight in one fragment, once per member. A list's id is a hash of its members."""
    order = np.argsort(records["gram"])
    ngrams = records["gram"][order]
    doc_ids = records["doc_id"][order]
    bounds = run_offsets(ngrams)
    sizes = np.diff(bounds)
    list_ids = segment_sums(mix64(doc_ids), bounds)
    hot_indices = find_sorted_indices(ngrams[bounds[:-1]], hot_ngrams)
    doc_counts = sizes.copy()
    is_hot = hot_indices >= 0
    list_ids[is_hot], doc_counts[is_hot] = (
        hot_ngrams[hot_indices[is_hot]],
        hot_counts[hot_indices[is_hot]],
    )
    shared = np.flatnonzero(doc_counts > 1)
    _, first_indices, weights = np.unique(
        list_ids[shared], return_index=True, return_counts=True
    )
    distinct = shared[first_indices]
    members = doc_ids[concat_ranges(bounds[distinct], sizes[distinct])]
    counts = {
        "circle": list_ids[distinct],
        "holders": doc_counts[distinct],
        "weight": weights,
    }
    return {"route": mix64(members), "doc_id": members} | {
        k: np.repeat(v, sizes[distinct]) for k, v in counts.items()
    }


def _sum_partial_overlaps(partial: Records) -> Columns:
    partial = select(
        partial, np.lexsort((partial["circle"], partial["holders"], partial["doc_id"]))
    )
    entry_offsets = run_offsets(partial["doc_id"], partial["circle"])
    doc_offsets = run_offsets(partial["doc_id"])
    reverse_cumsum = np.append(
        np.cumsum(partial["weight"][::-1], dtype=np.int64)[::-1], 0
    )
    bounds = np.searchsorted(entry_offsets, doc_offsets)
    suffix_sums = reverse_cumsum[entry_offsets[:-1]] - np.repeat(
        reverse_cumsum[doc_offsets[1:]], np.diff(bounds)
    )
    return {
        "doc_id": partial["doc_id"][doc_offsets[:-1]],
        "circles": list_column(
            partial["circle"][entry_offsets[:-1]].view(np.int64), bounds
        ),
        "rests": list_column(suffix_sums.astype(np.int32), bounds),
    }
