"""Exact substring deduplication using a suffix array built bucket by bucket.

A *window* is ``min_bytes`` consecutive bytes of a text. Its bucket key is its minimizer, the lowest
hash of its short substrings, so identical windows always share a bucket. Adjacent windows usually
share one too, and are shuffled together as one *stretch* of text. The content of a stretch that is
alone in its bucket is never shuffled. The rest are deduplicated, and ``suffix_array`` sorts and scans
their suffixes. Hashes are used only for bucketing; every match is found by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.arrays import (
    sizes_to_offsets,
    flatten_binary_column,
    hash_windows,
    list_column,
    flatten_list_column,
    find_sorted_indices,
    merge_spans,
    segment_ids,
    concat_ranges,
    run_offsets,
    sliding_extreme,
    struct_column,
)
from pricevault.llm.corpus import (
    join_findings,
    deduplicate_by_id,
    total_text_bytes,
    select_texts,
    written,
)
from pricevault.llm.packets import Records, find_duplicate_keys
from pricevault.llm.spans import merged_spans, replace_spans
from pricevault.llm.suffix_array import Repeats, maximal_repeats
from pricevault.llm.tasks import (
    Columns,
    make_batch_builder,
    iter_blocks,
    map_batches,
    map_blocks,
)
from pricevault.operators.skew import HotKeys, materialize_counts

MIN_BYTES = 100
STRETCHES_PER_BUCKET = 20_000

# Size limit for the broadcast list of hot buckets; only the largest buckets are included.
_MAX_HOT_BUCKETS = 1_000_000
_CACHED_BYTES = 2**15
_STRETCHES_PER_SCAN = 2000
_STRETCH_SCHEMA = "key long, content binary, doc_id long, start int, copies long"


class RepeatIndex:
    """Index of repeated substrings of at least ``min_bytes`` UTF-8 bytes. Repeats never cross document boundaries.

    Occurrences are ordered by ``doc_id``, then by start offset. Null text is treated as empty.
    Null and duplicate ids are handled by ``deduplicate_by_id``. Empty input returns no rows.
    A hot bucket with more than ``max_bucket_size`` stretches, e.g. from a very common phrase, is
    split into one bucket per distinct window.
    """

    def __init__(
        self,
        docs: DataFrame,
        min_bytes: int = MIN_BYTES,
        max_bucket_size: int = STRETCHES_PER_BUCKET,
    ):
        if min_bytes < 1:
            raise ValueError("a repeat has at least one byte")
        self._texts = deduplicate_by_id(select_texts(docs))
        self._min_bytes = min_bytes
        collisions = find_duplicate_keys(
            self._texts,
            lambda batches: (
                _find_stretches(block, min_bytes) for block in iter_blocks(batches)
            ),
            {"doc_id": np.int64, "start": np.int32, "windows": np.int32},
            2 * total_text_bytes(self._texts) // _max_windows_per_stretch(min_bytes),
        )
        candidates = F.sort_array(
            F.collect_list(F.struct("start", "windows", "key"))
        ).alias("suspects")
        self._suspects = written(collisions.groupBy("doc_id").agg(candidates))
        bucket_sizes = (
            self._suspects.selectExpr("explode(suspects.key) AS key")
            .groupBy("key")
            .count()
        )
        hot_buckets = (
            bucket_sizes.filter(f"count > {max_bucket_size}")
            .orderBy(F.desc("count"))
            .limit(_MAX_HOT_BUCKETS)
            .toArrow()
        )
        self._crowded = docs.sparkSession.sparkContext.broadcast(
            np.sort(hot_buckets["key"].to_numpy())
        )

    def deduplicated(self) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, the ``removed`` byte spans and the ``kept`` bytes for every document.

        A byte is removed if it is in a window that also occurs earlier. This may split a multi-byte character.
        """
        min_bytes = self._min_bytes
        schema = "doc_id long, removed array<struct<start: int, end: int>>"
        first_seen = self._scan(
            lambda batch: _novel_windows(batch, min_bytes),
            "doc_id long, start int, end int",
        )
        first_seen = first_seen.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("novel")
        )
        window_ranges = "transform(suspects, one -> struct(one.start, one.start + one.windows AS end)) AS suspects"
        candidates = join_findings(
            self._suspects.selectExpr("doc_id", window_ranges), first_seen, "left"
        )
        removed = written(
            map_batches(
                candidates, lambda batch: _removed_spans(batch, min_bytes), schema
            )
        )
        texts = join_findings(self._texts, removed, "left").withColumn(
            "removed", F.coalesce("removed", F.array())
        )
        remaining_bytes = (
            replace_spans(F.col("text").cast("binary"), F.col("removed"))
            .cast("binary")
            .alias("kept")
        )
        return texts.select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            "removed",
            remaining_bytes,
        )

    def groups(self) -> DataFrame:
        """Return one row per occurrence ``(doc_id, start)`` of each repeat, with the repeat's ``n_occurrences``.

        ``first_doc_id``, ``first_start`` and ``length`` identify the repeat. The scan finds repeats that
        are maximal within stretches, and adjacent ones with the same occurrences are merged here.
        A repeat is therefore reported whole unless part of it has additional occurrences. In that case
        the pieces before and after that part are reported separately, and the part is its own repeat.
        """
        min_bytes = self._min_bytes
        repeat_field = (
            "repeat struct<first_doc_id: long, first_start: int, length: int>"
        )
        matches = written(
            self._scan(
                lambda batch: _find_repeat_occurrences(batch, min_bytes),
                f"content binary, offset int, {repeat_field}",
            )
        )
        locations = written(
            self._contents(collapse=False).select("content", "doc_id", "start")
        )
        occurrences = (
            HotKeys.of(locations, "content")
            .join(locations, matches, "content", "doc_id")
            .selectExpr(
                "to_json(repeat) AS name",
                "repeat.*",
                "doc_id",
                "start + offset - repeat.first_start AS shift",
            )
        )
        fingerprints = occurrences.groupBy("name").agg(
            F.bit_xor(F.xxhash64("doc_id", "shift")).alias("shape"),
            F.count("*").alias("n_occurrences"),
        )
        fingerprints, hot_keys = materialize_counts(
            fingerprints, "name", "n_occurrences"
        )
        window_ranges = F.expr(
            f"collect_list(struct(first_start AS start, first_start + length - {min_bytes - 1} AS end))"
        )
        fingerprinted = hot_keys.join(occurrences, fingerprints, "name", "doc_id")
        grouped = fingerprinted.groupBy(
            "first_doc_id", "shape", "n_occurrences", "doc_id", "shift"
        )
        merged = grouped.agg(window_ranges.alias("windows")).select(
            "*", F.inline(merged_spans(F.col("windows")))
        )
        return merged.selectExpr(
            "first_doc_id",
            "start AS first_start",
            f"end - start + {min_bytes - 1} AS length",
            "n_occurrences",
            "doc_id",
            "start + shift AS start",
        )

    def _contents(self, collapse: bool) -> DataFrame:
        min_bytes = self._min_bytes
        hot_keys = self._crowded
        texts = join_findings(self._texts, self._suspects, "inner")
        return map_blocks(
            texts,
            lambda block: _extract_candidate_stretches(
                block, min_bytes, hot_keys.value, collapse
            ),
            _STRETCH_SCHEMA,
        )

    def _scan(
        self, batch_fn: Callable[[pa.RecordBatch], Columns], schema: str
    ) -> DataFrame:
        """Apply ``batch_fn`` to the first occurrence of each distinct stretch, in batches of complete buckets."""
        buckets = (
            self._contents(collapse=True)
            .repartition("key")
            .sortWithinPartitions("key", "content")
        )
        distinct = buckets.groupBy("key", "content").agg(
            F.min(F.struct("doc_id", "start")).alias("first"),
            F.sum("copies").alias("copies"),
        )
        build_batch = make_batch_builder(schema)
        stretches = distinct.select("key", "content", "first.*", "copies")
        return stretches.sortWithinPartitions("key").mapInArrow(
            lambda batches: (
                build_batch(batch_fn(batch)) for batch in _rebatch_by_bucket(batches)
            ),
            schema,
        )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove repeated substrings. See ``RepeatIndex.deduplicated``."""
    return RepeatIndex(docs, min_bytes).deduplicated()


def _max_windows_per_stretch(min_bytes: int) -> int:
    """Return the number of short substrings per window, which is also how many windows can share one."""
    return min_bytes - min(max(min_bytes // 3, 1), 32) + 1


def _find_stretches(block: pa.RecordBatch, min_bytes: int) -> Records:
    """Return the bucket key, location and window count of each stretch."""
    (data, bounds), max_windows = flatten_binary_column(
        block["text"]
    ), _max_windows_per_stretch(min_bytes)
    keys = np.zeros(len(data) + 1, np.uint64)
    minimizer_at_start = np.zeros(len(data) + 1, bool)
    for offset in range(0, len(data) - min_bytes + 1, _CACHED_BYTES):
        hashes = hash_windows(
            data[offset : offset + _CACHED_BYTES + min_bytes - 1],
            min_bytes - max_windows + 1,
        )
        minimizers = sliding_extreme(np.minimum, hashes, max_windows)
        (
            keys[offset : offset + len(minimizers)],
            minimizer_at_start[offset : offset + len(minimizers)],
        ) = (minimizers, minimizers == hashes[: len(minimizers)])

    ends = np.maximum(bounds[1:] - min_bytes + 1, bounds[:-1])
    is_boundary = np.append(True, keys[1:] != keys[:-1])
    is_boundary[bounds], is_boundary[ends] = True, True
    # A run whose minimizer occurs twice may repeat internally. Split it so it is not skipped as a singleton bucket.
    recurrences = np.flatnonzero(minimizer_at_start[:-1] & ~is_boundary[1:]) + 1
    is_boundary[
        recurrences[
            run_offsets(np.searchsorted(np.flatnonzero(is_boundary), recurrences))[:-1]
        ]
    ] = True

    run_bounds = np.flatnonzero(is_boundary)
    stretch_counts = -(-np.diff(run_bounds) // max_windows)
    starts = np.repeat(run_bounds[:-1], stretch_counts) + max_windows * concat_ranges(
        0, stretch_counts
    )
    window_counts = np.diff(starts, append=len(data))
    doc_idx = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts < ends[doc_idx]
    starts = starts[in_bounds]
    doc_idx = doc_idx[in_bounds]
    doc_ids = block["doc_id"].to_numpy()[doc_idx]
    return {
        "key": keys[starts],
        "doc_id": doc_ids,
        "start": starts - bounds[doc_idx],
        "windows": window_counts[in_bounds],
    }


def _extract_candidate_stretches(
    block: pa.RecordBatch, min_bytes: int, hot_keys: np.ndarray, collapse: bool
) -> Columns:
    """Extract the content of a block's candidate stretches, splitting those in hot buckets into single windows."""
    block = block.sort_by("doc_id")
    (data, bounds), (candidates, list_offsets) = flatten_binary_column(
        block["text"]
    ), flatten_list_column(block["suspects"])
    starts, window_counts, keys = (field.to_numpy() for field in candidates.flatten())
    is_hot = find_sorted_indices(keys, hot_keys) >= 0
    split_counts = np.where(is_hot, window_counts, 1)
    doc_idx, keys, is_hot, window_counts = (
        np.repeat(values, split_counts)
        for values in (segment_ids(list_offsets), keys, is_hot, window_counts)
    )
    starts = concat_ranges(starts, split_counts)
    positions = bounds[doc_idx] + starts
    if is_hot.any():
        keys[is_hot], window_counts[is_hot] = (
            hash_windows(data, min_bytes)[positions[is_hot]].view(np.int64),
            1,
        )
    text = data.tobytes()
    ends = positions + window_counts + min_bytes - 1
    contents = pa.array(
        [text[start:end] for start, end in zip(positions.tolist(), ends.tolist())],
        pa.binary(),
    )
    codes = (
        contents.dictionary_encode().indices.to_numpy()
        if collapse
        else np.arange(len(contents))
    )
    _, first_idx, copy_counts = np.unique(codes, return_index=True, return_counts=True)
    locations = {
        "doc_id": block["doc_id"].take(doc_idx[first_idx]),
        "start": starts[first_idx],
    }
    return {
        "key": keys[first_idx],
        "content": contents.take(first_idx),
        "copies": copy_counts,
        **locations,
    }


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for offset in range(0, len(batch), _STRETCHES_PER_SCAN):
            chunk = batch[offset : offset + _STRETCHES_PER_SCAN]
            last_bucket_start = run_offsets(chunk["key"].to_numpy())[-2]
            if last_bucket_start:
                yield pa.concat_batches([*buffer, chunk[:last_bucket_start]])
                buffer = []
            buffer.append(chunk[last_bucket_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _first_occurrences(
    repeats: Repeats, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each occurrence's ``(doc_id, start)`` to that of the first occurrence of its repeat."""
    group_starts = repeats.bounds[:-1]
    group_sizes = np.diff(repeats.bounds)
    first_doc_ids = np.repeat(np.minimum.reduceat(doc_ids, group_starts), group_sizes)
    starts_in_first_doc = np.where(
        doc_ids == first_doc_ids, starts, np.iinfo(np.int32).max
    )
    return first_doc_ids, np.repeat(
        np.minimum.reduceat(starts_in_first_doc, group_starts), group_sizes
    )


def _novel_windows(batch: pa.RecordBatch, min_bytes: int) -> Columns:
    """Return the start offset ranges of first-seen windows, i.e. those not inside a later occurrence of a repeat."""
    contents = batch["content"].to_numpy(zero_copy_only=False)
    doc_ids = batch["doc_id"].to_numpy()
    starts = batch["start"].to_numpy()
    window_counts = np.diff(flatten_binary_column(batch["content"])[1]) - min_bytes + 1
    bucket_sizes = np.diff(run_offsets(batch["key"].to_numpy()))
    # A string in a singleton bucket can contain a repeat only if the bytes common to all its windows occur again.
    may_self_repeat = [
        text.find(text[count - 1 : min_bytes], count) > 0
        for text, count in zip(contents, window_counts.tolist())
    ]
    candidate_rows = np.flatnonzero(
        np.repeat(bucket_sizes > 1, bucket_sizes) | may_self_repeat
    )

    repeats = maximal_repeats(contents[candidate_rows], min_bytes)
    rows = candidate_rows[repeats.strings]
    first_doc_ids, first_starts = _first_occurrences(
        repeats, doc_ids[rows], starts[rows] + repeats.offsets
    )
    is_duplicate = (doc_ids[rows] != first_doc_ids) | (
        starts[rows] + repeats.offsets != first_starts
    )

    row_offsets = sizes_to_offsets(window_counts + 1)
    dup_starts = (row_offsets[rows] + repeats.offsets)[is_duplicate]
    dup_window_counts = np.repeat(
        repeats.lengths - min_bytes + 1, np.diff(repeats.bounds)
    )[is_duplicate]
    span_starts, span_ends = _subtract_spans(
        (row_offsets[:-1], row_offsets[1:] - 1),
        merge_spans(dup_starts, dup_starts + dup_window_counts),
    )
    span_rows = np.searchsorted(row_offsets, span_starts, "right") - 1
    shift = starts[span_rows] - row_offsets[span_rows]
    return {
        "doc_id": doc_ids[span_rows],
        "start": span_starts + shift,
        "end": span_ends + shift,
    }


def _find_repeat_occurrences(batch: pa.RecordBatch, min_bytes: int) -> Columns:
    """Locate each repeat in the distinct stretches. A stretch with duplicates is scanned twice so it matches itself."""
    rows = np.concatenate(
        [np.arange(len(batch)), np.flatnonzero(batch["copies"].to_numpy() > 1)]
    )
    repeats = maximal_repeats(
        batch["content"].to_numpy(zero_copy_only=False)[rows], min_bytes
    )
    matches = batch.take(rows[repeats.strings])
    first_doc_ids, first_starts = _first_occurrences(
        repeats,
        matches["doc_id"].to_numpy(),
        matches["start"].to_numpy() + repeats.offsets,
    )
    repeat_keys = struct_column(
        first_doc_id=first_doc_ids,
        first_start=first_starts,
        length=repeats.lengths[segment_ids(repeats.bounds)],
    )
    is_original = repeats.strings < len(batch)
    return {
        "content": matches["content"].filter(is_original),
        "offset": repeats.offsets[is_original],
        "repeat": repeat_keys.filter(is_original),
    }


def _subtract_spans(
    spans: tuple[np.ndarray, np.ndarray], excluded: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Subtract ``excluded`` from disjoint ``spans``. Excluded spans must be disjoint and contained in ``spans``."""
    starts = np.sort(np.concatenate([spans[0], excluded[1]]))
    ends = np.sort(np.concatenate([spans[1], excluded[0]]))
    return starts[starts < ends], ends[starts < ends]


def _removed_spans(batch: pa.RecordBatch, min_bytes: int) -> Columns:
    """Return the byte spans of candidate windows that are not first-seen. Each document gets its own offset range."""

    def to_global_spans(column_name: str) -> tuple[np.ndarray, ...]:
        spans, list_offsets = flatten_list_column(batch[column_name])
        return tuple(
            field.to_numpy() + (segment_ids(list_offsets) << 32)
            for field in spans.flatten()
        )

    dup_starts, dup_ends = _subtract_spans(
        to_global_spans("suspects"), to_global_spans("novel")
    )
    starts, ends = merge_spans(dup_starts, dup_ends + min_bytes - 1)
    spans = struct_column(start=starts.astype(np.int32), end=ends.astype(np.int32))
    list_offsets = np.searchsorted(starts, np.arange(len(batch) + 1) << 32)
    return {"doc_id": batch["doc_id"], "removed": list_column(spans, list_offsets)}
