"""Near-duplicate paragraph removal using MinHash LSH.

Paragraphs with identical shingle sets are deduplicated first. The rest are joined on their LSH band
keys, candidate pairs are verified by exact Jaccard similarity, and only the earliest paragraph of
each connected component is kept.

A passage pasted into the middle of another paragraph changes that paragraph's similarity too little
to be detected this way, so the min-hashes of short runs of word windows are also compared (winnowing).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.llm.arrays import (
    binary_column,
    sizes_to_offsets,
    flatten_binary_column,
    find_sorted_indices,
    mix64,
    segment_ids,
    concat_ranges,
    sliding_extreme,
    segment_sums,
)
from pricevault.llm.corpus import (
    join_findings,
    deduplicate_by_id,
    total_text_bytes,
    select_texts,
    written,
)
from pricevault.llm.jaccard import JaccardJoin, Similarity
from pricevault.llm.packets import Records, find_duplicate_keys
from pricevault.llm.spans import merged_spans, replace_spans
from pricevault.llm.tasks import Columns, iter_blocks, map_blocks
from pricevault.llm.words import ShingleSets, Texts, ngram_hashes, ngram_starts
from pricevault.operators.components import connected_components
from pricevault.operators.keys import number_stored_rows
from pricevault.operators.rows import first_per_key
from pricevault.operators.skew import materialize_counts

MIN_WORDS = 30
RECALL = 0.99

_MAX_HASHES = 128
_MAX_PAIRWISE_BUCKET_SIZE = 4
_WINDOWS_PER_RUN = 16
_BYTES_PER_WORD = 5


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters for a signature of ``bands * rows`` min-hashes. Paragraphs collide if any whole band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float) -> LshBanding:
        """Choose the longest bands (fewest false positives) that achieve ``recall`` for a pair at ``threshold``."""
        if threshold == 1:
            return cls(1, _MAX_HASHES)
        for rows in range(_MAX_HASHES, 0, -1):
            bands = math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            if bands * rows <= _MAX_HASHES:
                break
        return cls(bands, rows)

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: ShingleSets) -> np.ndarray:
        """Compute one key per band for each shingle set. The sets must be non-empty."""
        values = shingles.hashes.astype(np.uint32)
        seeds = mix64(np.arange(self.bands * self.rows)).view(np.uint32)
        keys = np.tile(mix64(np.arange(self.bands)), (len(shingles.sizes), 1))
        permuted = np.empty_like(values)
        for hash_idx, (xor_mask, multiplier) in enumerate(seeds.reshape(-1, 2)):
            np.multiply(
                np.bitwise_xor(values, xor_mask, out=permuted),
                multiplier | np.uint32(1),
                out=permuted,
            )
            band = hash_idx // self.rows
            keys[:, band] = mix64(
                keys[:, band] + np.minimum.reduceat(permuted, shingles.bounds[:-1])
            )
        return keys


def remove_similar_paragraphs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    min_words: int = MIN_WORDS,
    recall: float = RECALL,
    pasted_passages: bool = True,
) -> DataFrame:
    """Remove near-duplicate paragraphs, keeping the first occurrence.

    Returns ``doc_id``, ``n_bytes``, ``n_paragraphs_removed``, the ``removed`` byte spans and the remaining ``text``.

    A paragraph is a line of at least ``min_words`` words; shorter lines repeat for harmless reasons.
    It is removed, along with its line feed, if it is transitively similar to an earlier paragraph
    (one with a smaller ``doc_id``, or earlier in the same document). A pair exactly at the threshold
    is detected with probability ``recall``.

    With ``pasted_passages``, any exact repeat of ``min_words + 15`` words is also removed, wherever
    it starts, except for at most 15 words at either end.

    Null text is treated as empty. Null and duplicate ids are handled by ``deduplicate_by_id``.
    Empty input returns no rows.
    """
    if min_words < 1 or not 0 < recall < 1:
        raise ValueError(
            "a paragraph has at least one word, and the recall lies between 0 and 1"
        )
    texts = deduplicate_by_id(select_texts(docs))
    banding = LshBanding.tuned(similarity.percent / 100, recall)
    spans = _find_duplicate_paragraphs(
        texts, similarity, banding, min_words
    ).withColumn("whole", F.lit(True))
    if pasted_passages:
        spans = spans.union(
            _find_duplicate_windows(texts, min_words).withColumn("whole", F.lit(False))
        )
    spans = spans.groupBy("doc_id").agg(
        F.expr("count_if(whole) AS wholes"),
        F.expr("collect_list((start, end)) AS cuts"),
    )
    spans = written(spans.withColumn("cuts", merged_spans(F.col("cuts"))))
    texts_with_spans = join_findings(texts, spans, "left").withColumn(
        "removed", F.coalesce("cuts", F.array())
    )
    return texts_with_spans.select(
        "doc_id",
        F.expr("bigint(octet_length(text)) AS n_bytes"),
        F.expr("coalesce(wholes, 0) AS n_paragraphs_removed"),
        "removed",
        replace_spans(F.col("text").cast("binary"), F.col("removed")).alias("text"),
    )


def _find_duplicate_paragraphs(
    texts: DataFrame, similarity: Similarity, banding: LshBanding, min_words: int
) -> DataFrame:
    """Return the spans of all paragraphs except the earliest in each connected component."""
    schema = "doc_id long, start int, end int, digest binary, bands binary"
    paragraphs = written(
        map_blocks(
            texts,
            lambda block: _extract_paragraphs(block, similarity, banding, min_words),
            schema,
        )
    )
    distinct = number_stored_rows(
        written(first_per_key(paragraphs, ["digest"], ["doc_id", "start"])), "node"
    )
    components = connected_components(
        _build_similarity_edges(texts, distinct, similarity, banding)
    )
    labelled = distinct.join(components, "node", "left").selectExpr(
        "coalesce(component, node) AS label", "doc_id", "start"
    )
    canonical = first_per_key(labelled, ["label"], ["doc_id", "start"])
    return paragraphs.select("doc_id", "start", "end").join(
        canonical, ["doc_id", "start"], "left_anti"
    )


def _extract_paragraphs(
    block: pa.RecordBatch, similarity: Similarity, banding: LshBanding, min_words: int
) -> Columns:
    texts = Texts.of(block["text"]).lowered()
    words, lines = texts.words(), texts.lines()
    first_word_idx = np.searchsorted(words.starts, lines.starts)
    word_counts = np.diff(first_word_idx, append=len(words.starts))
    paragraph_idx = np.flatnonzero(word_counts >= min_words)
    word_hashes = words.hashes()[
        concat_ranges(first_word_idx[paragraph_idx], word_counts[paragraph_idx])
    ]
    shingles = ShingleSets.of(
        word_hashes, sizes_to_offsets(word_counts[paragraph_idx]), similarity.words
    )
    doc_idx = texts.owner(lines.starts[paragraph_idx])
    row_offsets = np.arange(len(paragraph_idx) + 1)
    return {
        "doc_id": block["doc_id"].take(doc_idx),
        "start": lines.starts[paragraph_idx] - texts.bounds[doc_idx],
        "end": np.minimum(lines.ends[paragraph_idx] + 1, texts.bounds[doc_idx + 1] - 1)
        - texts.bounds[doc_idx],
        "digest": binary_column(shingles.digests(), row_offsets),
        "bands": binary_column(
            banding.keys(shingles).ravel(), row_offsets * banding.bands
        ),
    }


def _build_similarity_edges(
    texts: DataFrame, distinct: DataFrame, similarity: Similarity, banding: LshBanding
) -> DataFrame:
    """Build edges between distinct paragraphs with the same connectivity as their verified LSH collisions.

    Large buckets are not expanded into pairs. Their members go through the exact Jaccard join, which
    determines connectivity without comparing every pair.
    """

    def iter_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for batch in batches:
            nodes = np.repeat(batch["node"].to_numpy(), banding.bands)
            yield {
                "key": flatten_binary_column(batch["bands"])[0].view(np.uint64),
                "node": nodes,
            }

    signatures = distinct.select("node", "bands")
    num_records = distinct.count() * banding.bands
    collisions = written(
        find_duplicate_keys(
            signatures, iter_band_keys, {"node": np.int64}, num_records
        ).select("key", "node")
    )
    large_buckets = (
        collisions.groupBy("key").count().filter(f"count > {_MAX_PAIRWISE_BUCKET_SIZE}")
    )
    large_buckets, hot_keys = materialize_counts(large_buckets, "key", "count")
    members = hot_keys.join(collisions, large_buckets, "key", "node", "left")
    members = written(members.selectExpr("key", "node", "count > 0 AS crowded"))

    candidates = (
        members.groupBy("node")
        .agg(F.max("crowded").alias("crowded"))
        .join(distinct, "node")
    )
    spans_by_doc = candidates.groupBy("doc_id").agg(
        F.expr("collect_list((node, crowded, start, end)) AS wanted")
    )
    spans = join_findings(
        texts.selectExpr("doc_id", "binary(text) AS bytes"), spans_by_doc, "inner"
    )
    spans = spans.selectExpr("bytes", "inline(wanted)")
    contents = written(
        spans.selectExpr(
            "node",
            "crowded",
            "string(substring(bytes, start + 1, end - start)) AS text",
        )
    )

    small_buckets = members.filter("crowded IS NULL").select("key", "node")
    pairs = (
        small_buckets.toDF("key", "a")
        .join(small_buckets.toDF("key", "b"), "key")
        .filter("a < b")
        .select("a", "b")
        .distinct()
    )
    verified_pairs = written(
        _verified(pairs, contents.select("node", "text").hint("merge"), similarity)
    )
    exact_join = JaccardJoin(
        contents.filter("crowded").selectExpr("node AS doc_id", "text"), similarity
    )
    return verified_pairs.union(exact_join.spanning_links())


def _verified(
    pairs: DataFrame, contents: DataFrame, similarity: Similarity
) -> DataFrame:
    def compute_overlap(block: pa.RecordBatch) -> Columns:
        left, right = (
            ShingleSets.of_texts(block[name], similarity.words)
            for name in ("text", "other")
        )
        is_shared = (
            find_sorted_indices(
                left.hashes + mix64(segment_ids(left.bounds)),
                np.sort(right.hashes + mix64(segment_ids(right.bounds))),
            )
            >= 0
        )
        sizes = {
            "size_a": left.sizes,
            "size_b": right.sizes,
            "overlap": segment_sums(is_shared, left.bounds),
        }
        return {"a": block["a"], "b": block["b"], **sizes}

    text_pairs = pairs.join(contents.toDF("a", "text"), "a").join(
        contents.toDF("b", "other"), "b"
    )
    overlaps = map_blocks(
        text_pairs,
        compute_overlap,
        "a long, b long, size_a long, size_b long, overlap long",
    )
    return overlaps.filter(similarity.reached_by("overlap")).select("a", "b")


def _find_duplicate_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the spans of word windows that are minimizers (lowest hash in a run of windows) both here and earlier."""

    def select_minimizers(block: pa.RecordBatch) -> Records:
        texts = Texts.of(block["text"]).lowered()
        words = texts.words()
        starts = ngram_starts(words.bounds, window_size)
        doc_idx = texts.owner(words.starts[starts])
        hashes = ngram_hashes(words.hashes(), window_size)[starts]
        # Pad each text with a full run of the maximum hash so adjacent texts cannot affect its minimizers.
        positions = np.arange(len(starts)) + _WINDOWS_PER_RUN * (doc_idx + 1)
        padded = np.full(
            len(starts) + _WINDOWS_PER_RUN * (len(block) + 1), 2**64 - 1, np.uint64
        )
        padded[positions] = hashes
        max_of_minima = sliding_extreme(
            np.maximum,
            sliding_extreme(np.minimum, padded, _WINDOWS_PER_RUN),
            _WINDOWS_PER_RUN,
        )
        is_minimizer = max_of_minima[positions - _WINDOWS_PER_RUN + 1] == hashes
        starts = starts[is_minimizer]
        doc_offsets = texts.bounds[doc_idx[is_minimizer]]
        spans = {
            "start": words.starts[starts] - doc_offsets,
            "end": words.ends[starts + window_size - 1] - doc_offsets,
        }
        return {
            "key": hashes[is_minimizer],
            "doc_id": block["doc_id"].to_numpy()[doc_idx[is_minimizer]],
            **spans,
        }

    duplicates = find_duplicate_keys(
        texts,
        lambda batches: (select_minimizers(block) for block in iter_blocks(batches)),
        {"doc_id": np.int64, "start": np.int32, "end": np.int32},
        2 * total_text_bytes(texts) // (_BYTES_PER_WORD * _WINDOWS_PER_RUN),
    )
    return duplicates.filter("later").select("doc_id", "start", "end")
