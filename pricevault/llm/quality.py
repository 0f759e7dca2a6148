"""Quality filtering using heuristic rules and a log-likelihood ratio of trusted documents to the full corpus.

The features are hashed byte trigrams. They need no vocabulary or tokenization, and a few dozen trusted
documents already cover the common ones, so the same threshold works for small and large corpora.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.llm.arrays import (
    find_sorted_indices,
    merge_spans,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from pricevault.llm.corpus import select_texts
from pricevault.llm.tasks import Columns, make_batch_builder, iter_blocks, make_text_udf
from pricevault.llm.words import Texts, ngram_hashes, ngram_starts

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
BUCKET_BITS = 18
MAX_TRUSTED_DOCS = 1_000_000

_NUM_BUCKETS = 2**BUCKET_BITS
_PSEUDO_COUNT = 2
# Weights are quantized to integer multiples of this, so scores are exact regardless of batching.
_NATS_PER_UNIT = 2.0**-20
_COUNTS_SCHEMA = "bucket int, raw long, trusted long"
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the filter. ``min_log_ratio`` is in nats per trigram."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.5


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def fit_weights(
    docs: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED_DOCS
) -> np.ndarray:
    """Compute each bucket's log probability ratio between the ``trusted`` documents and all of ``docs``.

    The raw multinomial counts every row. The trusted one is fitted on at most ``max_trusted`` ids,
    sampled by lowest hash, to bound the broadcast size. It is smoothed towards the raw distribution,
    so rare buckets get small weights, and all weights are 0 if there is no trusted text.
    """
    ids = trusted.selectExpr("bigint(doc_id) AS doc_id").distinct()
    sample = (
        ids.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
        .withColumn("trusted", F.lit(True))
    )
    labelled = (
        select_texts(docs)
        .join(F.broadcast(sample), "doc_id", "left")
        .select("text", "trusted")
        .fillna(False)
    )
    build_batch = make_batch_builder(_COUNTS_SCHEMA)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        other_counts, trusted_counts = np.zeros((2, _NUM_BUCKETS + 1), np.int64)
        for block in iter_blocks(batches):
            is_trusted = block["trusted"].to_numpy(zero_copy_only=False)
            trusted_counts += np.bincount(
                _trigram_buckets(Texts.of(block["text"].filter(is_trusted))),
                minlength=_NUM_BUCKETS + 1,
            )
            other_counts += np.bincount(
                _trigram_buckets(Texts.of(block["text"].filter(~is_trusted))),
                minlength=_NUM_BUCKETS + 1,
            )
        nonempty = np.flatnonzero((other_counts + trusted_counts)[:_NUM_BUCKETS])
        yield build_batch(
            {
                "bucket": nonempty,
                "raw": (other_counts + trusted_counts)[nonempty],
                "trusted": trusted_counts[nonempty],
            }
        )

    totals = (
        labelled.mapInArrow(count_trigrams, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .sum("raw", "trusted")
        .toArrow()
    )
    buckets, raw_counts, trusted_counts = (
        column.to_numpy() for column in totals.columns
    )
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    weights = np.zeros(_NUM_BUCKETS)
    weights[buckets] = np.log(
        (trusted_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT)
    )
    return weights


def assess_quality(
    docs: DataFrame, weights: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for every row, including duplicates and rows with a null id.

    - ``n_words``, ``word_chars``: words (split on ASCII whitespace) and their total code points.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``log_ratio``: the mean weight of the text's trigrams, or 0 if it has none.
    - ``kept``: the base rules pass and the log ratio meets the threshold.

    Null text is treated as empty, so it fails the base rules. Empty input returns no rows.
    """
    scored = select_texts(docs).select(
        "doc_id", _compute_metrics(docs, weights).alias("measures")
    )
    metrics = F.col("measures")
    flag_cols = [
        _fails_base_rules(metrics, rules).alias("base_failed"),
        _passes_quality_rules(metrics, rules).alias("kept"),
    ]
    count_cols = [
        metrics[name].alias(name)
        for name in scored.schema["measures"].dataType.names[:-1]
    ]
    return scored.select("doc_id", *count_cols, *flag_cols, "measures.log_ratio")


def filter_by_quality(
    docs: DataFrame, weights: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, preserving all columns. Requires no shuffle."""
    return docs.filter(_passes_quality_rules(_compute_metrics(docs, weights), rules))


def _fails_base_rules(metrics: Column, rules: QualityRules) -> Column:
    is_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    return (metrics["n_words"] < rules.min_words) | is_repetitive


def _passes_quality_rules(metrics: Column, rules: QualityRules) -> Column:
    return ~_fails_base_rules(metrics, rules) & (
        metrics["log_ratio"] >= rules.min_log_ratio
    )


def _trigram_buckets(texts: Texts) -> np.ndarray:
    """Hash the trigram at each position to a bucket. Trigrams crossing a text boundary get a sentinel bucket."""
    padded = np.concatenate([texts.data, np.zeros(4, np.uint8)])
    buckets = np.ndarray(len(texts.data), "<u4", padded, strides=(1,)) & np.uint32(
        0xFFFFFF
    )
    buckets *= np.uint32(0x9E3779B1)
    buckets >>= np.uint32(32 - BUCKET_BITS)
    for offset_from_end in (1, 2, 3):
        buckets[np.maximum(texts.bounds[1:] - offset_from_end, texts.bounds[:-1])] = (
            _NUM_BUCKETS
        )
    return buckets


def _compute_metrics(docs: DataFrame, weights: np.ndarray) -> Column:
    quantized_weights = docs.sparkSession.sparkContext.broadcast(
        np.rint(np.append(weights, 0) / _NATS_PER_UNIT).astype(np.int32)
    )

    def score_texts(column: pa.Array) -> Columns:
        texts = Texts.of(column)
        weight_sums = np.add.reduceat(
            quantized_weights.value.take(_trigram_buckets(texts)),
            texts.bounds[:-1],
            dtype=np.int64,
        )
        trigram_counts = np.maximum(np.diff(texts.bounds) - 3, 1)
        return {
            **_compute_base_metrics(texts),
            "log_ratio": weight_sums * _NATS_PER_UNIT / trigram_counts,
        }

    return make_text_udf(score_texts, _METRICS_SCHEMA)(F.col("text").cast("string"))


def _compute_base_metrics(texts: Texts) -> Columns:
    words, lines = texts.words(), texts.lines()
    is_symbol = np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])

    nonblank_lines = np.flatnonzero(
        np.diff(np.searchsorted(words.starts, lines.ends), prepend=0)
    )
    line_keys = (lines.hashes() + mix64(texts.owner(lines.starts)))[nonblank_lines]
    duplicate_lines = np.delete(
        nonblank_lines, np.unique(line_keys, return_index=True)[1]
    )

    bounds = words.bounds
    doc_idx = segment_ids(bounds)
    starts = ngram_starts(bounds, REPEAT_WORDS)
    ngram_keys = ngram_hashes(words.hashes() + mix64(doc_idx), REPEAT_WORDS)[starts]
    sorted_keys = np.sort(ngram_keys)
    repeat_starts = starts[
        find_sorted_indices(
            ngram_keys, np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        )
        >= 0
    ]
    span_starts, span_ends = merge_spans(repeat_starts, repeat_starts + REPEAT_WORDS)

    return {
        "n_words": np.diff(bounds),
        "word_chars": segment_sums(words.ends - words.starts, bounds)
        - texts.count(texts.continuations()),
        "n_symbols": texts.count(np.flatnonzero(is_symbol)),
        "n_dup_lines": texts.count(lines.starts[duplicate_lines]),
        "n_repeat_words": texts.count(
            words.starts[concat_ranges(span_starts, span_ends - span_starts)]
        ),
    }
