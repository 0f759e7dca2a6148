"""Benchmark decontamination: find benchmark passages in documents with an Aho-Corasick automaton.

Documents and benchmark items use the same normalisation: A-Z is lowercased, and a word is a run of
ASCII letters, digits and non-ASCII characters. The automaton contains every window of consecutive
item words, so a single scan of a text finds all matches without shuffling any text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.llm.arrays import (
    sizes_to_offsets,
    list_column,
    merge_spans,
    struct_column,
)
from pricevault.llm.corpus import total_text_bytes, select_texts, written
from pricevault.llm.spans import merged_spans, total_length
from pricevault.llm.tasks import Columns, make_text_udf
from pricevault.llm.words import Spans, Texts
from pricevault.operators.joins import measured
from pricevault.operators.rows import union_all
from pricevault.operators.skew import skew_join

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_FINDINGS_SCHEMA = f"n_words long, item_ids array<string>, word_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items with an ``item_id`` and the text columns in ``fields``, such as a question and an answer.

    A window is ``window_words`` consecutive words of one field, or the whole field if it is shorter.
    Fields that are null or have no words produce no windows. Rows with the same id form one item.
    Items with a null id still match words, but are omitted from the reported item ids.

    An automaton uses several hundred times the memory of its source text, so benchmarks larger than
    ``automaton_bytes`` are partitioned into several automata that scan the corpus sequentially.
    """

    items: DataFrame
    fields: Sequence[str] = ("text",)
    window_words: int = 10
    automaton_bytes: int = 2**19


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return the benchmark matches for each row, including duplicate rows and rows with a null id.

    - ``n_words``, ``n_hit``: the total word count and the number of words covered by a matched window.
    - ``n_items``, ``item_ids``: the number of matched items and their ids as sorted strings.
    - ``contaminated``: whether any word matched.
    - ``spans``: the matched passages as half-open code point ranges in the original text.

    Null text has no words. An empty benchmark matches nothing, and an empty input returns no rows.
    """
    findings = _scan(select_texts(docs), benchmark).select("row.doc_id", "found.*")
    return findings.withColumn("n_hit", total_length(F.col("word_spans"))).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "item_ids",
        "size(word_spans) > 0 AS contaminated",
        "spans",
    )


def drop_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    return _scan(docs, benchmark).filter("size(found.word_spans) = 0").select("row.*")


def _scan(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return each input ``row`` with the merged matches from all automata in ``found``.

    Each automaton after the first runs in a separate job, so a task holds only one in memory at a
    time. These jobs write only their matches, once per distinct text.
    """
    scan_columns = _build_scan_columns(benchmark)
    rows = docs.selectExpr("struct(*) AS row")
    scanned = rows.withColumn("found", next(scan_columns))
    digest = F.expr("sha2(string(row.text), 256) AS digest")
    extra_matches = [
        written(
            rows.select(digest, scan_column.alias("more"))
            .filter("size(more.word_spans) > 0")
            .distinct()
        )
        for scan_column in scan_columns
    ]
    if not extra_matches:
        return scanned

    def concat_matches(field: str) -> Column:
        return F.concat(
            f"found.{field}", F.coalesce(F.flatten(f"more.{field}"), F.array())
        )

    matches_by_digest = measured(
        union_all(extra_matches)
        .groupBy("digest")
        .agg(F.collect_list("more").alias("more"))
    )
    merged = F.struct(
        "found.n_words",
        F.sort_array(F.array_distinct(concat_matches("item_ids"))).alias("item_ids"),
        merged_spans(concat_matches("word_spans")).alias("word_spans"),
        merged_spans(concat_matches("spans")).alias("spans"),
    )
    joined = skew_join(
        scanned.select("*", "row.doc_id", digest),
        matches_by_digest,
        "digest",
        "doc_id",
        "left",
    )
    return joined.select("row", merged.alias("found"))


def _build_scan_columns(benchmark: Benchmark) -> Iterator[Column]:
    fields = F.explode(
        F.array(*[F.col(name).cast("string") for name in benchmark.fields])
    ).alias("text")
    items = (
        benchmark.items.select(F.col("item_id").cast("string"), fields)
        .filter("text <> ''")
        .distinct()
    )
    num_partitions = total_text_bytes(items) // benchmark.automaton_bytes + 1
    for partition_id in range(num_partitions):
        partition_items = items.filter(
            f"pmod(xxhash64(item_id, text), {num_partitions}) = {partition_id}"
        ).toArrow()
        windows = items.sparkSession.sparkContext.broadcast(
            _build_automaton(partition_items, benchmark.window_words)
        )
        yield make_text_udf(partial(_find_matches, windows), _FINDINGS_SCHEMA)(
            F.col("row.text").cast("string")
        )


def _normalise(column: pa.Array | pa.ChunkedArray) -> tuple[Spans, str, np.ndarray]:
    """Return the word spans, a string of all words delimited by single spaces, and the offsets of those spaces.

    The string has one character per byte. Word ``i`` lies between spaces ``i`` and ``i + 1``.
    """
    texts = Texts.of(column).lowered()
    data = texts.data
    mask = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    words = texts.runs(mask)
    delimited = data.copy()
    delimited[words.ends], mask[words.ends] = ord(" "), True
    return (
        words,
        " " + delimited[mask].tobytes().decode("latin-1"),
        sizes_to_offsets(words.ends - words.starts + 1),
    )


def _build_automaton(
    items: pa.Table, window_words: int
) -> tuple[ahocorasick.Automaton, list[tuple], np.ndarray]:
    """Return an automaton that maps windows to indices, plus each window's item ids and word count.

    Windows include their surrounding spaces so that only whole words match.
    """
    words, normalised, space_offsets = _normalise(items["text"])
    window_items = defaultdict(set)
    for item_id, (start, end) in zip(
        items["item_id"].to_pylist(), pairwise(words.bounds.tolist())
    ):
        size = min(window_words, end - start)
        for word_idx in range(start, end - size + 1) if size else ():
            window_items[
                normalised[space_offsets[word_idx] : space_offsets[word_idx + size] + 1]
            ].add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for window_idx, window in enumerate(window_items):
        automaton.add_word(window, window_idx)
    automaton.make_automaton()
    window_sizes = np.array(
        [window.count(" ") - 1 for window in window_items], np.int64
    )
    return (
        automaton,
        [tuple(ids - {None}) for ids in window_items.values()],
        window_sizes,
    )


def _find_matches(windows: Broadcast, column: pa.Array) -> Columns:
    automaton, window_items, window_sizes = windows.value
    words, normalised, space_offsets = _normalise(column)
    bounds, texts = words.bounds, words.texts
    matches, item_ids = [], []
    for text_idx, (start, end) in enumerate(pairwise(space_offsets[bounds].tolist())):
        hits = list(automaton.iter(normalised[start : end + 1])) if window_items else []
        matches += [(text_idx, start + match_end, window) for match_end, window in hits]
        item_ids.append(
            sorted(
                {
                    item
                    for window in {window for _, window in hits}
                    for item in window_items[window]
                }
            )
        )

    text_indices, match_ends, window_indices = (
        np.array(matches, np.int64).reshape(-1, 3).T
    )
    ends = np.searchsorted(space_offsets, match_ends)
    starts = ends - window_sizes[window_indices]
    byte_starts, byte_ends = merge_spans(words.starts[starts], words.ends[ends - 1])
    # Leave a gap after each text so that matches in adjacent texts are not merged into one span.
    word_starts, word_ends = merge_spans(starts + text_indices, ends + text_indices)
    text_offsets = bounds + np.arange(len(bounds))
    span_offsets = np.searchsorted(word_starts, text_offsets)
    shift = np.repeat(text_offsets[:-1], np.diff(span_offsets))
    code_point_spans = struct_column(
        start=texts.code_points(byte_starts), end=texts.code_points(byte_ends)
    )
    return {
        "n_words": np.diff(bounds),
        "item_ids": item_ids,
        "word_spans": list_column(
            struct_column(start=word_starts - shift, end=word_ends - shift),
            span_offsets,
        ),
        "spans": list_column(
            code_point_spans, np.searchsorted(byte_starts, texts.bounds)
        ),
    }
