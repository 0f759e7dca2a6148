from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pricevault.llm import queries
from pricevault.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    create_docs_df,
    lowered,
    make_edge_case_docs,
    generate_text,
    read_docs,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def split_normalized_words(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def expected_overlaps(docs, items) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, split_normalized_words(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    ngram_sizes, rows = set(map(len, ngram_index)), []
    for doc_id, words in (
        (doc_id, split_normalized_words(text)) for doc_id, text in docs
    ):
        windows = [
            (start, size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        ]
        matches = [
            (start, ngram)
            for start, size in windows
            if (ngram := tuple(words[start : start + size])) in ngram_index
        ]
        matched_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        matched_ids = sorted(
            {
                str(item)
                for _, ngram in matches
                for item in ngram_index[ngram]
                if item is not None
            }
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                matched_ids,
                bool(matched_positions),
            )
        )
    return rows


def test_sample_overlap_matches_reference(spark, sample_dir):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (*row[:4], hashlib.sha256(",".join(row[4]).encode()).hexdigest(), row[5])
        for row in expected_overlaps(read_docs(sample_dir), items)
    ]
    result = queries.benchmark_overlap(spark, sample_dir)
    assert any(row[5] for row in expected) and "Exchange" not in get_executed_plan(
        result
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("automaton_bytes", [2**19, 500])
def test_edge_cases_with_single_or_multiple_automata(spark, automaton_bytes):
    # Synthetic benchmark items.
    items = [
        (10, generate_text(14, 2)),
        (9, generate_text(12, 2)),
        (9, "one"),
        (9, "one"),
        (None, "漢字"),
        (3, None),
        (4, "?!"),
        (5, "la la"),
    ]
    docs = [
        *make_edge_case_docs(),
        (20, "someone, ones"),
        (21, generate_text(9, 2)),
        (22, "la"),
        (23, "la"),
        (24, "one one"),
    ]
    docs_df = create_docs_df(spark, docs, 1)
    expected = expected_overlaps(docs, items)
    benchmark = Benchmark(
        spark.createDataFrame(items, "item_id long, text string"),
        automaton_bytes=automaton_bytes,
    )
    assert_same_rows(find_contamination(docs_df, benchmark).drop("spans"), expected)
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [doc for doc, row in zip(docs, expected) if not row[5]],
    )


def test_multiple_automata_match_single_automaton_on_duplicated_text(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.pricevault.hotGroupRows": "5",
        }
    )
    items_df = spark.createDataFrame(
        [(seed, generate_text(15, seed)) for seed in range(6)],
        "item_id long, text string",
    )
    duplicated_text = " é ".join(generate_text(15, seed) for seed in range(8))
    docs_df = create_docs_df(
        spark,
        [
            (doc_id, (duplicated_text, None, generate_text(12, doc_id))[doc_id % 3])
            for doc_id in range(30)
        ],
    )
    expected = find_contamination(docs_df, Benchmark(items_df)).collect()
    assert max(len(row.spans) for row in expected) == 6
    assert sorted(
        find_contamination(docs_df, Benchmark(items_df, automaton_bytes=400)).collect()
    ) == sorted(expected)


def test_span_offsets_refer_to_original_text(spark):
    # Synthetic question and answer.
    items_df = spark.createDataFrame(
        [("q1", "What is café au lait?", "Milk, mostly.")],
        "item_id string, q string, a string",
    )
    text = "😀 Él: WHAT   is -- café\nau lait?? Über (milk; mostly)"
    result = find_contamination(
        create_docs_df(spark, [(0, "ééé"), (1, text)], 1),
        Benchmark(items_df, ["q", "a"], window_words=3),
    )
    [(spans,)] = collect_rows(result.filter("contaminated"), "spans")
    assert [text[start:end] for start, end in spans] == [
        "WHAT   is -- café\nau lait",
        "milk; mostly",
    ]


def test_handles_empty_benchmark_and_corpus(spark):
    empty_benchmark = Benchmark(spark.createDataFrame([], "item_id long, text string"))
    assert collect_rows(
        find_contamination(create_docs_df(spark, [(1, "a b")]), empty_benchmark)
    ) == [(1, 2, 0, 0, [], False, [])]
    assert (
        find_contamination(create_docs_df(spark, []), empty_benchmark).collect() == []
    )
