from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pricevault.llm import queries
from pricevault.llm.corpus import read_corpus_table
from pricevault.llm.quality import (
    QualityRules,
    assess_quality,
    fit_weights,
    filter_by_quality,
    trusted_ids,
)
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    read_docs,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_metrics(doc_id, text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def extract_trigrams(text) -> list[bytes]:
    data = (text or "").encode()
    return [data[start : start + 3] for start in range(len(data) - 2)]


def test_sample_base_metrics_match_reference(spark, sample_dir):
    expected = [expected_base_metrics(*doc) for doc in read_docs(sample_dir)]
    assert_same_rows(
        queries.quality_verdicts(spark, sample_dir).select(BASE_COLUMNS), expected
    )


def test_edge_cases_fall_back_to_base_rules_without_trusted_docs(spark):
    borderline_text = f"a b c d e {generate_text(40, 8)} a b c d e"
    docs = [
        *make_edge_case_docs(),
        (20, "a\n\n \n \na\na \nA\na\r\n#<>"),
        (21, borderline_text),
        (22, borderline_text.replace("e ", "e", 1)),
    ]
    docs_df = create_docs_df(spark, docs)
    weights = fit_weights(docs_df, create_docs_df(spark, []))
    expected = [expected_base_metrics(*doc) for doc in docs]
    assert_same_rows(
        assess_quality(docs_df, weights), [(*row, not row[-1], 0.0) for row in expected]
    )
    filtered_df = filter_by_quality(docs_df, weights)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [row[:1] for row in expected if not row[-1]]
    )


def test_score_is_mean_log_ratio_of_smoothed_counts(spark):
    docs = [
        (1, "abab abab"),
        (2, "abab é"),
        (3, "#### ####"),
        (4, "ab"),
        (None, "abab"),
    ]
    raw_counts = Counter(gram for _, text in docs for gram in extract_trigrams(text))
    target_counts = Counter(extract_trigrams(docs[0][1]))

    def expected_score(text) -> float:
        log_ratios = [
            math.log(
                (target_counts[gram] + 2)
                / (raw_counts[gram] * target_counts.total() / raw_counts.total() + 2)
            )
            for gram in extract_trigrams(text)
        ]
        return sum(log_ratios) / max(len(log_ratios), 1)

    labels_df = spark.createDataFrame(
        [(1, 1, None), (1, 1, 0), (2, 1, 1), (3, None, 0)],
        "doc_id long, quality int, toxic int",
    )
    docs_df = create_docs_df(spark, docs)
    quality_df = assess_quality(
        docs_df, fit_weights(docs_df, trusted_ids(labels_df)), QualityRules(0, 100, 0.0)
    )
    actual = {
        doc_id: values
        for doc_id, *values in collect_rows(quality_df, "doc_id", "log_ratio", "kept")
    }
    assert actual == {
        doc_id: [
            pytest.approx(expected_score(text), abs=1e-6),
            expected_score(text) >= 0,
        ]
        for doc_id, text in docs
    }


def test_classifies_held_out_documents(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    weights = fit_weights(
        docs_df,
        trusted_ids(read_corpus_table(spark, sample_dir, "labels")).filter(
            "doc_id % 2 = 0"
        ),
    )
    quality_by_doc = {
        row.doc_id: row for row in assess_quality(docs_df, weights).collect()
    }
    held_out = [
        row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
        if row["doc_id"] % 2
    ]
    low_quality, high_quality = (
        [quality_by_doc[row["doc_id"]] for row in held_out if row["quality"] == label]
        for label in (0, 1)
    )
    assert all(row.kept for row in high_quality if not row.base_failed)
    assert sum(row.kept for row in low_quality) <= 0.1 * len(low_quality)
    assert sum(
        row.log_ratio < QualityRules().min_log_ratio for row in low_quality
    ) >= 0.7 * len(low_quality)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_docs_df(spark, [])
    assert assess_quality(empty_df, fit_weights(empty_df, empty_df)).collect() == []
