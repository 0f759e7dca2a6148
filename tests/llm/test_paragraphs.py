from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from pricevault.llm import queries
from pricevault.llm.paragraphs import LshBanding, remove_similar_paragraphs
from pricevault.llm.words import ShingleSets
from tests.llm.corpora import (
    index_by_id,
    apply_random_edits,
    create_docs_df,
    find_connected_components,
    lowered,
    make_edge_case_docs,
    generate_text,
    read_docs,
    build_shingles,
    split_words,
)
from tests.llm.test_jaccard import expected_similar_pairs
from tests.support import assert_same_rows, collect_rows


def deduplicate_paragraphs(docs) -> list[tuple]:
    lines_by_doc = {
        doc_id: re.findall(r"[^\n]*\n?", text)
        for doc_id, text in index_by_id(docs).items()
    }
    paragraph_keys = [
        (doc_id, i)
        for doc_id, lines in lines_by_doc.items()
        for i, line in enumerate(lines)
        if len(split_words(line)) >= 30
    ]
    shingle_sets = {
        (doc_id, i): build_shingles(lines_by_doc[doc_id][i])
        for doc_id, i in paragraph_keys
    }
    duplicate_keys = {
        key
        for key, canonical_key in find_connected_components(
            shingle_sets, [pair[:2] for pair in expected_similar_pairs(shingle_sets)]
        ).items()
        if key != canonical_key
    }
    retained_lines = {
        doc_id: [
            line for i, line in enumerate(lines) if (doc_id, i) not in duplicate_keys
        ]
        for doc_id, lines in lines_by_doc.items()
    }
    return [
        (doc_id, len(lines_by_doc[doc_id]) - len(lines), "".join(lines))
        for doc_id, lines in retained_lines.items()
    ]


def test_tuned_lsh_banding_meets_target_recall_at_threshold():
    banding = LshBanding.tuned(0.75, 0.99)
    assert (
        banding == LshBanding(17, 5)
        and banding.recall(0.75) > 0.99
        and banding.recall(0.3) < 0.05
    )
    full_shingles, prefix_shingles = (
        ShingleSets.of_texts(
            pa.array([generate_text(n_words, seed) for seed in range(3000)]), 5
        )
        for n_words in (44, 34)
    )
    assert (
        np.mean(
            (banding.keys(full_shingles) == banding.keys(prefix_shingles)).any(axis=1)
        )
        > 0.985
    )


def test_deduplication_matches_brute_force_for_small_and_skewed_buckets(
    spark, configure
):
    configure({"spark.pricevault.hotGroupRows": "20"})
    words = generate_text(200, 41).split()
    texts = [
        *(
            f"short line\n{apply_random_edits(generate_text(90, 40), seed % 5, seed)}\n{generate_text(35, 100 + seed)}"
            for seed in range(80)
        ),
        *(" ".join(words[start : start + 80]) for start in range(120, 0, -6)),
        *(
            apply_random_edits(generate_text(60, 50 + seed // 2), seed % 2, seed) + "\n"
            for seed in range(20)
        ),
        f"{generate_text(30, 42)}\n{generate_text(29, 43)}\n{generate_text(29, 43)}\n{generate_text(30, 42)}",
    ]
    docs = make_edge_case_docs() + [(1000 - i, text) for i, text in enumerate(texts)]
    result = remove_similar_paragraphs(
        create_docs_df(spark, docs), recall=0.9999, pasted_passages=False
    )
    assert_same_rows(
        result.select("doc_id", "n_paragraphs_removed", "text"),
        deduplicate_paragraphs(docs),
    )


def test_keeps_only_first_occurrence_of_duplicated_passage(spark):
    passage = generate_text(45, 44)
    docs = [
        (
            seed,
            f"{generate_text(70 + seed, seed)} {passage} {generate_text(90, 500 + seed)}",
        )
        for seed in range(100, 130)
    ]
    cleaned_texts = dict(
        collect_rows(
            remove_similar_paragraphs(
                create_docs_df(spark, [*docs, (1, None), (2, "é")])
            ),
            "doc_id",
            "text",
        )
    )
    assert [cleaned_texts.pop(doc_id) for doc_id in (1, 2, 100)] == [
        "",
        "é",
        docs[0][1],
    ]
    for seed, text in cleaned_texts.items():
        assert text.startswith(generate_text(70 + seed, seed)) and text.endswith(
            generate_text(90, 500 + seed)
        )
        assert len(split_words(text)) <= 70 + seed + 15 + 90


def test_removes_only_duplicate_content_from_sample(spark, sample_dir):
    docs = read_docs(sample_dir)
    actual = {
        row.doc_id: row
        for row in queries.repeated_paragraphs(spark, sample_dir).collect()
    }
    expected = deduplicate_paragraphs(docs)
    assert all(
        actual[doc_id].n_paragraphs_removed <= count for doc_id, count, _ in expected
    )
    assert sum(row.n_paragraphs_removed for row in actual.values()) >= 0.99 * sum(
        row[1] for row in expected
    )

    seen = set()
    docs_with_repeats = {30: set(), 45: set()}
    for doc_id, words in (
        (doc_id, split_words(lowered(text)))
        for doc_id, text in index_by_id(docs).items()
    ):
        for size, start in (
            (size, start)
            for size in docs_with_repeats
            for start in range(len(words) - size + 1)
        ):
            if (ngram_hash := hash(tuple(words[start : start + size]))) in seen:
                docs_with_repeats[size].add(doc_id)
            seen.add(ngram_hash)
    changed_ids = {doc_id for doc_id, row in actual.items() if row.n_removed}
    assert (
        docs_with_repeats[45]
        <= changed_ids
        <= docs_with_repeats[30] | {doc_id for doc_id, count, _ in expected if count}
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_paragraphs(create_docs_df(spark, [])).collect() == []
