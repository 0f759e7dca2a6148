from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from pricevault.llm import queries
from pricevault.llm.jaccard import (
    JaccardJoin,
    Similarity,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tests.llm.corpora import (
    index_by_id,
    apply_random_edits,
    create_docs_df,
    find_connected_components,
    make_edge_case_docs,
    generate_text,
    read_docs,
    build_shingles,
)
from tests.support import assert_same_rows


def expected_similar_pairs(shingle_sets: dict, threshold_pct: int = 75) -> list[tuple]:
    inverted_index = defaultdict(list)
    for doc_id, shingles in sorted(shingle_sets.items()):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    candidates = [
        (a, b, overlap, len(shingle_sets[a]), len(shingle_sets[b]))
        for (a, b), overlap in overlaps.items()
    ]
    return [
        row
        for row in candidates
        if 100 * row[2] >= threshold_pct * (row[3] + row[4] - row[2])
    ]


def expected_components(
    docs, threshold_pct: int = 75, shingle_size: int = 5
) -> list[tuple]:
    shingle_sets = {
        doc_id: build_shingles(text, shingle_size)
        for doc_id, text in index_by_id(docs).items()
    }
    component_ids = find_connected_components(
        shingle_sets,
        [pair[:2] for pair in expected_similar_pairs(shingle_sets, threshold_pct)],
    )
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def make_near_duplicate_docs() -> list:
    """Build a test corpus for near-duplicate detection.

    Includes edge cases, exact duplicates, near duplicates around the threshold, a long chain of
    overlapping documents, a shared passage and a pair with exactly 75% Jaccard similarity.
    """
    base_text = generate_text(120, 20)
    words = generate_text(400, 21).split()
    texts = [
        *[base_text] * 40,
        *(apply_random_edits(base_text, seed % 7, seed) for seed in range(150)),
        *(" ".join(words[start : start + 80]) for start in range(300, 0, -8)),
        *(
            f"{generate_text(20 + seed, seed)} {generate_text(50, 22)}"
            for seed in range(30, 70)
        ),
        *(generate_text(n_words, 23) for n_words in (44, 34, 26)),
    ]
    return make_edge_case_docs() + [
        (100 + i * 37 % 1009, text) for i, text in enumerate(texts)
    ]


def test_sample_components_match_reference(spark, sample_dir):
    assert_same_rows(
        queries.near_copy_components(spark, sample_dir),
        expected_components(read_docs(sample_dir)),
    )


@pytest.mark.parametrize(
    ("percent", "words", "hot_rows"), [(75, 5, 250_000), (75, 5, 10), (50, 2, 30)]
)
def test_components_and_links_match_brute_force(
    spark, configure, percent, words, hot_rows
):
    configure({"spark.pricevault.hotGroupRows": str(hot_rows)})
    docs = make_near_duplicate_docs()
    join = JaccardJoin(create_docs_df(spark, docs), Similarity(percent, words))
    assert_same_rows(join.components(), expected_components(docs, percent, words))

    shingle_sets = {
        doc_id: build_shingles(text, words)
        for doc_id, text in index_by_id(docs).items()
    }
    canonical_ids = {}
    members = [
        (
            doc_id,
            len(shingles),
            canonical_ids.setdefault(shingles, doc_id) if shingles else doc_id,
        )
        for doc_id, shingles in shingle_sets.items()
    ]
    assert_same_rows(join.membership(), members)
    assert_same_rows(
        join.links(),
        expected_similar_pairs(
            {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, percent
        ),
    )


def test_link_counts_match_brute_force(spark, configure):
    configure({"spark.pricevault.hotGroupRows": "30"})
    shingle_sets = {
        doc_id: build_shingles(text, 5)
        for doc_id, text in index_by_id(make_near_duplicate_docs()).items()
    }
    degrees = Counter(
        node for pair in expected_similar_pairs(shingle_sets) for node in pair[:2]
    )
    expected = [
        (doc_id, len(shingles), degrees[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]
    assert_same_rows(
        JaccardJoin(create_docs_df(spark, make_near_duplicate_docs())).link_counts(),
        expected,
    )


def test_spanning_links_connect_large_cluster_with_few_edges(spark):
    docs = [
        (seed, apply_random_edits(generate_text(200, 24), 1, seed))
        for seed in range(1500)
    ]
    edges = [
        tuple(edge)
        for edge in JaccardJoin(create_docs_df(spark, docs)).spanning_links().collect()
    ]
    assert len(edges) < 2 * len(docs)
    assert set(
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).values()
    ) == {0}


def test_candidate_pairs_stay_bounded_when_docs_do_not_match_group_leader(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(join, pairs):
        candidate_counts.append(pairs.count())
        return original_verify(join, pairs)

    def make_variant(doc_id: int, positions: list[int]) -> str:
        return " ".join(
            f"own{doc_id}" if i in positions else f"word{i}" for i in range(64)
        )

    # Synthetic text with one or two words replaced. A variant with two replacements only matches
    # variants that share one of its replaced positions.
    positions = range(4, 60, 5)
    edits = (
        [[i] for i in positions] * 50
        + [list(pair) for pair in combinations(positions, 2)] * 6
        + [[4, 24, 44]] * 4
    )
    docs = [
        (doc_id, f"{make_variant(doc_id, edit_positions)} {generate_text(16, 25)}")
        for doc_id, edit_positions in enumerate(edits)
    ]
    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    assert_same_rows(
        find_near_duplicate_components(create_docs_df(spark, docs)),
        [(doc_id, 76, doc_id if doc_id >= 996 else 0) for doc_id in range(1000)],
    )
    assert sum(candidate_counts) < 50 * len(docs)


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = create_docs_df(spark, make_edge_case_docs())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [
            row[:1]
            for row in expected_components(make_edge_case_docs())
            if row[0] == row[2]
        ],
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicate_components(create_docs_df(spark, [])).collect() == []
