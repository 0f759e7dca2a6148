from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricevault.llm import queries
from pricevault.llm.packing import best_fit_decreasing, pack_documents
from pricevault.llm.tokens import Vocabulary
from tests.llm.corpora import (
    encode_texts,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    read_docs,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.named(queries.WORD_TOKENIZER, end_id=1)


def expected_chunks(vocabulary: Vocabulary, docs, capacity: int) -> list[tuple]:
    return [
        (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
        for (doc_id, _), token_ids in zip(
            docs, encode_texts(vocabulary, [text for _, text in docs])
        )
        for start in range(0, len(token_ids), capacity)
        for chunk in [np.array(token_ids[start : start + capacity], "<u4")]
    ]


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=60)
        )
    )
)
@settings(deadline=None, database=None)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, lengths = case
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads.remove(max(candidate_loads))
        bin_loads.append(max(candidate_loads, default=0) + length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(np.bincount(bin_ids, lengths).tolist()) == sorted(bin_loads)


def test_sample_packing_preserves_all_tokens_with_little_padding(
    spark, sample_dir, vocabulary
):
    chunks = collect_rows(queries.sequence_pieces(spark, sample_dir))
    assert_same_rows(
        [chunk[:5] for chunk in chunks],
        expected_chunks(vocabulary, read_docs(sample_dir), 2048),
    )
    sequence_lengths = Counter()
    for _, _, length, _, _, sequence_id, offset in sorted(
        chunks, key=lambda chunk: chunk[5:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)


def test_packing_is_independent_of_partitioning_with_edge_cases_and_skew(
    spark, vocabulary
):
    docs = make_edge_case_docs() + [(77, generate_text(40, 7))] * 700
    sequences, repartitioned_sequences = (
        pack_documents(
            create_docs_df(spark, docs, n_partitions),
            vocabulary,
            100,
            pad_id=9,
            shard_bytes=90_000,
        ).collect()
        for n_partitions in (1, 5)
    )
    assert sorted(sequences) == sorted(repartitioned_sequences)
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    actual = []
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert token_ids[sequence.n_tokens :].tolist() == [9] * (
            100 - sum(chunk.length for chunk in sequence.pieces)
        )
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            actual.append(
                (
                    doc_id,
                    start,
                    length,
                    zlib.crc32(token_ids[offset : offset + length]),
                    doc_tokens,
                )
            )
    assert_same_rows(actual, expected_chunks(vocabulary, docs, 100))


def test_input_without_tokens_returns_no_sequences(spark, vocabulary):
    assert pack_documents(create_docs_df(spark, []), vocabulary).collect() == []
    assert (
        pack_documents(
            create_docs_df(spark, [(1, None), (2, "")]), Vocabulary(vocabulary.path)
        ).collect()
        == []
    )
