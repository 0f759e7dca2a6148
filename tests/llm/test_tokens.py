from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from pricevault.llm import queries
from pricevault.llm.lengths import length_histogram, length_quantiles, truncation_costs
from pricevault.llm.tokens import Encoder, Vocabulary
from tests.llm.corpora import (
    encode_texts,
    create_docs_df,
    make_edge_case_docs,
    read_docs,
)
from tests.support import assert_same_rows

FRAGMENTS = [*" \n\t\r.,'aZs1é漢́ 　 \x85\x1cΣ😀", "  ", "'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    min_size=50,
    max_size=80,
)


def encode_per_text(encoder: Encoder, texts: list) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_per_word_encoding_matches_full_text_encoding(spark, name, special_as_text):
    vocabulary = Vocabulary(Vocabulary.named(name).path, 1, special_as_text)
    encoder = Encoder(spark, vocabulary)

    @given(TEXTS)
    @example(["\n\n", ".", "a\n\n<|endoftext|>", "", "a  ", "b"])
    @settings(max_examples=6, deadline=None, database=None)
    def assert_encodings_match(texts):
        assert encode_per_text(encoder, texts) == encode_texts(vocabulary, texts)

    assert_encodings_match()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(Vocabulary.named(queries.BYTE_TOKENIZER).path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    vocabulary = Vocabulary(str(tmp_path / "prefixed.json"))
    texts = ["one, two.\nthree", "", None, "four"]
    assert encode_per_text(Encoder(spark, vocabulary), texts) == encode_texts(
        vocabulary, texts
    )


def expected_histogram(lengths: list[int]) -> list[tuple]:
    return [
        (
            length,
            count,
            max((other for other in lengths if other < length), default=-1),
            sum(other >= length for other in lengths),
            sum(other for other in lengths if other >= length),
            len(lengths),
            sum(lengths),
            sum(other <= length for other in lengths) / len(lengths),
            sum(min(other, length) for other in lengths),
        )
        for length, count in Counter(lengths).items()
    ]


def sorted_token_counts(docs) -> list[int]:
    return sorted(
        map(
            len,
            encode_texts(
                Vocabulary.named(queries.BYTE_TOKENIZER), [text for _, text in docs]
            ),
        )
    )


def test_sample_histogram_matches_reference(spark, sample_dir):
    assert_same_rows(
        queries.token_length_histogram(spark, sample_dir),
        expected_histogram(sorted_token_counts(read_docs(sample_dir))),
    )


def test_histogram_quantiles_and_truncation_costs_on_edge_cases(spark, configure):
    configure({"spark.pricevault.hotGroupRows": "3"})
    lengths = sorted_token_counts(make_edge_case_docs())
    histogram_df = length_histogram(
        create_docs_df(spark, make_edge_case_docs()),
        Vocabulary.named(queries.BYTE_TOKENIZER),
    )
    assert_same_rows(histogram_df, expected_histogram(lengths))

    probabilities = [0.0, 0.1, 0.5, 0.9, 1.0]
    ranks = [max(math.ceil(Fraction(str(p)) * len(lengths)), 1) for p in probabilities]
    assert_same_rows(
        length_quantiles(histogram_df, probabilities),
        [(p, lengths[rank - 1]) for p, rank in zip(probabilities, ranks)],
    )

    limits = sorted({0, 1, 2, 2048, *lengths, lengths[-1] + 1})
    dropped_token_counts = [
        sum(max(length - limit, 0) for length in lengths) for limit in limits
    ]
    expected_costs = [
        (limit, sum(n > limit for n in lengths), n_dropped, sum(lengths) - n_dropped)
        for limit, n_dropped in zip(limits, dropped_token_counts)
    ]
    assert_same_rows(truncation_costs(histogram_df, limits), expected_costs)


def test_empty_input_returns_empty_histogram(spark):
    assert (
        length_histogram(
            create_docs_df(spark, []), Vocabulary.named(queries.BYTE_TOKENIZER)
        ).collect()
        == []
    )
