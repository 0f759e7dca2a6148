from __future__ import annotations

import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest

from pricevault.llm import queries
from pricevault.llm.token_codes import CHUNK_BITS, TokenShard, encode_shard
from pricevault.llm.token_files import TokenFiles, open_shard, write_tokens
from pricevault.llm.tokens import Vocabulary
from tests.llm.corpora import (
    encode_texts,
    create_docs_df,
    make_edge_case_docs,
    read_docs,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.named(queries.BYTE_TOKENIZER, end_id=0)


def stored(vocabulary: Vocabulary, docs) -> list[tuple]:
    docs = sorted(docs, key=lambda doc: (doc[0] is not None, doc[0] or 0, doc[1] or ""))
    encoded_docs = encode_texts(vocabulary, [text for _, text in docs])
    return [
        (doc[0], start, len(token_ids), token_ids)
        for doc, start, token_ids in zip(
            docs, accumulate(map(len, encoded_docs), initial=0), encoded_docs
        )
    ]


@pytest.mark.parametrize(
    "chunk_bits", [CHUNK_BITS, (8, 8, 8, 8), (1, 2, 4, 1, 8, 8, 8)]
)
@pytest.mark.parametrize("count", [0, 1, 63, 64, 256, 257, 5000])
def test_shard_supports_random_access_and_range_reads(chunk_bits, count):
    rng = np.random.default_rng(count)
    token_ids = (rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)).astype(
        np.uint32
    )
    shard = TokenShard(
        b"".join(
            encode_shard(pa.array([7]), token_ids, np.array([0, count]), chunk_bits)
        )
    )
    positions = rng.permutation(count)
    assert shard.take(positions).tolist() == token_ids[positions].tolist()
    for start, end in np.sort(rng.integers(0, count + 1, (30, 2))).tolist():
        assert shard.read(start, end).tolist() == token_ids[start:end].tolist()
    with pytest.raises(IndexError):
        shard.take([count])


def test_rejects_invalid_header_and_truncated_file():
    content = b"".join(
        encode_shard(pa.array([7]), np.arange(999, dtype=np.uint32), np.array([0, 999]))
    )
    # Both inputs are intentionally corrupted.
    for corrupted in (b"x" + content[1:], content[:-64]):
        with pytest.raises(ValueError):
            TokenShard(corrupted)


def test_sample_checksums_match_reference(spark, sample_dir, vocabulary):
    expected = [
        (*doc[:3], zlib.crc32(np.array(doc[3], "<u4")))
        for doc in stored(vocabulary, read_docs(sample_dir))
    ]
    assert_same_rows(queries.token_file_checksums(spark, sample_dir), expected)


def test_edge_cases_round_trip_across_multiple_shards(spark, tmp_path, vocabulary):
    output_dir = tmp_path / "with space"
    expected = stored(vocabulary, make_edge_case_docs())
    token_files = write_tokens(
        create_docs_df(spark, make_edge_case_docs()),
        vocabulary,
        str(output_dir),
        shard_bytes=600,
    )
    # Simulate a partial file left by a failed task attempt.
    (output_dir / "tokens-0000000-0000-lost.dac").write_bytes(b"half")
    assert token_files.manifest.count() > 4
    assert_same_rows(TokenFiles(spark, str(output_dir)).documents(), expected)

    token_stream = list(chain.from_iterable(doc[3] for doc in expected))
    valid_positions = [*range(0, len(token_stream), 997), len(token_stream) - 1]
    positions_df = spark.createDataFrame(
        [
            (position,)
            for position in [*valid_positions, 0, None, -1, len(token_stream)]
        ],
        "position long",
    )
    assert_same_rows(
        token_files.tokens_at(positions_df),
        [(position, token_stream[position]) for position in set(valid_positions)],
    )

    filename, n_bytes, n_tokens = collect_rows(
        token_files.manifest.orderBy("n_tokens"), "file", "n_bytes", "n_tokens"
    )[-1]
    shard = open_shard(str(output_dir / filename))
    assert shard.document(shard.doc_ids.to_pylist().index(6)).tolist() == next(
        doc[3] for doc in expected if doc[0] == 6
    )
    assert n_bytes < 2 * n_tokens


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(
    spark, tmp_path, vocabulary
):
    assert (
        write_tokens(create_docs_df(spark, []), vocabulary, str(tmp_path))
        .checksums()
        .collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_tokens(create_docs_df(spark, []), vocabulary, str(tmp_path))
