from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricevault.llm import queries
from pricevault.llm.repeats import RepeatIndex, remove_repeats
from pricevault.llm.suffix_array import maximal_repeats
from tests.llm.corpora import (
    index_by_id,
    apply_random_edits,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    read_docs,
)
from tests.support import assert_same_rows, collect_rows


def deduplicated(docs, min_length: int = 100) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, data in (
        (doc_id, text.encode()) for doc_id, text in index_by_id(docs).items()
    ):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                retained_bytes,
            )
        )
    return rows


@given(
    st.lists(st.text("ab\0", max_size=24).map(str.encode), max_size=5),
    st.integers(1, 10),
)
@settings(max_examples=200, deadline=None, database=None)
def test_finds_all_occurrences_of_every_maximal_repeat(strings, min_length):
    substring_index = defaultdict(list)
    for string_id, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + min_length, len(string) + 1):
                substring_index[string[start:end]].append(
                    (string_id, start, string[start - 1 : start], string[end : end + 1])
                )
    expected = [
        (len(substring), [occurrence[:2] for occurrence in occurrences])
        for substring, occurrences in substring_index.items()
        if all(
            len({occurrence[side] or occurrence[:2] for occurrence in occurrences}) > 1
            for side in (2, 3)
        )
    ]
    repeats = maximal_repeats(strings, min_length)
    members = list(zip(repeats.strings.tolist(), repeats.offsets.tolist()))
    groups = [
        sorted(members[start:end])
        for start, end in zip(repeats.bounds, repeats.bounds[1:])
    ]
    assert sorted(zip(repeats.lengths.tolist(), groups)) == sorted(expected)


def test_sample_repeats_match_reference(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in deduplicated(
            read_docs(sample_dir)
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("size", "bucket_stretches"), [(100, 20_000), (100, 5), (11, 40), (1, 20_000)]
)
def test_deduplicates_edge_case_periodic_and_borderline_texts(
    spark, size, bucket_stretches
):
    rng = random.Random(size)
    line = "".join(random.Random(1).choices("abcdefgh", k=101))
    texts = [
        *(
            apply_random_edits(generate_text(150, 30), seed % 5, seed)
            for seed in range(40)
        ),
        *(f"{i}{line[:length]}{i}" for i, length in enumerate([99, 99, 100, 101, 100])),
        *(
            (f"{period}{line}"[:period] * 200)[: size + period + period % 3 - 1]
            for period in range(1, 70)
        ),
        *("".join(rng.choices("aé", [9, 1], k=rng.randint(0, 400))) for _ in range(40)),
        "z" * 70_000,
    ]
    docs = make_edge_case_docs() + [(1000 - i, text) for i, text in enumerate(texts)]
    result = RepeatIndex(
        create_docs_df(spark, docs), size, bucket_stretches
    ).deduplicated()
    actual = [
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept))
        for row in result.collect()
    ]
    assert_same_rows(actual, deduplicated(docs, size))


def test_groups_list_all_occurrences_of_maximal_repeats(spark):
    passage = generate_text(200, 31)
    other_passage = generate_text(90, 32)
    docs = [
        (5, f"1{passage}2"),
        (3, f"é3{passage}4{passage}"),
        (4, f"{passage}5{other_passage}"),
        (9, f"6{other_passage}7"),
    ]
    size = len(passage.encode())
    other_size = len(other_passage.encode())
    expected = [
        (3, 3, size, 4, *occurrence)
        for occurrence in [(3, 3), (3, size + 4), (4, 0), (5, 1)]
    ]
    expected += [
        (4, size + 1, other_size, 2, *occurrence)
        for occurrence in [(4, size + 1), (9, 1)]
    ]
    assert_same_rows(RepeatIndex(create_docs_df(spark, docs)).groups(), expected)


def test_handles_empty_input_and_null_text(spark):
    assert remove_repeats(create_docs_df(spark, [])).collect() == []
    assert collect_rows(remove_repeats(create_docs_df(spark, [(1, None)]))) == [
        (1, 0, [], b"")
    ]
