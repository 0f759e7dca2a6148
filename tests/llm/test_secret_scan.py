"""All keys, tokens and passwords in this module are fake test data."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricevault.llm import queries
from pricevault.llm.secret_scan import (
    RULES,
    Rule,
    find_secrets,
    redact_secrets,
    trigram_index,
)
from pricevault.llm.trigram_queries import ANY_TEXT, AllOf, trigram_query
from tests.llm.corpora import (
    index_by_id,
    create_docs_df,
    lowered,
    make_edge_case_docs,
    read_docs,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef01234567"
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
DOCS_WITH_SECRETS = [
    (
        20,
        f'😀 é PassWord = "hunter22" and {ACCESS_KEY}, {ACCESS_KEY[:-1]} {ACCESS_KEY.lower()}',
    ),
    (21, f"token={HEX} {HEX[1:]} {HEX.upper()}"),
    (
        22,
        "token: token: abcdef, apikey:short, API_KEY':'abcdef' toKen=abcdefg ſecret=abcdefg toKen=abcdefg",
    ),
    (23, f"é{HEX} " * 3000),
    (24, "assess the word, pass the sword"),
]


def expected_base_report(doc_id: int, text: str) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in lowered(text)
    return (all if isinstance(query, AllOf) else any)(
        matches_query(term, text) for term in query.terms
    )


def test_scans_sample_without_python_udfs(spark, sample_dir):
    result = queries.secret_spans(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))
    assert_same_rows(
        result, [expected_base_report(*doc) for doc in read_docs(sample_dir)]
    )


def test_edge_cases_and_borderline_secrets_match_reference(spark, tmp_path):
    docs = make_edge_case_docs() + DOCS_WITH_SECRETS
    create_docs_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.secret_spans(spark, str(tmp_path)),
        [expected_base_report(*doc) for doc in index_by_id(docs).items()],
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    auth_tokens = (
        f"ghp_{'Z' * 36} xoxb-{'Z' * 12} Bearer {'Z' * 30} eyJ{'Z' * 9}.eyJ{'Z' * 9}.Z"
    )
    docs_df = create_docs_df(
        spark,
        [
            (1, f"é token={HEX}, 😀 {ACCESS_KEY}"),
            (2, None),
            (3, "clean"),
            (4, f"{private_key}!"),
            (5, auth_tokens),
        ],
    )
    redacted_df = redact_secrets(docs_df, mask="#")
    assert redacted_df.columns == docs_df.columns
    expected = [(1, "é #, 😀 #"), (2, None), (3, "clean"), (4, "#!"), (5, "# # # #")]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)


def test_precomputed_trigram_index_selects_candidate_documents(spark):
    docs_df = create_docs_df(
        spark, [(1, f"{ACCESS_KEY} {HEX}"), (2, f"{ACCESS_KEY} {HEX}"), (3, "AbAbé")]
    )
    index_df = trigram_index(docs_df)
    assert_same_rows(index_df.where("doc_id = 3"), [("aba", 3), ("bab", 3)])
    result = find_secrets(docs_df, index=index_df.where("doc_id <> 2")).selectExpr(
        "doc_id", "secrets.kind"
    )
    assert_same_rows(result, [(1, ["access", "hex"]), (2, ["hex"]), (3, [])])


def test_handles_rule_without_trigrams_and_empty_input(spark):
    assert collect_rows(
        find_secrets(create_docs_df(spark, [(1, "a 1234")]), [Rule("pin", r"\d{4}")])
    ) == [(1, [(2, 6, "pin")])]
    assert find_secrets(create_docs_df(spark, [])).collect() == []


def test_only_hex_rule_requires_full_scan():
    assert [rule.kind for rule in RULES if trigram_query(rule.pattern) == ANY_TEXT] == [
        "hex"
    ]
    assert not matches_query(trigram_query(RULES[0].pattern), "the secre tok api key")


@pytest.mark.parametrize(
    "pattern",
    [r"abc\p{L}", "[a[bc]]def", "[a-z&&b]def", "(?iu)secret", "abc|d", "(abc)?"],
)
def test_unsupported_syntax_and_optional_parts_require_no_trigrams(pattern):
    assert trigram_query(pattern) == ANY_TEXT


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "ab", "abc", "é", "[ab]", "[^a]", "[a-c]", ".", r"\d"]),
    lambda subpattern: st.one_of(
        st.lists(subpattern, min_size=2, max_size=4).map("".join),
        st.lists(subpattern, min_size=2, max_size=3).map(
            lambda alternatives: f"({'|'.join(alternatives)})"
        ),
        st.tuples(
            subpattern, st.sampled_from(["?", "{0,2}", "{1,2}", "{2}", "{4}"])
        ).map(lambda pair: "(?:%s)%s" % pair),
    ),
    max_leaves=8,
)


@given(PATTERNS, st.data())
@settings(max_examples=150, deadline=None, database=None)
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        trigram_query(pattern), data.draw(st.from_regex(pattern, fullmatch=True))
    )
