"""Detect and redact secrets with a trigram index, using only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. The postings for those trigrams determine
which rules could match a document, and only those regexes are evaluated on it. Rules with no
required trigram are evaluated on every document.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricevault.llm.corpus import join_findings, deduplicate_by_id, select_texts
from pricevault.llm.spans import merged_spans, running_sums, replace_spans
from pricevault.llm.trigram_queries import (
    ANY_TEXT,
    AllOf,
    Query,
    trigram_query,
    trigrams_in,
)


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that reports the leftmost, non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match is reported only if capture group ``group``
    has at least ``min_chars`` characters. The reported span covers the whole match.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


# Assignments to credential-like names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats for private keys, JWTs and common service tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,40}-----)?",
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    Rule("bearer", r"(?i)\bbearer [A-Za-z0-9._~+/-]{24,}=*"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


def trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build ``(trigram, doc_id)`` postings for all printable ASCII trigrams, lowercased.

    To reuse the index across scans, store it sorted by trigram. For a single scan, pass ``trigrams``
    to index only those that are needed. Null and very short texts produce no postings.
    """
    pattern = (
        "(?=([ -~]{3}))" if trigrams is None else _overlapping_trigram_pattern(trigrams)
    )
    matches = F.array_distinct(F.regexp_extract_all("text", F.lit(pattern), 1))
    return select_texts(docs).select(
        F.explode(F.array_distinct(F.transform(matches, F.lower))).alias("trigram"),
        "doc_id",
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each ``doc_id`` with its ``secrets``, an array of ``(start, end, kind)`` sorted by start, then rule.

    Spans are half-open code point ranges, and spans from different rules may overlap. ``index`` is an
    optional precomputed ``trigram_index`` of the same documents. Null text is treated as empty and has
    no secrets. See ``deduplicate_by_id`` for null and duplicate ids. Empty input produces no rows.
    """
    return _with_secrets(deduplicate_by_id(select_texts(docs)), rules, index).select(
        "doc_id", "secrets"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    mask: str = "[REDACTED]",
    index: DataFrame | None = None,
) -> DataFrame:
    """Replace each merged span of secrets with ``mask``, preserving all other columns. Null text stays null."""
    scanned = _with_secrets(deduplicate_by_id(docs), rules, index)
    with_spans = scanned.select("row", merged_spans(F.col("secrets")).alias("cuts"))
    redacted = replace_spans(F.col("row.text"), F.col("cuts"), mask)
    return with_spans.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def _overlapping_trigram_pattern(trigrams: Collection[str]) -> str:
    """Build a case-insensitive regex that captures every occurrence of ``trigrams`` in group 1.

    It consumes one character and captures in a lookbehind, because Java scans fastest when a pattern
    starts with a character class.
    """
    if not trigrams:
        return "((?!))"
    first, second, third = (
        _case_insensitive_class({trigram[i] for trigram in trigrams}) for i in range(3)
    )
    return f"{first}(?={second}{third})(?<=(?=({_trie_pattern(trigrams)})){first})"


def _trie_pattern(strings: Collection[str]) -> str:
    """Build a regex alternation of equal-length strings with common prefixes factored out."""
    if len(min(strings)) == 1:
        return _case_insensitive_class(strings)
    branches = groupby(sorted(strings), operator.itemgetter(0))
    return f"(?:{'|'.join(_case_insensitive_class(prefix) + _trie_pattern([s[1:] for s in group]) for prefix, group in branches)})"


def _case_insensitive_class(characters: Collection[str]) -> str:
    codes = sorted(
        {
            ord(variant)
            for character in characters
            for variant in (character.lower(), character.upper())
        }
    )
    return "[" + "".join(f"\\x{code:02x}" for code in codes) + "]"


def _query_to_predicate(query: Query, trigrams: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(trigrams, query)
    terms = [
        _query_to_predicate(term, trigrams)
        for term in sorted(query.terms, key=lambda term: sorted(trigrams_in(term)))
    ]
    return (
        reduce(operator.and_, terms, F.lit(True))
        if isinstance(query, AllOf)
        else reduce(operator.or_, terms)
    )


def _find_candidates(
    docs: DataFrame, queries: Sequence[Query], index: DataFrame | None
) -> DataFrame:
    """Return documents whose postings satisfy at least one query, with the indices of the ``rules`` to evaluate."""
    query_trigrams = sorted(set().union(*map(trigrams_in, queries)))
    postings = (
        trigram_index(docs, query_trigrams)
        if index is None
        else index.filter(F.col("trigram").isin(query_trigrams))
    )
    doc_trigrams = postings.groupBy("doc_id").agg(
        F.collect_set("trigram").alias("held")
    )
    candidate_rules = [
        F.when(_query_to_predicate(query, F.col("held")), i)
        for i, query in enumerate(queries)
        if query != ANY_TEXT
    ]
    rule_indices = F.array_compact(F.array(*candidate_rules)).cast("array<int>")
    return doc_trigrams.select("doc_id", rule_indices.alias("rules")).filter(
        "size(rules) > 0"
    )


def _with_secrets(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    if not rules:
        raise ValueError("a scan needs at least one rule")
    queries = [trigram_query(rule.pattern) for rule in rules]
    joined = join_findings(
        docs.selectExpr("doc_id", "struct(*) AS row"),
        _find_candidates(docs, queries, index),
        "left",
    )
    text, rule_spans = F.col("row.text"), []
    for rule_index, (rule, query) in enumerate(zip(rules, queries)):
        is_candidate = (
            F.lit(True)
            if query == ANY_TEXT
            else F.coalesce(F.array_contains("rules", rule_index), F.lit(False))
        )
        rule_spans.append(
            F.when(
                is_candidate & text.rlike(rule.pattern),
                _find_rule_spans(text, rule, rule_index),
            )
        )
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans))))
    return joined.select(
        "doc_id",
        "row",
        F.transform(sorted_spans, lambda span: span.dropFields("rule")).alias(
            "secrets"
        ),
    )


def _find_rule_spans(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return a rule's match spans. Spark doesn't expose match offsets, so they are summed from match and gap lengths."""
    pattern = F.lit(rule.pattern)
    match_lengths = F.transform(F.regexp_extract_all(text, pattern, 0), F.length)
    group_lengths = F.transform(
        F.regexp_extract_all(text, pattern, rule.group), F.length
    )
    deltas = F.zip_with(
        F.split(text, pattern),
        match_lengths,
        lambda gap, length: F.length(gap) + length,
    )
    matches = F.arrays_zip(
        running_sums(deltas).alias("end"),
        match_lengths.alias("length"),
        group_lengths.alias("checked"),
    )
    return F.transform(
        F.filter(matches, lambda match: match["checked"] >= rule.min_chars),
        lambda match: F.struct(
            (match["end"] - match["length"]).alias("start"),
            F.lit(rule_index).alias("rule"),
            match["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
        ),
    )
