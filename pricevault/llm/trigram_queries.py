"""Extract the trigrams that a text must contain to match a regular expression.

A query may produce false positives, but never false negatives. Unsupported regex constructs add
no constraints. Trigrams are lowercase printable ASCII, so one index serves both case-sensitive
and case-insensitive patterns.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of alternative strings to enumerate for one segment of a pattern.
_MAX_STRINGS = 12


@dataclass(frozen=True)
class AllOf:
    terms: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    terms: frozenset[Query]


Query = str | AllOf | AnyOf

ANY_TEXT = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Return the query for a Java regex, or ``ANY_TEXT`` if it requires no trigram or uses Java-only syntax."""
    nested_class = re.search(r"\[\^?\]?[^\]]*\[", re.sub(r"\\.", "_", pattern))
    with warnings.catch_warnings(action="error"):
        try:
            parsed = syntax.parse(pattern)
        except (re.error, FutureWarning):
            return ANY_TEXT
    # In Java, flag u lets ASCII letters match some non-ASCII ones, and flag x ignores more whitespace than in Python.
    unsupported_flags = re.search(r"\(\?[a-z]*[ux]", pattern)
    return (
        ANY_TEXT
        if nested_class or unsupported_flags
        else _to_query(_analyze_sequence(parsed))
    )


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(
        term
        for query in queries
        for term in (query.terms if isinstance(query, AllOf) else [query])
    )
    return next(iter(terms)) if len(terms) == 1 else AllOf(terms)


def _any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    if ANY_TEXT in terms:
        return ANY_TEXT
    return next(iter(terms)) if len(terms) == 1 else AnyOf(terms)


def _to_query(known: set[str] | Query) -> Query:
    """Convert the set of all strings a subpattern matches to a query. An existing query is returned unchanged."""
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in known
    )


def _concatenate(parts: Iterable[set[str] | Query]) -> set[str] | Query:
    constraints, strings = [], {""}
    for part in parts:
        if not isinstance(part, set):
            constraints, strings = [*constraints, _to_query(strings), part], {""}
        elif len(strings) * len(part) > _MAX_STRINGS:
            constraints, strings = [*constraints, _to_query(strings)], part
        else:
            strings = {left + right for left in strings for right in part}
    return _all_of([*constraints, _to_query(strings)]) if constraints else strings


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    return _concatenate(_analyze_node(*node) for node in nodes)


def _analyze_char_class(code_points: Iterable[int]) -> set[str] | Query:
    characters = set(map(chr, code_points))
    if not all(" " <= character <= "~" for character in characters):
        return ANY_TEXT
    lowercased = {character.lower() for character in characters}
    return lowercased if len(lowercased) <= _MAX_STRINGS else ANY_TEXT


def _analyze_node(opcode, value) -> set[str] | Query:
    if opcode is syntax.LITERAL:
        return _analyze_char_class([value])
    if opcode is syntax.IN and all(
        member_op in (syntax.LITERAL, syntax.RANGE) for member_op, _ in value
    ):
        char_ranges = [
            codes if member_op is syntax.RANGE else (codes, codes)
            for member_op, codes in value
        ]
        return _analyze_char_class(
            code for low, high in char_ranges for code in range(low, high + 1)
        )
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in value[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return _any_of(map(_to_query, branches))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats = value[0]
        max_repeats = value[1]
        body = _analyze_sequence(value[2])
        if (min_repeats, max_repeats) == (0, 1) and isinstance(body, set):
            return body | {""}
        unroll_count = min(min_repeats, 3)
        return _concatenate(
            [body] * unroll_count + [ANY_TEXT] * (max_repeats > unroll_count)
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    return ANY_TEXT
