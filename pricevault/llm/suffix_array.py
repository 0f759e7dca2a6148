"""Find maximal repeats in a set of strings using the LCP interval tree of an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from pricevault.llm.arrays import (
    sizes_to_offsets,
    uint64_windows,
    hash_windows,
    segment_ids,
    concat_ranges,
    run_offsets,
)


@dataclass(frozen=True)
class Repeats:
    """Repeats in columnar form. Repeat ``i`` has ``lengths[i]`` bytes and occurrences ``bounds[i]:bounds[i + 1]``."""

    lengths: np.ndarray
    bounds: np.ndarray
    strings: np.ndarray
    offsets: np.ndarray


def maximal_repeats(strings: Sequence[bytes], min_length: int) -> Repeats:
    """Find all occurrences of every maximal repeat of at least ``min_length`` bytes.

    A repeat is maximal if extending it would lose an occurrence. Suffixes with a common prefix form an
    LCP interval of the suffix array, which is right-maximal. It is also left-maximal if the bytes
    preceding its suffixes are not all equal. Repeats never cross string boundaries.
    """
    joined = b"".join(strings)
    bounds = sizes_to_offsets(list(map(len, strings)))
    data = np.frombuffer(joined, np.uint8)
    counts = np.maximum(np.diff(bounds) - min_length + 1, 0)
    starts, string_ids = concat_ranges(bounds[:-1], counts), segment_ids(
        sizes_to_offsets(counts)
    )
    # Use a unique sentinel as the preceding byte at the start of each string.
    prev_bytes = np.where(
        starts == bounds[string_ids], -1 - string_ids, data[starts - 1]
    )

    candidates = _in_left_diverse_buckets(
        hash_windows(data, min_length)[starts], prev_bytes
    )
    suffixes = [
        joined[start:end]
        for start, end in zip(
            starts[candidates].tolist(), bounds[string_ids[candidates] + 1].tolist()
        )
    ]
    order = candidates[sorted(range(len(suffixes)), key=suffixes.__getitem__)]
    starts, string_ids, prev_bytes = starts[order], string_ids[order], prev_bytes[order]

    change_counts = sizes_to_offsets(prev_bytes[1:] != prev_bytes[:-1]).tolist()
    intervals = _lcp_intervals(
        _common_prefix_lengths(data, starts, bounds[string_ids + 1]).tolist(),
        min_length,
    )
    left_diverse = [
        (depth, first, last)
        for depth, first, last in intervals
        if change_counts[last] > change_counts[first]
    ]
    lengths, first, last = np.array(left_diverse, np.int64).reshape(-1, 3).T
    indices = concat_ranges(first, last - first + 1)
    return Repeats(
        lengths,
        sizes_to_offsets(last - first + 1),
        string_ids[indices],
        starts[indices] - bounds[string_ids[indices]],
    )


def _in_left_diverse_buckets(
    prefix_hashes: np.ndarray, prev_bytes: np.ndarray
) -> np.ndarray:
    """Return the indices of the suffixes that need sorting.

    A prefix bucket whose suffixes all have the same preceding byte has no left-diverse interval and is skipped.
    """
    order = np.argsort(prefix_hashes)
    bounds = run_offsets(prefix_hashes[order])
    prev_bytes = prev_bytes[order]
    is_diverse = np.minimum.reduceat(prev_bytes, bounds[:-1]) < np.maximum.reduceat(
        prev_bytes, bounds[:-1]
    )
    return order[np.repeat(is_diverse, np.diff(bounds))]


def _common_prefix_lengths(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of adjacent suffixes, comparing eight bytes at a time."""
    words = uint64_windows(data)
    max_lengths = np.minimum((ends - starts)[:-1], (ends - starts)[1:])
    lcp = np.zeros(len(max_lengths), np.int64)
    active_pairs = np.arange(len(max_lengths))
    while len(active_pairs):
        offsets = lcp[active_pairs]
        diff_bits = (
            words[starts[active_pairs] + offsets]
            ^ words[starts[active_pairs + 1] + offsets]
        )
        lcp[active_pairs] += (
            np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) // 8
        )
        active_pairs = active_pairs[
            (diff_bits == 0) & (lcp[active_pairs] < max_lengths[active_pairs])
        ]
    return np.minimum(lcp, max_lengths)


def _lcp_intervals(lcp: list[int], min_depth: int) -> Iterator[tuple[int, int, int]]:
    """Yield the depth and the first and last suffix index of each LCP interval, in post-order."""
    stack = []
    for last, depth in enumerate([*lcp, 0]):
        first = last
        while stack and stack[-1][0] > depth:
            interval_depth, first = stack.pop()
            yield interval_depth, first, last
        if depth >= min_depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))
