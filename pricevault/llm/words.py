"""Vectorized tokenization of a batch of texts into words, lines and word n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pricevault.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    flatten_binary_column,
    hash_spans,
    mix64,
    concat_ranges,
    segment_sums,
)

NEWLINE = ord("\n")
SHINGLE_WORDS = 5


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts packed into one buffer. Each is newline-terminated, so no word or line spans two texts."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        data, bounds = flatten_binary_column(column)
        joined = b"\n".join(
            [*(data[start:end] for start, end in pairwise(bounds.tolist())), b""]
        )
        return cls(np.frombuffer(joined, np.uint8), bounds + np.arange(len(bounds)))

    def lowered(self) -> Texts:
        """Return a copy with A-Z lowercased, preserving byte offsets."""
        return Texts(
            self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(32),
            self.bounds,
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true. The mask must be false at newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return Spans(self, edges[::2], edges[1::2])

    def words(self) -> Spans:
        """Split into words on ASCII whitespace (space, and tab through carriage return)."""
        return self.runs(
            (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        )

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.data == NEWLINE)
        return Spans(self, np.concatenate([[0], ends + 1])[:-1], ends)

    def continuations(self) -> np.ndarray:
        """Return the positions of UTF-8 continuation bytes."""
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions that fall within each text. ``positions`` must be sorted."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def owner(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in the buffer to code point offsets within their own text."""
        continuations = self.continuations()
        starts = self.bounds[self.owner(positions)]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )


@dataclass(frozen=True)
class Spans:
    """Sorted, half-open byte ranges in a ``Texts`` buffer."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Offsets that delimit the spans of each text."""
        return np.searchsorted(self.starts, self.texts.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.texts.data, self.starts, self.ends)


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` word hashes."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, ngram_size):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)


def ngram_starts(bounds: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the starting word index of each n-gram that lies within a single text."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - ngram_size + 1, 0))


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of hashed word n-grams, concatenated into one array."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, word_hashes: np.ndarray, bounds: np.ndarray, ngram_size: int
    ) -> ShingleSets:
        """Shingle each sequence of word hashes. A non-empty sequence shorter than ``ngram_size`` yields one shingle."""
        lengths = np.diff(bounds)
        starts = bounds[:-1] + (ngram_size - 1) * np.arange(len(lengths))
        padded = np.zeros(len(word_hashes) + (ngram_size - 1) * len(lengths), np.uint64)
        padded[concat_ranges(starts, lengths)] = word_hashes
        counts = np.maximum(lengths - ngram_size + 1, lengths > 0)
        hashes = ngram_hashes(padded, ngram_size)[concat_ranges(starts, counts)]
        bounds = sizes_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        keep_mask = np.ones(len(hashes) + 1, bool)
        keep_mask[1:-1] = hashes[1:] != hashes[:-1]
        keep_mask[bounds] = True
        return cls(
            hashes[keep_mask[:-1]],
            bounds - np.searchsorted(np.flatnonzero(~keep_mask), bounds),
        )

    @classmethod
    def of_texts(
        cls, column: pa.Array | pa.ChunkedArray, ngram_size: int
    ) -> ShingleSets:
        """Shingle each text after lowercasing A-Z and splitting on ASCII whitespace."""
        words = Texts.of(column).lowered().words()
        return cls.of(words.hashes(), words.bounds, ngram_size)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        halves = [
            segment_sums(self.hashes, self.bounds),
            segment_sums(mix64(self.hashes), self.bounds),
        ]
        return np.stack(halves, axis=1).view("V16").ravel()

    def take(self, indices: np.ndarray) -> ShingleSets:
        sizes = self.sizes[indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )
