"""Directly addressable codes (DACs): a variable-length encoding of token ids with random access.

Each id is split into chunks, least significant bits first. Level 0 stores the first chunk of every id,
level 1 the second chunk of the ids that need one, and so on. A level's continuation bitmap marks the
ids with more chunks, and an id's rank (the number of set bits before it) is its position in the next
level. A rank directory answers rank queries in constant time.

Files are little-endian, and every section is padded to a multiple of eight bytes::

    magic, document count, level count    8 bytes, uint64, uint64
    per level: chunk bits, id count       uint64, uint64
    document ids, null bitmap             int64 each, one bit each
    document start offsets, end offset    int64 each
    per level: chunks                     bit-packed, least significant bits first
      continuation bitmap (except last)   uint64 words
        rank of each 4-word block         uint32 each
        rank of each word in its block    uint8 each
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MAGIC = b"PVDAC001"
CHUNK_BITS = (8, 4, 4, 8, 8)

_WORDS_PER_BLOCK = 4


def check_chunk_bits(chunk_bits: Sequence[int]) -> None:
    if not set(chunk_bits) <= {1, 2, 4, 8} or sum(chunk_bits) < 32:
        raise ValueError(
            "chunks must have 1, 2, 4 or 8 bits each, and 32 or more together"
        )


def encode_shard(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    bounds: np.ndarray,
    chunk_bits: Sequence[int] = CHUNK_BITS,
) -> Iterator[bytes]:
    """Yield the serialized sections of a shard holding ``token_ids``, split into documents at ``bounds``."""
    level_headers, sections = [], []
    for bits in chunk_bits:
        level_headers += [bits, len(token_ids)]
        sections.append(
            _pack_chunks(token_ids.astype(np.uint8) & np.uint8(2**bits - 1), bits)
        )
        has_next_chunk = token_ids >= 2**bits
        if not has_next_chunk.any():
            break
        sections += _build_rank_bitmap(has_next_chunk)
        token_ids = token_ids.compress(has_next_chunk) >> bits
    header = np.array([len(doc_ids), len(level_headers) // 2, *level_headers], "<u8")
    null_bitmap = np.packbits(
        doc_ids.is_null().to_numpy(zero_copy_only=False), bitorder="little"
    )
    yield MAGIC
    for section in (
        header,
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        null_bitmap,
        bounds.astype("<i8"),
        *sections,
    ):
        yield section.tobytes() + bytes(-section.nbytes % 8)


def _pack_chunks(chunks: np.ndarray, bits: int) -> np.ndarray:
    chunks_per_byte = 8 // bits
    packed = np.zeros(-(-len(chunks) // chunks_per_byte), np.uint8)
    for slot in range(chunks_per_byte):
        slot_chunks = chunks[slot::chunks_per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << slot * bits
    return packed


def _num_bitmap_blocks(num_bits: int) -> int:
    """Return the block count, reserving one extra bit so that the end position also has a rank."""
    return num_bits // (64 * _WORDS_PER_BLOCK) + 1


def _build_rank_bitmap(flags: np.ndarray) -> list[np.ndarray]:
    words = np.zeros((_num_bitmap_blocks(len(flags)), _WORDS_PER_BLOCK), "<u8")
    packed = np.packbits(flags, bitorder="little")
    words.reshape(-1).view(np.uint8)[: len(packed)] = packed
    popcounts = np.bitwise_count(words).astype(np.int64)
    block_sums = popcounts.sum(axis=1)
    return [
        words,
        (block_sums.cumsum() - block_sums).astype("<u4"),
        (popcounts.cumsum(axis=1) - popcounts).astype(np.uint8),
    ]


@dataclass(frozen=True)
class _Bitmap:
    words: np.ndarray
    block_ranks: np.ndarray
    word_ranks: np.ndarray

    def is_set(self, positions: np.ndarray) -> np.ndarray:
        return self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        lower_bits = self.words[word_indices] & (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        base_ranks = (
            self.block_ranks[word_indices // _WORDS_PER_BLOCK].astype(np.int64)
            + self.word_ranks[word_indices]
        )
        return base_ranks + np.bitwise_count(lower_bits)


class TokenShard:
    """A zero-copy reader over a shard's bytes or memory map. Token ids are decoded on demand."""

    def __init__(self, content):
        self._content = np.frombuffer(content, np.uint8)
        self._position = len(MAGIC)
        if self._content[: len(MAGIC)].tobytes() != MAGIC:
            raise ValueError("not a token file")
        num_docs, num_levels = self._section("<u8", 2).tolist()
        level_headers = self._section("<u8", 2 * num_levels).reshape(-1, 2).tolist()
        self._doc_ids, self._unnamed = self._section("<i8", num_docs), self._section(
            "u1", -(-num_docs // 8)
        )
        self.bounds = self._section("<i8", num_docs + 1)
        self._levels = []
        for level, (bits, count) in enumerate(level_headers, 1):
            chunks = self._section("u1", -(-count * bits // 8))
            self._levels.append(
                (bits, chunks, self._bitmap(count) if level < num_levels else None)
            )

    def _section(self, dtype: str, count: int) -> np.ndarray:
        section = np.frombuffer(self._content, dtype, count, self._position)
        self._position += section.nbytes + -section.nbytes % 8
        return section

    def _bitmap(self, num_bits: int) -> _Bitmap:
        num_blocks = _num_bitmap_blocks(num_bits)
        num_words = num_blocks * _WORDS_PER_BLOCK
        return _Bitmap(
            self._section("<u8", num_words),
            self._section("<u4", num_blocks),
            self._section("u1", num_words),
        )

    def __len__(self) -> int:
        return int(self.bounds[-1])

    @property
    def doc_ids(self) -> pa.Array:
        null_mask = np.unpackbits(
            self._unnamed, count=len(self._doc_ids), bitorder="little"
        )
        return pa.array(self._doc_ids, mask=null_mask.view(bool))

    def take(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the token ids at arbitrary positions. Each costs one chunk read and rank query per level it uses."""
        offsets = np.asarray(positions, np.int64)
        if len(offsets) and not 0 <= offsets.min() <= offsets.max() < len(self):
            raise IndexError(f"the file has {len(self)} tokens")
        token_ids = np.zeros(len(offsets), "<u4")
        pending = np.arange(len(offsets))
        shift = 0
        for bits, chunks, bitmap in self._levels:
            bit_offsets = offsets * bits
            chunk_values = chunks[bit_offsets >> 3] >> (bit_offsets & 7).astype(
                np.uint8
            ) & np.uint8(2**bits - 1)
            token_ids[pending] |= chunk_values.astype(np.uint32) << shift
            if bitmap:
                continuations = np.flatnonzero(bitmap.is_set(offsets))
                pending = pending[continuations]
                offsets = bitmap.rank(offsets[continuations])
                shift = shift + bits
        return token_ids

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``. They are contiguous in every level, so each needs only two rank queries."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"the file has {len(self)} tokens")
        return self._read_level(0, start, end)

    def _read_level(self, level: int, start: int, end: int) -> np.ndarray:
        bits, chunks, bitmap = self._levels[level]
        values = _unpack_chunks(chunks, bits, start, end).astype("<u4")
        if bitmap:
            continuations = np.flatnonzero(
                _unpack_chunks(bitmap.words.view(np.uint8), 1, start, end).view(bool)
            )
            values[continuations] |= (
                self._read_level(
                    level + 1, *bitmap.rank(np.array([start, end])).tolist()
                )
                << bits
            )
        return values

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index in the shard."""
        return self.read(*self.bounds[index : index + 2].tolist())


def _unpack_chunks(packed: np.ndarray, bits: int, start: int, end: int) -> np.ndarray:
    chunks_per_byte = 8 // bits
    packed_slice = packed[start // chunks_per_byte : -(-end // chunks_per_byte)]
    chunks = np.stack(
        [
            packed_slice >> slot * bits & np.uint8(2**bits - 1)
            for slot in range(chunks_per_byte)
        ],
        axis=1,
    )
    return chunks.ravel()[start % chunks_per_byte :][: end - start]
