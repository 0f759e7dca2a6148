"""Encode blocks of text with a pretrained tokenizer."""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pricevault.llm.arrays import (
    binary_column,
    sizes_to_offsets,
    flatten_binary_column,
    list_column,
)

# Bytes of text to encode per block. The intermediate arrays use about ten times as much memory.
ENCODED_BYTES = 12 * 2**20

_PIECES_PER_CALL = 512
_MAX_CACHE_BYTES = 2**24
_PROBE_TEXT = "It's 12 345.6,  or so.\n\nÉtat, état.\n   naïve　 'll 漢字 (end), of the end... Yes,\tno. \n"


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file and an optional end-of-document token id.

    The tokenizer adds no special tokens. Special token strings that appear in the text are encoded as
    their ids (the library default) unless ``special_as_text`` is set.
    """

    path: str
    end_id: int | None = None
    special_as_text: bool = False

    @classmethod
    def named(
        cls, name: str, end_id: int | None = None, directory: str | None = None
    ) -> Vocabulary:
        """Resolve a tokenizer file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(os.path.join(directory or os.environ["TOKENIZER_DIR"], name), end_id)


class Encoder:
    """Tokenizes text on executors. The tokenizer definition is broadcast, so they need no local copy.

    Most tokenizers never merge across word boundaries, so each worker encodes a distinct word once and
    caches its token ids. This is many times faster and gives the same result. If word-level encoding
    changes the result for a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        definition = Path(vocabulary.path).read_text("utf-8")
        # Workers reuse broadcast values across tasks, so this dict also holds the per-worker cache.
        self._worker = spark.sparkContext.broadcast({"definition": definition})
        tokenizer = self._load(definition)
        added_token_probes = [
            f"a\n\n{token.content}  b"
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        data, bounds = flatten_binary_column(
            pa.array([_PROBE_TEXT, *added_token_probes])
        )
        encoded_texts = _encode(tokenizer, binary_column(data, bounds))
        encoded_words = _encode(
            tokenizer, binary_column(data, _word_starts(data, bounds))
        )
        self._by_word = encoded_texts.flatten().equals(encoded_words.flatten())

    def _load(self, definition: str) -> Tokenizer:
        # Disable tokenizer threading by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = self._vocabulary.special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        token_ids, bounds = self._without_ends(texts)
        # Release the memory Arrow's pool retains from its hash tables, since NumPy can't reuse it.
        pa.default_memory_pool().release_unused()
        if self._vocabulary.end_id is None:
            return token_ids, bounds
        return np.insert(
            token_ids, bounds[1:], self._vocabulary.end_id
        ), bounds + np.arange(len(bounds))

    def _without_ends(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, text_offsets = self._pieces(texts)
        id_lists = self._ids_of(pieces.dictionary).take(pieces.indices)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)

    def _pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, bounds = flatten_binary_column(texts)
        piece_offsets = (
            _word_starts(data, bounds) if self._by_word else np.unique(bounds)
        )
        return binary_column(data, piece_offsets).dictionary_encode(), np.searchsorted(
            piece_offsets, bounds
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        cache = self._worker.value
        if "tokenizer" not in cache:
            cache |= {
                "tokenizer": self._load(cache["definition"]),
                "pieces": pieces[:0],
                "ids": _empty_token_ids(),
            }
        indices = pc.index_in(pieces, cache["pieces"]).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(cache["pieces"]) + np.arange(len(misses))
        id_lists = pa.concat_arrays(
            [cache["ids"], _encode(cache["tokenizer"], pieces.take(misses))]
        )
        if self._by_word and cache["pieces"].nbytes < _MAX_CACHE_BYTES:
            cache |= {
                "pieces": pa.concat_arrays([cache["pieces"], pieces.take(misses)]),
                "ids": id_lists,
            }
        return id_lists.take(indices)


def _word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return split offsets: before a word's leading space or newline, and before a period or comma following a-z."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    # Non-ASCII whitespace starts with byte C2, E1, E2 or E3 in UTF-8, and special tokens start with "<".
    is_word = (
        (next_bytes > 0x20)
        & (next_bytes != 0xC2)
        & (next_bytes - np.uint8(0xE1) > 2)
        & (next_bytes != ord("<"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(prev_bytes)] = (
        (prev_bytes == 0x20) | (prev_bytes == 0x0A)
    ) & is_word
    is_boundary[1 : len(data)] |= (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    ) & (prev_bytes - np.uint8(ord("a")) < 26)
    # Don't treat a text's trailing whitespace as the leading space of the next text's first word.
    is_boundary[bounds[1:] - 1] = False
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _empty_token_ids() -> pa.Array:
    return pa.array([], pa.list_(pa.uint32()))


def _encode(tokenizer: Tokenizer, pieces: pa.Array) -> pa.Array:
    encoded = [_empty_token_ids()]
    for batch in batched(pieces.to_numpy(zero_copy_only=False), _PIECES_PER_CALL):
        strings = [piece.decode(errors="replace") for piece in batch]
        id_lists = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        encoded.append(
            list_column(
                np.fromiter(chain(*id_lists), np.uint32),
                sizes_to_offsets(list(map(len, id_lists))),
            )
        )
    return pa.concat_arrays(encoded)
