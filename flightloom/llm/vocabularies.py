"""Broadcastable wrappers for public tokenizers. Each holds the raw vocabulary file, which a worker loads once."""

from __future__ import annotations

import base64
import os
import struct
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern for the byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_BYTES = 4

# Each worker caches the first words it sees, up to about 700,000, which covers all frequent words.
MAX_CACHE_BYTES = 24 * 1024**2

# Uncached words are tokenized in batches of this size, each followed by a rare delimiter marking the end of its ids.
WORDS_PER_CALL = 500
WORD_END = " ^ "


def get_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in a local directory (default: the TOKENIZER_DIR environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass
class RankVocabulary:
    """A vocabulary backed by the contents of a tiktoken rank file."""

    ranks: bytes

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def count_tokens(self, text: str) -> int:
        """Return the number of tokens in the text."""
        return len(self._encoding.encode_ordinary(text))


class TextEncoder:
    """An encoder backed by the contents of a `tokenizers` JSON file.

    Set `by_word` if the tokenizer drops whitespace and no token depends on the surrounding words. Each worker then
    tokenizes a word only once, which gives the same ids several times faster.
    """

    def __init__(self, definition: bytes, by_word: bool = False) -> None:
        self._definition = definition
        self._by_word = by_word
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids in `pack_ids` format. No special tokens are added."""
        if not self._by_word:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        num_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays(
            [self._known_words, words.flatten()]
        ).dictionary_encode()
        batch_starts = range(num_cached, len(dict_encoded.dictionary), WORDS_PER_CALL)
        new_ids = (
            self._encode_words(dict_encoded.dictionary.slice(start, WORDS_PER_CALL))
            for start in batch_starts
        )
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        if dict_encoded.dictionary.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._known_words, self._known_ids = dict_encoded.dictionary, ids
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, ids.take(dict_encoded.indices[num_cached:])
            ),
            b"",
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [pack_ids(self._ids(text.as_py())) for text in texts], pa.binary()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode all words in one call, halving the cost. Fall back to per-word calls if any contains the delimiter."""
        ids = np.array(self._ids(WORD_END.join([*words.to_pylist(), ""])), "<u4")
        delimiter_ids = self._ids(WORD_END)
        delimiter_positions = np.flatnonzero(np.isin(ids, delimiter_ids))
        if len(delimiter_ids) != 1 or len(delimiter_positions) != len(words):
            return self._encode_each(words)
        offsets = ID_BYTES * np.append(
            0, delimiter_positions - np.arange(len(words))
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.delete(ids, delimiter_positions)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)
