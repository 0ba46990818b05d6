"""Byte-pair encoding (BPE) and decoding with fragment-level caching.

If two bytes are never adjacent in any token, no merge can join them, so a word can safely be split
between them. The resulting fragments are encoded independently and their ids concatenated.
Fragments are shorter than words and recur more often, so most are cache hits.

Encoding and decoding each take one pass without a shuffle. Ids are stored as a binary column of
little-endian unsigned 32-bit integers, the format that training jobs memory-map.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from playmart.functions.columns import truncating_div
from playmart.llm.execution import as_valid_text, with_python_columns
from playmart.llm.vocabulary import Vocabulary, read_definition, token_bytes

ID_BYTES = 4

# A space after a non-whitespace character is always a word boundary, so it is safe to split there.
_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHE_KEY_LENGTH = 40


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Encode each full text into ``token_ids``, matching the ``tokenizers`` library's output.

    No special tokens are added, but those that appear in a text are mapped to their ids. Null and
    empty texts produce no ids. All rows are preserved; an existing ``token_ids`` is replaced.
    """
    definition = read_definition(tokenizer_path)

    def make_row_fn():
        encoder = encoder_for(definition)
        return lambda value: (encoder.encode(value),)

    return with_python_columns(
        docs, as_valid_text(text_col), "token_ids binary", make_row_fn
    )


def decode(
    df: DataFrame, tokenizer_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode ids, including special tokens, into ``decoded``, matching the ``tokenizers`` library.

    A tokenizer without a decoder produces space-separated tokens. Unknown ids are skipped, and null
    decodes to an empty string. All rows are preserved; an existing ``decoded`` is replaced.
    """
    definition = read_definition(tokenizer_path)

    def make_row_fn():
        decoder = _get_decoder(definition)
        return lambda ids: (decoder.decode(ids or b""),)

    return with_python_columns(df, col(token_ids_col), "decoded string", make_row_fn)


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, with one Python process per task instead of two."""
    definition = read_definition(tokenizer_path)

    def make_row_fn():
        encoder = encoder_for(definition)
        decoder = _get_decoder(definition)
        return lambda value: (ids := encoder.encode(value), decoder.decode(ids))

    return with_python_columns(
        docs, as_valid_text(text_col), "token_ids binary, decoded string", make_row_fn
    )


def token_count(token_ids_col: str = "token_ids") -> Column:
    return truncating_div(octet_length(token_ids_col), ID_BYTES)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _BoundedCache(dict):
    """Memoization cache that stores only short keys and is cleared when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Encodes one text at a time. Each Python worker holds one instance."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        word_end = vocabulary.word_end
        bytes_by_token = {
            token: token_bytes(token.removesuffix(word_end)) for token in ids
        }
        self._joinable = {
            pair for raw in bytes_by_token.values() for pair in pairwise(raw)
        }
        alphabet = sorted(
            (raw, token) for token, raw in bytes_by_token.items() if len(token) == 1
        )
        self._byte_ids = [ids[token] for _, token in alphabet]
        last_byte_ids = [ids[token + word_end] for _, token in alphabet]
        self._ranks = {
            (ids[a], ids[b]): rank for rank, (a, b) in enumerate(vocabulary.merges)
        }
        self._merged = [ids[a + b] for a, b in vocabulary.merges]

        self._words = vocabulary.words
        self._special = vocabulary.special
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._inner = _BoundedCache(
            lambda fragment: self._merge(fragment, self._byte_ids)
        )
        self._last = _BoundedCache(
            lambda fragment: self._merge(fragment, last_byte_ids)
        )
        self._spaced = _BoundedCache(lambda chunk: self._encode_words(" " + chunk))

    def encode(self, text: str) -> bytes:
        parts = []
        for index, span in enumerate(self._around_special.split(text)):
            if index % 2:
                parts.append(_pack_ids([self._special[span]]))
            else:
                first, *rest = _SPACE_AFTER_WORD.split(span)
                parts.append(self._encode_words(first))
                parts.extend(map(self._spaced.__getitem__, rest))
        return b"".join(parts)

    def fragments(self, word: bytes) -> list[bytes]:
        """Split ``word`` between adjacent bytes that no merge can join."""
        if self._joinable.issuperset(pairwise(word)):
            return [word]
        boundaries = [
            pos
            for pos, pair in enumerate(pairwise(word), 1)
            if pair not in self._joinable
        ]
        return [word[start:end] for start, end in pairwise([0, *boundaries, len(word)])]

    def _encode_words(self, chunk: str) -> bytes:
        parts = []
        for word in self._words(chunk):
            *inner, last = self.fragments(word)
            parts.extend(map(self._inner.__getitem__, inner))
            parts.append(self._last[last])
        return b"".join(parts)

    def _merge(self, fragment: bytes, last_byte_ids: list[int]) -> bytes:
        """Merge adjacent tokens in O(n log n), lowest rank first, breaking ties left to right."""
        get_rank, size = self._ranks.get, len(fragment)
        # The trailing None is a sentinel for both ends, since index -1 wraps around to it.
        ids = [
            *map(self._byte_ids.__getitem__, fragment[:-1]),
            last_byte_ids[fragment[-1]],
            None,
        ]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = enumerate(map(get_rank, pairwise(ids)))
        heap = [(rank, pos) for pos, rank in ranks if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            pair_end = next_pos[pos]
            if get_rank((ids[pos], ids[pair_end])) != rank:
                continue
            merged = ids[pos] = self._merged[rank]
            ids[pair_end] = None
            left, right = prev_pos[pos], next_pos[pair_end]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((ids[left], merged))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((merged, ids[right]))) is not None:
                heappush(heap, (rank, pos))
        return _pack_ids([token for token in ids if token is not None])


class Decoder:
    """Decodes one row of ids at a time."""

    def __init__(self, vocabulary: Vocabulary):
        to_bytes = (
            token_bytes
            if vocabulary.decodes_bytes
            else lambda token: f"{token} ".encode()
        )
        tokens = vocabulary.ids | vocabulary.special
        # Reserve an empty entry after the largest id; out-of-range ids are clipped to it.
        self._spelling = np.full(max(tokens.values()) + 2, b"", object)
        for token, token_id in tokens.items():
            self._spelling[token_id] = to_bytes(token)
        self._separator = b"" if vocabulary.decodes_bytes else b" "

    def decode(self, ids: bytes) -> str:
        tokens = self._spelling.take(np.frombuffer(ids, "<u4"), mode="clip")
        return (
            b"".join(tokens.tolist())
            .removesuffix(self._separator)
            .decode(errors="replace")
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, whose caches are reused across tasks."""
    return Encoder(Vocabulary(definition))


@lru_cache(maxsize=1)
def _get_decoder(definition: str) -> Decoder:
    return Decoder(Vocabulary(definition))
