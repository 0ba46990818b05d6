"""Load a byte-pair encoding (BPE) vocabulary from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import regex
from tokenizers import Tokenizer

# Default byte-level pre-tokenizer pattern, used when the tokenizer file does not specify one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Vocabulary files store printable bytes as is and map the rest, in order, to U+0100 and up.
_PRINTABLE = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_TO_LATIN_1 = dict(enumerate(_UNPRINTABLE, start=0x100))

_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u024f]")
_NORMALIZERS = (
    [],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
)


def read_definition(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file into a string that can be serialized with tasks to the executors.

    A relative ``name`` is resolved against ``folder``, which defaults to ``$TOKENIZER_DIR``.
    """
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_text(
        encoding="utf-8"
    )


def is_latin(text: str) -> bool:
    """Return whether ``text`` is all Latin, where category and case are stable across Unicode versions."""
    return text.isascii() or not _NON_LATIN_PATTERN.search(text)


def token_bytes(token: str) -> bytes:
    return token.translate(_TO_LATIN_1).encode("latin-1")


class Vocabulary:
    """Tokens, merges and pre-tokenization rules of a byte-level BPE tokenizer.

    Two kinds are supported: those that skip normalization and attach spaces to words, and those
    that lowercase the text, drop whitespace and mark word ends. Others raise ``ValueError``.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        self.pattern = _split_pattern(config)
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [
            pair.split() if isinstance(pair, str) else pair for pair in model["merges"]
        ]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.normalizes = config["normalizer"] is not None
        self.decodes_bytes = config["decoder"] is not None
        self._find_words = regex.compile(self.pattern).findall

    def words(self, text: str) -> list[bytes]:
        """Normalize and pre-tokenize ``text`` into the words that BPE merges are applied to.

        Non-Latin text falls back to the ``tokenizers`` library, whose Unicode tables it requires.
        """
        if is_latin(text):
            matches = self._find_words(text.lower() if self.normalizes else text)
            return [word.encode() for word in matches]
        if self.normalizes:
            text = self._library.normalizer.normalize_str(text)
        return [
            token_bytes(word)
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]


def _split_pattern(config: dict) -> str:
    """Validate that the tokenizer is supported and return its pre-tokenization pattern."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizer = config["normalizer"]
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and normalizers in _NORMALIZERS
        and len(splits) == bool(normalizers)
        and all(
            split.get("behavior") == "Removed" and split["invert"] for split in splits
        )
        and byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and byte_level.get("use_regex", True) != bool(splits)
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and (config["decoder"] or byte_level)["type"] == "ByteLevel"
    )
    if not is_supported:
        raise ValueError("not a byte-level BPE tokenizer of a supported kind")
    return splits[0]["pattern"]["Regex"] if splits else BYTE_LEVEL_PATTERN
