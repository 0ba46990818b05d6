from __future__ import annotations

import hashlib
import json
import random
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import bpe, queries
from playmart.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER
from playmart.llm.vocabulary import Vocabulary, read_definition
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    table,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'LL",
    "the",
    "aaa",
    "É",
    "Σ",
    "́",
    "42",
    "<|endoftext|>",
]


@cache
def tools(name: str) -> tuple[Tokenizer, bpe.Encoder, bpe.Decoder]:
    definition = read_definition(name)
    vocabulary = Vocabulary(definition)
    return (
        Tokenizer.from_str(definition),
        bpe.Encoder(vocabulary),
        bpe.Decoder(vocabulary),
    )


def expected(name: str, text: str | None) -> tuple[bytes, str]:
    reference_tokenizer = tools(name)[0]
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), reference_tokenizer.decode(
        ids, skip_special_tokens=False
    )


def assert_matches_reference(name: str, text: str) -> None:
    _, encoder, decoder = tools(name)
    ids = encoder.encode(text)
    assert (ids, decoder.decode(ids)) == expected(name, text), repr(text[:80])


@parametrize_tokenizers
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=12).map(
        "".join
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(name, text):
    assert_matches_reference(name, text)


@parametrize_tokenizers
def test_latin_character_tokenization_matches_reference(name):
    for char in map(chr, range(0x400)):
        assert_matches_reference(
            name, f"{char} a{char}b {char}{char}1  {char} .{char}'s {char}"
        )


@parametrize_tokenizers
def test_very_long_words(name):
    long_word = generate_prose(random.Random(1), 20_000).replace(" ", "")
    for text in ("a" * 100_001, long_word, " " * 50_000 + "x", "é=" * 9999):
        assert_matches_reference(name, text)


def test_splits_words_at_unmergeable_byte_pairs():
    encoder = tools(BYTE_TOKENIZER)[1]
    assert encoder.fragments(b" there") == [b" there"]
    assert encoder.fragments(b"the\x01\x02re") == [b"the", b"\x01", b"\x02", b"re"]


@parametrize_tokenizers
def test_decode_matches_reference_for_unknown_ids_and_truncated_utf8(name):
    reference_tokenizer, _, decoder = tools(name)
    for ids in ([127], [5, 2**31, 7], [172, 253, 64], []):
        packed_ids = np.array(ids, "<u4").tobytes()
        assert decoder.decode(packed_ids) == reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )


def test_rejects_unsupported_tokenizer():
    unsupported_definition = json.loads(read_definition(BYTE_TOKENIZER)) | {
        "normalizer": {"type": "NFKC"}
    }
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(json.dumps(unsupported_definition))


def test_edge_case_rows_round_trip_losslessly(spark):
    rows = [(None, text, "old", 7) for text in EDGE_CASE_TEXTS * 2]
    docs = table(spark, rows, "doc_id long, text string, token_ids string, `a.b` int")
    result = bpe.decode(bpe.encode(docs, BYTE_TOKENIZER), BYTE_TOKENIZER)
    assert result.columns == ["doc_id", "text", "a.b", "token_ids", "decoded"]
    actual = result.collect()
    assert len(actual) == len(rows) and all(
        row.decoded == (row.text or "") for row in actual
    )


def test_handles_empty_input(spark):
    encoded = bpe.encode(documents(spark, []), WORD_TOKENIZER)
    assert bpe.decode(encoded, WORD_TOKENIZER).collect() == []


def test_query_digests_match_reference(spark, data_root):
    texts = pq.read_table(data_root / "sf0.001/documents.parquet").sort_by("doc_id")[
        "text"
    ]
    actual = collect_sorted_by_id(
        queries.bpe_round_trip(spark, str(data_root / "sf0.001"))
    )
    for row, text in zip(actual, texts.to_pylist(), strict=True):
        ids, decoded = expected(WORD_TOKENIZER, text)
        digests = (
            hashlib.sha256(value).hexdigest() for value in (ids, decoded.encode())
        )
        assert row[1:] == (len(ids) // 4, *digests)
