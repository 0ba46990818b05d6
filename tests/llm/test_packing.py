from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from playmart.llm import packing, queries
from playmart.llm.corpus import BYTE_TOKENIZER
from playmart.llm.vocabulary import read_definition
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose, table

PIECES_DDL = "doc_id long, piece int, length long, offset string"


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Run best-two-fit bin packing on a list of lengths, checking every pair by brute force."""
    remaining = sorted(lengths, reverse=True)
    sequences = []
    while remaining:
        sequence = []
        for length in sorted(remaining, reverse=True):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        while True:
            shortest = min(sequence)
            free_capacity = capacity - sum(sequence) + shortest
            pairs = [
                pair
                for pair in combinations(remaining, 2)
                if shortest < sum(pair) <= free_capacity
            ]
            if not pairs:
                break
            sequence.remove(shortest)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(length)
                remaining.remove(length)
            remaining.append(shortest)
        sequences.append(sorted(sequence))
    return sequences


def expand_planned_layouts(lengths: list[int], capacity: int) -> list[list[int]]:
    layouts = packing.plan_layouts(Counter(lengths), capacity)
    return [
        sorted(layout.elements()) for layout, count in layouts for _ in range(count)
    ]


def validate_and_group_sequences(rows, capacity: int) -> list[list]:
    """Group rows by sequence, asserting that chunks are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return [sequences.get(sequence_id) for sequence_id in range(len(sequences))]


@pytest.mark.parametrize("seed", range(25))
def test_histogram_plan_matches_reference_packing(seed):
    rng = random.Random(seed)
    candidate_lengths = [
        rng.randint(1, rng.choice([25, 60])) for _ in range(rng.randint(1, 20))
    ]
    lengths = rng.choices(candidate_lengths, k=90)
    assert expand_planned_layouts(lengths, 60) == reference_best_two_fit(lengths, 60)


def test_pair_swap_packs_tighter_than_greedy_fill():
    assert expand_planned_layouts([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4]] * 2


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(6)
    counts = {length: rng.randint(10**9, 10**10) for length in range(1, 513)}
    assert sum(1 for _ in packing.plan_layouts(counts, 512)) < 4 * 512


def test_packs_duplicate_rows_and_null_ids(spark):
    rng = random.Random(7)
    lengths = [rng.choice([7, 7, rng.randint(1, 40)]) for _ in range(200)]
    rows = [
        (rng.choice([None, 1, n]), 0, length, "x") for n, length in enumerate(lengths)
    ]
    sequences = validate_and_group_sequences(
        packing.pack(table(spark, rows, PIECES_DDL), 40).collect(), 40
    )
    packed_lengths = [sorted(row.length for row in sequence) for sequence in sequences]
    assert packed_lengths == reference_best_two_fit(lengths, 40)


@pytest.mark.parametrize("length", [None, 0, 41])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(
            table(spark, [(1, 0, length, "x"), (2, 0, 5, "x")], PIECES_DDL), 40
        )


def test_sequences_preserve_all_document_tokens(spark):
    reference_tokenizer = Tokenizer.from_str(read_definition(BYTE_TOKENIZER))
    latin_text = " ".join(
        f"{char} a{char}b {char}{char}1  {char}" for char in map(chr, range(0x250))
    )
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, "x<|endoftext|>y", latin_text]
    texts += [" " * 150_000, "=" * 150_000, generate_prose(random.Random(8), 40_000)]
    packed_chunks = packing.pack(
        packing.tokenize_and_chunk(documents(spark, texts), BYTE_TOKENIZER, 64), 64
    )
    tokens_by_sequence = {
        row.sequence_id: row.token_ids
        for row in packing.assemble_sequences(packed_chunks).collect()
    }
    restored_ids = [b""] * len(texts)
    for row in packed_chunks.orderBy("doc_id", "piece").collect():
        ids = tokens_by_sequence[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
        assert (4 * row.start, row.ids_crc32) == (
            len(restored_ids[row.doc_id]),
            zlib.crc32(ids),
        )
        assert row.piece == 0 or row.length == 64
        restored_ids[row.doc_id] += ids
    for text, ids in zip(texts, restored_ids):
        expected_ids = reference_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids
        assert np.frombuffer(ids, "<u4").tolist() == [*expected_ids, 0]


def test_handles_empty_input(spark):
    assert (
        packing.pack(
            packing.tokenize_and_chunk(documents(spark, []), BYTE_TOKENIZER)
        ).collect()
        == []
    )


def test_query_sequence_count_is_within_one_percent_of_lower_bound(spark, data_root):
    rows = queries.packed_sequences(spark, str(data_root / "sf0.01")).collect()
    min_sequences = math.ceil(sum(row.length for row in rows) / 2048)
    assert len(validate_and_group_sequences(rows, 2048)) <= 1.01 * min_sequences
