from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from playmart.llm import queries
from playmart.llm.repeats import remove_repeats, deduplicate_passages
from playmart.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    table,
)


def brute_force(texts: list[str | None], length: int) -> list[tuple[list, bytes]]:
    """Return each text's duplicate spans and remaining bytes by counting all sliding windows."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [raw[i : i + length] for i in range(len(raw) - length + 1)] for raw in encoded
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for text, doc_windows in zip(encoded, windows):
        mask = bytearray(len(text))
        for i, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                mask[i : i + length] = b"\x01" * length
        spans = [match.span() for match in re.finditer(b"\x01+", mask)]
        results.append(
            (spans, bytes(byte for byte, masked in zip(text, mask) if not masked))
        )
    return results


def make_edge_case_texts(length: int) -> list[str | None]:
    rng = random.Random(length)
    passage, exact, short, split = (generate_prose(rng, length) for _ in range(4))
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * length,
        "y" * (length + 1),
        "ab" * 3 * length,
        "\x00" * 2 * length,
    ]
    texts += [
        f"{sep}{exact[:length]}{sep} {sep}{short[: length - 1]}{sep}" for sep in "12"
    ]
    texts += [split[:length], split[: length // 2], split[length // 2 : length]]
    texts += [
        f"{generate_prose(rng, 30)} {passage[rng.randrange(40) : 2 * length]}"
        for _ in range(25)
    ]
    texts += [generate_prose(rng, length, "cc")] * 5 + [generate_prose(rng, 9) * 50]
    texts += ["".join(rng.choices("ab", [length, 2], k=6 * length)) for _ in range(10)]
    long_text = generate_prose(rng, 12_000)
    return [*texts, f"{long_text} {long_text[32_700 : 32_700 + 2 * length]} {passage}"]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("depth", [32, 63, 150])
@pytest.mark.parametrize("weights", [(1, 1, 1), (60, 1, 1), (1, 0, 200), (1, 0, 0)])
def test_suffix_order_matches_naive_sort(depth, weights):
    rng = random.Random(depth)
    text = bytes(rng.choices(b"\x00a\xff", weights, k=2500))
    text += text[100:700]
    starts = np.array([i for i in range(len(text) - depth + 1) if rng.random() < 0.7])
    suffixes, differs = map(
        np.concatenate, zip(*SuffixSorter(text, starts, depth).buckets(100))
    )
    prefixes = [text[i : i + depth] for i in suffixes]
    assert sorted(suffixes) == starts.tolist() and prefixes == sorted(prefixes)
    assert differs.tolist() == [
        curr != prev for curr, prev in zip(prefixes, [None, *prefixes])
    ]


@pytest.mark.parametrize("length, max_bucket_runs", [(32, 1000), (400, 1000), (400, 3)])
def test_remove_repeats_matches_brute_force(spark, length, max_bucket_runs):
    texts = make_edge_case_texts(length)
    actual = collect_sorted_by_id(
        remove_repeats(documents(spark, texts), length, max_bucket_runs)
    )
    assert [(row.spans, row.kept_bytes) for row in actual] == brute_force(texts, length)


def test_handles_partial_utf8_null_ids_duplicate_rows_and_column_collisions(spark):
    rng = random.Random(10)
    shared, duplicated, unique = (generate_prose(rng, 20) for _ in range(3))
    rows = [
        (None, f"aé{shared}éb", 1),
        (1, f"cĩ{shared}èd", 2),
        (1, unique, 3),
        *[(2, duplicated, 4)] * 2,
        (3, None, 5),
        (4, " ", 6),
    ]
    result_df = deduplicate_passages(
        table(spark, rows, "doc_id long, text string, spans int"), 40
    )
    actual = sorted(result_df.collect(), key=lambda row: row.spans)
    assert actual == [
        (None, "ab", 1),
        (1, "cd", 2),
        (1, unique, 3),
        (3, None, 5),
        (4, " ", 6),
    ]


def test_handles_empty_input_and_rejects_too_small_min_bytes(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(documents(spark, []), PERIOD)


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    texts = pq.read_table(data_root / "sf0.001/documents.parquet").sort_by("doc_id")[
        "text"
    ]
    actual = collect_sorted_by_id(
        queries.repeated_passages(spark, str(data_root / "sf0.001"))
    )
    for row, (spans, kept_bytes) in zip(
        actual, brute_force(texts.to_pylist(), 400), strict=True
    ):
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert row[1:] == (
            len(kept_bytes) + num_removed,
            num_removed,
            len(spans),
            digest,
        )
