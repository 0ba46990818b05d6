from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from playmart.llm import queries
from playmart.llm.minhash import (
    SimilarityConfig,
    find_near_duplicate_groups,
    without_near_duplicates,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    reference_connected_components,
    table,
    words,
)


class SingleBucketHasher(SimilarityConfig):
    """Hash all documents to one bucket, where comparing only to a pivot misses most matches."""

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        return np.zeros(self.bands * self.bins_per_band, np.uint64)


def brute_force(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    edges = (
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 180 * len(left & right) >= 80 * (len(left) + len(right))
    )
    components = reference_connected_components(len(texts), edges)
    return [
        (n, len(shingle_sets[n]), component_id, n == component_id)
        for n, component_id in enumerate(components)
    ]


def make_edge_case_texts(seed: int) -> list[str | None]:
    """Generate duplicates, transitive matches, near-threshold variants and shared boilerplate."""
    rng = random.Random(seed)
    chain_words = words(rng, 500)
    base_words = words(rng, 100)
    boilerplate = generate_prose(rng, 70)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two words", "É", "é"]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)]
    for mutation_rate in (0, 0.01, 0.02, 0.04, 0.08):
        texts += [
            " ".join(w + "x" * (rng.random() < mutation_rate) for w in base_words)
            for _ in range(20)
        ]
    texts += [
        f"{boilerplate} {generate_prose(rng, rng.randint(5, 30))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(2), SimilarityConfig(5), SingleBucketHasher(2, bands=1)],
)
def test_groups_match_brute_force(spark, similarity):
    texts = make_edge_case_texts(similarity.shingle_words)
    actual = collect_sorted_by_id(
        find_near_duplicate_groups(documents(spark, texts), similarity)
    )
    assert [tuple(row) for row in actual] == brute_force(
        texts, similarity.shingle_words
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(2), SingleBucketHasher(2, bands=1)]
)
def test_threshold_is_inclusive_and_similarity_uses_full_text(spark, similarity):
    rng = random.Random(9)
    long_text = generate_prose(rng, 30_000)
    texts = [
        "x",
        "a b c d e",
        "a b c d e f",
        "g h i j",
        "g h i j k",
        long_text,
        f"{long_text} more",
    ]
    texts.append(f"{long_text} {generate_prose(rng, 10_000)}")
    actual = collect_sorted_by_id(
        find_near_duplicate_groups(documents(spark, texts), similarity)
    )
    assert [row.component_id for row in actual] == [0, 1, 1, 3, 4, 5, 5, 7]


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_signature_agreement_estimates_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    similarity = SimilarityConfig()
    agreement_rates = []
    for _ in range(100):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        left = np.sort(union[size // 5 :])
        right = np.sort(union[: -size // 5])
        agreement_rates.append(
            np.mean(similarity.signature(left) == similarity.signature(right))
        )
    assert np.mean(agreement_rates) == pytest.approx(0.6, abs=0.02)


def test_handles_null_ids_duplicate_rows_and_column_name_conflicts(spark):
    rows = [(None, "a b", 0), (3, "a b", 1), (3, "a b", 1), (4, "A B", 2)]
    rows += [(5, None, 3), (6, None, 4)]
    docs = table(spark, rows, "doc_id long, text string, kept int")
    actual = [row[2:] for row in collect_sorted_by_id(find_near_duplicate_groups(docs))]
    assert actual == [
        (None, True),
        (3, True),
        (3, True),
        (3, False),
        (5, True),
        (6, True),
    ]
    assert collect_sorted_by_id(without_near_duplicates(docs)) == [
        rows[0],
        rows[1],
        rows[4],
        rows[5],
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    texts = pq.read_table(data_root / "sf0.001/documents.parquet").sort_by("doc_id")[
        "text"
    ]
    actual = collect_sorted_by_id(
        queries.near_duplicate_documents(spark, str(data_root / "sf0.001"))
    )
    assert [tuple(row) for row in actual] == brute_force(texts.to_pylist(), 2)
