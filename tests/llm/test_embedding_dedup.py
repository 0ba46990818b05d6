from __future__ import annotations

import math

import numpy as np
import pytest

from playmart.llm.embedding_dedup import (
    CrossPolytopeLSH,
    hadamard_transform,
    find_near_duplicate_vectors,
)
from tests.llm.samples import (
    collect_sorted_by_id,
    reference_connected_components,
    table,
)

DDL = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_hadamard_transform_matches_matrix_product():
    matrix = np.array(
        [[(-1) ** (a & b).bit_count() for a in range(16)] for b in range(16)]
    )
    values = np.random.default_rng(1).normal(size=(16, 3))
    assert np.allclose(hadamard_transform(values), matrix @ values)


def test_rotations_preserve_dot_products():
    vectors = np.random.default_rng(2).normal(size=(2, 100))
    left, right = CrossPolytopeLSH().rotate(vectors)
    assert np.allclose((left * right).sum(axis=-1), vectors[0] @ vectors[1], atol=1e-3)


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_recall_at_threshold_is_high_and_improves_with_multiprobe(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = l2_normalize(rng.normal(size=(1000, dimensions)))
    neighbors = make_vectors_at_cosine(rng, vectors, 0.98)

    def compute_recall(lsh: CrossPolytopeLSH) -> float:
        collisions = (
            lsh.buckets(vectors)[:, :, None] == lsh.buckets(neighbors)[:, None, :]
        )
        return collisions.any(axis=(1, 2)).mean()

    assert compute_recall(CrossPolytopeLSH()) >= 0.998
    assert compute_recall(CrossPolytopeLSH(tables=1)) > 1.5 * compute_recall(
        CrossPolytopeLSH(tables=1, probes=1)
    )


@pytest.mark.parametrize("block_vectors", [512, 16, 3])
def test_neighbor_counts_and_components_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(60, 48)))
    chain = [base_vectors[0]]
    for _ in range(25):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.985))
    cluster = make_vectors_at_cosine(rng, np.tile(base_vectors[1], (120, 1)), 0.99)
    near_threshold = [
        make_vectors_at_cosine(rng, base_vectors[2:20], cosine)
        for cosine in (0.9801, 0.9799)
    ]
    vectors = np.vstack(
        [base_vectors, chain, cluster, *near_threshold, cluster[:9], 4 * cluster[:5]]
    ).astype(np.float32)
    rng.shuffle(vectors)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    unit_vectors = l2_normalize(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = reference_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_id, n == component_id)
        for n, component_id in enumerate(components)
    ]
    embeddings = table(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), DDL
    )
    actual = collect_sorted_by_id(
        find_near_duplicate_vectors(embeddings, block_vectors=block_vectors)
    )
    assert [tuple(row) for row in actual] == expected


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    unmatched_rows = [
        (n, vector, 1, "x") for n, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [(20, [1.0, 2.0], None, "x"), (21, [1.0, 2.0], None, "x")]
    unmatched_rows += [(22, [1.0, 2.0, 0.0], 1, "x")]
    duplicate_rows = [(30, [1e300, 2e300], 1, "x"), (31, [1e-300, 2e-300], 1, "x")]
    duplicate_rows += [(32, [1.0, 2.0], 1, "x")] * 2
    ddl = "vec_id long, embedding array<double>, label int, digest string"
    embeddings = table(
        spark, [(None, [1.0, 2.0], 1, "x"), *unmatched_rows, *duplicate_rows], ddl
    )
    actual = collect_sorted_by_id(find_near_duplicate_vectors(embeddings))
    assert [tuple(row) for row in actual] == [
        (None, 0, None, True),
        *((row[0], 0, row[0], True) for row in unmatched_rows),
        *((row[0], 3, 30, row[0] == 30) for row in duplicate_rows),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(table(spark, [], DDL)).collect() == []
