import math

import numpy as np
import pytest

from shelflift.llm.embeddings import cluster_embeddings
from shelflift.llm.pivot_index import PivotIndexConfig
from shelflift.llm.queries import embedding_dedup
from shelflift.session import create_local_dataframe
from tests.llm.corpus import (
    sorted_rows,
    reference_component_labels,
    with_clashing_columns,
)


def vectors(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(
            spark, rows, "vec_id long, embedding array<double>, label int"
        ).coalesce(3)
    )


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def vectors_at_cosine(matrix, cosine, rng):
    """Return unit vectors with exactly the given cosine similarity to the rows of ``matrix``."""
    noise = rng.normal(size=matrix.shape)
    orthogonal = units(noise - (noise * matrix).sum(axis=1, keepdims=True) * matrix)
    return cosine * matrix + math.sqrt(1 - cosine**2) * orthogonal


def search(spark, matrix, labels, **options):
    """Return the cluster assignments and the ground-truth adjacency matrix computed by brute force."""
    rows = [
        (i, vector, int(label))
        for i, (vector, label) in enumerate(zip(matrix.tolist(), labels))
    ]
    adjacency = (
        (units(matrix) @ units(matrix).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(matrix), dtype=bool)
    )
    return (
        sorted(cluster_embeddings(vectors(spark, rows), **options).collect()),
        adjacency,
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base = units(rng.normal(size=(1000, 64)))
    matrix = np.vstack(
        [
            base,
            3 * vectors_at_cosine(base, 0.930001, rng),
            vectors_at_cosine(base, 0.929999, rng),
        ]
    )
    clusters, adjacency = search(spark, matrix, np.tile(np.arange(1000) % 3, 3))
    link_counts = np.array([row.n_links for row in clusters])
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.95 * adjacency.sum() > 0


@pytest.mark.parametrize("block_size", [512, 20])
def test_dense_cluster_and_chain_links_are_counted_once_for_any_block_size(
    spark, block_size
):
    rng = np.random.default_rng(2)
    dense = vectors_at_cosine(
        units(rng.normal(size=(1, 16))).repeat(120, axis=0), 0.99, rng
    )
    chain = np.pad(
        [[math.cos(step / 4), math.sin(step / 4)] for step in range(12)],
        ((0, 0), (0, 14)),
    )
    matrix = np.vstack(
        [
            rng.normal(size=(150, 16)),
            dense,
            dense[:30],
            rng.permutation(chain),
            dense[:5],
        ]
    )
    labels = np.arange(len(matrix)) >= len(matrix) - 5
    clusters, adjacency = search(
        spark, matrix, labels, shape=PivotIndexConfig(block_size=block_size)
    )
    components = reference_component_labels(len(matrix), zip(*np.nonzero(adjacency)))
    assert clusters == [
        (i, adjacency[i].sum(), component, i == component)
        for i, component in enumerate(components)
    ]


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    singletons = (
        [(vector, 1) for vector in invalid * 2]
        + [([1.0, 1.0], None)] * 2
        + [([1.0, 1.0, 0.0], 1)]
    )
    rows = [(100 + i, vector, label) for i, (vector, label) in enumerate(singletons)]
    rows += [
        (None, [1e-300, 1e-300], 1),
        (7, [1e300, 1e300], 1),
        (8, [1.0, 1.0], 1),
        (8, [1.0, 1.0], 1),
    ]
    expected = [(100 + i, 0, 100 + i, True) for i in range(len(singletons))]
    expected += [
        (None, 3, 7, False),
        (7, 3, 7, True),
        (8, 3, 7, False),
        (8, 3, 7, False),
    ]
    assert sorted_rows(
        cluster_embeddings(vectors(spark, rows)).collect()
    ) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(vectors(spark, [])).collect() == []


def test_embedding_dedup_keeps_unrelated_sample_vectors(spark, small_dir):
    assert embedding_dedup(spark, small_dir).select(
        "n_links", "kept"
    ).distinct().collect() == [(0, True)]
