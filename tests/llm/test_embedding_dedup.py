"""Tests for the grid order join against a brute-force all-pairs reference. All vectors are synthetic."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from mashtun.llm.embedding_dedup import (
    GRID_AXES,
    candidate_block_pairs,
    principal_axes,
    similar_vector_groups,
)
from mashtun.llm.grid_order import BlockJoin
from mashtun.llm.queries import embedding_near_dedup
from tests.llm.corpus import read_rows, table, with_clashing_columns
from tests.support import to_multiset


def reference_groups(rows: list[tuple], threshold: float = 0.98) -> list[tuple]:
    def normalize(vector, label):
        is_valid = (
            label is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    unit_vectors = [normalize(vector, label) for _, vector, label in rows]
    valid_indices = [
        i for i, unit_vector in enumerate(unit_vectors) if unit_vector is not None
    ]
    neighbors = {i: set() for i in range(len(rows))}
    for i in valid_indices:
        candidates = (
            j
            for j in valid_indices
            if j != i
            and (rows[i][2], len(unit_vectors[i])) == (rows[j][2], len(unit_vectors[j]))
        )
        neighbors[i] = {
            j for j in candidates if unit_vectors[i] @ unit_vectors[j] >= threshold
        }
    result = []
    for i, (key, _, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        result.append(
            (
                key,
                len(neighbors[i]),
                component_id,
                key is not None and key == component_id,
            )
        )
    return result


def make_clustered_embeddings(count: int, dim: int, seed: int) -> list[tuple]:
    """Generate clusters whose spread is close to the similarity threshold, so many pairs fall on either side of it."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(count // 10, dim))
    vectors = centroids[rng.integers(len(centroids), size=count)] + 0.15 * rng.normal(
        size=(count, dim)
    )
    vectors *= rng.uniform(0.1, 9, (count, 1))
    return list(
        zip(
            rng.permutation(count).tolist(),
            vectors.tolist(),
            rng.choice([0, 0, 0, 1], count).tolist(),
        )
    )


@pytest.mark.parametrize(("width", "block_rows"), [(3, 10), (24, 100), (24, 10_000)])
def test_links_and_components_match_brute_force(spark, width, block_rows):
    rows = make_clustered_embeddings(700, width, seed=width)
    rows += [(1000 + i, *rows[0][1:]) for i in range(100)]
    result_df = similar_vector_groups(
        table(spark, "embeddings", rows), block_values=block_rows * (width + GRID_AXES)
    )
    assert to_multiset(result_df) == to_multiset(reference_groups(rows))


def test_handles_edge_case_vectors_labels_and_keys(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_vectors = [
        [1.0, 0.0],
        [1e300, 1e298],
        [1e-300, 0.0],
        [1.0, -0.0],
        [-1.0, 0.0],
        [1.0, 0.0, 0.0],
        [1.0] * 1500,
    ]
    valid_vectors += [[1.0] * 1499 + [2.0], [1.0] * 1100 + [-1.0] * 400]
    rows = [
        (i, vector, 1) for i, vector in enumerate(invalid_vectors * 2 + valid_vectors)
    ]
    rows += [
        (50, [1.0, 0.0], None),
        (51, [1.0, 0.0], None),
        (52, [1.0, 0.0], 2),
        (52, [1.0, 0.0], 2),
    ]
    rows += [(52, [0.0, 1.0], 2), (None, [0.0, 2.0], 2), (None, [5.0, 5.0], 2)]
    result_df = similar_vector_groups(
        with_clashing_columns(table(spark, "embeddings", rows))
    )
    assert to_multiset(result_df) == to_multiset(reference_groups(rows))


def test_cosine_threshold_is_an_inclusive_lower_bound(spark):
    assert Fraction(49) / math.isqrt(49**2 + 9**2 + 3**2 + 3**2) == Fraction("0.98")
    vectors = [
        [1.0, 0.0, 0.0, 0.0],
        [49.0, 9.0, 3.0, 3.0],
        [49.0, -9.0, -3.0, -3.0000000001],
    ]
    embeddings_df = table(
        spark, "embeddings", ((i, vector, i) for i, vector in enumerate(vectors))
    )
    assert to_multiset(similar_vector_groups(embeddings_df, label=None)) == to_multiset(
        [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "empty_corpus"])
def test_query_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = embedding_near_dedup(spark, data_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert to_multiset(result_df) == to_multiset(
        reference_groups(
            [tuple(row.values()) for row in read_rows(data_dir, "embeddings")]
        )
    )


def test_principal_axes_are_ordered_by_variance(spark):
    vectors = np.random.default_rng(0).normal(size=(500, 5)) * [
        0.01,
        0.01,
        0.3,
        0.1,
        0.01,
    ] + [1, 0, 0, 0, 0]
    axes = principal_axes(
        spark.createDataFrame(pa.table({"vector": vectors.tolist()})), 5
    )
    assert np.allclose(axes.T @ axes, np.eye(5)) and np.abs(axes).argmax(axis=0)[
        :2
    ].tolist() == [2, 3]


def test_distant_blocks_are_never_paired(spark, scratch):
    points_df = spark.range(300).selectExpr(
        "0 AS family", "id AS block", "array(id * 0.15D) AS point"
    )
    pairs_df = candidate_block_pairs(points_df, 0.98, scratch).select("left", "right")
    assert to_multiset(pairs_df) == to_multiset(
        [(i, j) for i in range(300) for j in (i, i + 1) if j < 300]
    )


def test_distant_intervals_within_a_block_are_pruned():
    angles = np.linspace(0, np.pi, 8000)
    arc = np.column_stack([np.cos(angles), np.sin(angles)])
    block_join = BlockJoin(
        pa.array(arc.tolist()), arc, np.ones(len(arc), np.int64), 0.999
    )
    block_join.join(len(arc))
    assert block_join.links.tolist() == [
        np.count_nonzero(arc @ point >= 0.999) - 1 for point in arc
    ]
    assert not block_join.roots.any() and block_join.compared < len(arc) ** 2 / 12


def joined(
    vectors: np.ndarray,
    duplicate_counts: np.ndarray,
    split_index: int,
    threshold: float = 0.98,
) -> BlockJoin:
    """Run a block join, assert that its link counts and component roots match brute force, and return it."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    indices = np.arange(len(vectors))
    block_join = BlockJoin(
        pa.array(vectors.tolist()),
        unit_vectors[:, :GRID_AXES],
        duplicate_counts,
        threshold,
    )
    block_join.join(split_index)
    join_side = indices if split_index == len(vectors) else indices < split_index
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        join_side[:, None] != join_side
    )
    roots = indices
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
    ):
        roots = next_roots
    assert np.array_equal(
        block_join.links, adjacency @ duplicate_counts
    ) and np.array_equal(block_join.roots, roots)
    return block_join


def test_projections_prune_most_pairs_of_random_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 64))
    vectors[-50:] = vectors[:50] + 0.2 * rng.normal(size=(50, 64))
    block_join = joined(vectors, np.ones(3000, np.int64), 3000)
    assert (
        20 < block_join.links.sum() < 100
        and block_join.computed < block_join.compared / 500
    )


@pytest.mark.parametrize("border", [700, 2000])
def test_near_duplicate_cluster_is_linked_without_pairwise_comparisons(border):
    rng = np.random.default_rng(border)
    cluster = rng.normal(size=64) + 0.03 * rng.normal(size=(2000, 64))
    assert joined(cluster, rng.integers(1, 9, 2000), border).compared == 0


@pytest.mark.parametrize("border", [900, 1800])
@pytest.mark.parametrize("threshold", [-1, 0, 0.98, 0.999])
def test_clusters_of_varying_density_match_brute_force(border, threshold):
    rng = np.random.default_rng(border)
    centroids = rng.normal(size=32) + np.repeat(
        0.13 * rng.normal(size=(3, 32)), 600, axis=0
    )
    std_devs = np.repeat([1e-7, 1e-3, 0.01, 0.03, 0.15, 0.3], 300)[:, None]
    joined(
        centroids + std_devs * rng.normal(size=(1800, 32)),
        rng.integers(1, 9, 1800),
        border,
        threshold,
    )


@pytest.mark.parametrize("width", [2, 64, 3000])
def test_float32_pruning_keeps_pairs_just_above_threshold(width):
    rng = np.random.default_rng(width)
    for delta in [1e-12, -1e-12] * 100:
        base, orthogonal = np.linalg.qr(rng.normal(size=(width, 2))).Q.T
        cosine = 0.98 + delta
        pair = [
            base.tolist(),
            (cosine * base + math.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
        for points in (np.zeros((2, 1)), np.array(pair)[:, :GRID_AXES]):
            block_join = BlockJoin(pa.array(pair), points, np.ones(2, np.int64), 0.98)
            block_join.join(1)
            assert block_join.links.tolist() == [int(delta > 0)] * 2
