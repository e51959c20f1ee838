"""Test near-duplicate vector detection against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from shardwright.llm import embeddings
from shardwright.llm.cliques import NO_CLIQUE, assign_cliques, find_centres
from shardwright.llm.embeddings import (
    CollisionCounting,
    collision_counts,
    find_near_duplicate_vectors,
)
from shardwright.llm.tiles import into_tiles
from tests.comparison import rows
from tests.llm.corpus import connected_components, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vectors_with_cosine(vectors, cosine, rng):
    """Return the normalised inputs and random unit vectors with exactly the given cosine similarity to them."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return unit_vectors, cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_rank_based_collision_counts_match_distance_based_counts():
    queries, candidates = np.split(
        np.random.default_rng(0).integers(-9, 9, (20, 556)).astype(float), [300], axis=1
    )
    counts = np.vstack(
        [counts for _, counts in collision_counts(queries, candidates, radius=2)]
    )
    assert np.array_equal(
        counts, (np.abs(queries[:, :, None] - candidates[:, None]) <= 2).sum(axis=0)
    )


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_meets_target_recall_at_threshold_with_few_false_positives(recall):
    rng = np.random.default_rng(1)
    true_positives = []
    false_positives = []
    for seed in range(20):
        method = CollisionCounting(recall=recall, seed=seed)
        left, right = make_vectors_with_cosine(
            rng.standard_normal((500, 64)), method.threshold, rng
        )
        same_cell = [
            method.cells(left, 8, repetition) == method.cells(right, 8, repetition)
            for repetition in range(method.repetitions(8))
        ]
        similar_collisions, unrelated_collisions = (
            np.abs(method.project(left) - method.project(targets)) <= method.radius
            for targets in (right, right[::-1])
        )
        true_positives.append(
            np.any(same_cell, axis=0)
            & (similar_collisions.sum(axis=0) >= method.min_collisions)
        )
        false_positives.append(
            unrelated_collisions.sum(axis=0) >= method.min_collisions
        )
    assert np.mean(true_positives) >= recall and np.mean(false_positives) < 0.001


def test_vector_replication_grows_sublinearly_with_label_size():
    method = CollisionCounting()
    small_label_bits, large_label_bits = (
        method.cell_bits(num_vectors) for num_vectors in (1000, 10**10)
    )
    assert (
        method.repetitions(small_label_bits) == 1
        and method.repetitions(large_label_bits) < 250
    )
    assert 10**10 / 2**large_label_bits <= method.block_vectors


@pytest.mark.parametrize("centre_sample", [2048, 1], ids=["cliques", "no_cliques"])
@pytest.mark.parametrize(
    "block_vectors", [2048, 100, 12], ids=["one_tile", "tiles", "cells"]
)
def test_links_and_components_match_brute_force(table, block_vectors, centre_sample):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((25, 32))[np.minimum(rng.integers(0, 38, 500), 24)]
    points = make_vectors_with_cosine(centres, rng.uniform(0.93, 1, (500, 1)), rng)[
        1
    ] * rng.uniform(0.1, 9, (500, 1))
    points = np.vstack([points, points[:20], np.tile(points[0], (60, 1))])
    ids = rng.permutation(len(points)) - 100
    labels = (rng.random(len(points)) < 0.2).astype(int)

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    roots = connected_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    expected = sorted(
        (vec_id, row.sum(), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, row in zip(ids.tolist(), adjacency)
    )

    method = CollisionCounting(block_vectors=block_vectors, centre_sample=centre_sample)
    assert (method.cell_bits(400) > 0) == (block_vectors == 12)
    vectors_df = with_conflicting_columns(
        table(zip(ids.tolist(), points.tolist(), labels.tolist()), VECTORS_SCHEMA)
    )
    assert rows(find_near_duplicate_vectors(vectors_df, method)) == expected


def test_clique_members_meet_threshold_even_on_opposite_sides_of_centre():
    angles = np.radians(
        np.concatenate([np.linspace(-25, 25, 201), np.linspace(88, 92, 30), [180, 181]])
    )
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    clique_ids = assign_cliques(
        unit_vectors, find_centres(unit_vectors, 0.93, least=30), 0.93
    )
    same_clique = (clique_ids[:, None] == clique_ids) & (clique_ids != NO_CLIQUE)
    assert 0.93 <= (unit_vectors @ unit_vectors.T)[same_clique].min() < 0.935
    assert same_clique[201:231, 201:231].all() and not same_clique[231:].any()


def test_skips_pairwise_comparison_within_large_near_duplicate_group(
    table, monkeypatch
):
    replication_factors = []

    def spy_into_tiles(*args, **kwargs):
        tiles_df = into_tiles(*args, **kwargs)
        replication_factors.append(
            tiles_df.groupBy("vec_id", "repetition")
            .count()
            .agg({"count": "avg"})
            .first()[0]
        )
        return tiles_df

    monkeypatch.setattr(embeddings, "into_tiles", spy_into_tiles)
    rng = np.random.default_rng(3)
    points = np.vstack(
        [
            make_vectors_with_cosine(np.ones((3000, 32)), 0.999, rng)[1],
            rng.standard_normal((300, 32)),
        ]
    )
    vectors_df = table(
        [(vec_id, point, 1) for vec_id, point in enumerate(points.tolist())],
        VECTORS_SCHEMA,
    )
    actual = rows(
        find_near_duplicate_vectors(vectors_df, CollisionCounting(block_vectors=32))
    )
    assert actual == [
        (vec_id, 2999, 0, vec_id == 0) if vec_id < 3000 else (vec_id, 0, vec_id, True)
        for vec_id in range(3300)
    ]
    assert replication_factors[0] < 2


def test_finds_centre_for_expensive_group_with_small_fraction_of_rows(
    table, monkeypatch
):
    captured_centres = []

    def spy_find_centres(*args):
        captured_centres.append(find_centres(*args))
        return captured_centres[-1]

    monkeypatch.setattr(embeddings, "find_centres", spy_find_centres)
    rng = np.random.default_rng(4)
    points = np.vstack(
        [
            make_vectors_with_cosine(np.ones((100, 32)), 0.999, rng)[1],
            rng.standard_normal((9900, 32)),
        ]
    )
    input_rows = [
        (vec_id, point, max(vec_id, 99)) for vec_id, point in enumerate(points.tolist())
    ]
    result_df = find_near_duplicate_vectors(
        table(input_rows, VECTORS_SCHEMA),
        CollisionCounting(block_vectors=32, centre_sample=32),
    )
    assert rows(result_df.filter("n_links > 0")) == [
        (vec_id, 99, 0, vec_id == 0) for vec_id in range(100)
    ]
    assert [len(centres) for centres in captured_centres] == [1]


def test_invalid_rows_have_no_links(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unlinked_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    unlinked_rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0, 0.0], 1),
        (33, [1.0, 1.0], 2),
    ]
    linked_rows = [
        (1, [1e300, 1e300], 1),
        (2, [1e-300, 1.1e-300], 1),
        (2, [1e-300, 1.1e-300], 1),
    ]
    actual = rows(
        find_near_duplicate_vectors(
            table([(None, [1.0, 1.0], 1), *linked_rows, *unlinked_rows], VECTORS_SCHEMA)
        )
    )
    assert actual[:4] == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
    ]
    assert actual[4:] == [(vec_id, 0, vec_id, True) for vec_id, _, _ in unlinked_rows]


def test_empty_input_returns_no_rows(table):
    assert rows(find_near_duplicate_vectors(table([], VECTORS_SCHEMA))) == []
