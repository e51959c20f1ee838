"""Detect large cliques of near-duplicate vectors, whose members need no pairwise comparison.

By the triangle inequality, vectors within half the threshold angle of a centre are all linked,
so their links can be counted without generating pairs. This holds for any centre. The choice only
affects how much work is saved, so centres can be estimated from a sample.
"""

from __future__ import annotations

import math

import numpy as np

NO_CLIQUE = -1
# Much larger than the cosine rounding error, so no pair of members can fall below the threshold.
COSINE_MARGIN = 1e-9


def find_centres(unit_vectors: np.ndarray, threshold: float, least: int) -> np.ndarray:
    """Return the normalized centroid of each group of `least` or more neighbours of one vector, largest first."""
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    centres = []
    degrees = adjacency.sum(axis=1)
    is_unassigned = np.ones(len(unit_vectors), bool)
    while degrees.max() >= least:
        in_group = adjacency[degrees.argmax()] & is_unassigned
        vector_sum = unit_vectors[in_group].sum(axis=0)
        centres.append(vector_sum / np.linalg.norm(vector_sum))
        degrees -= adjacency[:, in_group].sum(axis=1)
        is_unassigned &= ~in_group
    return np.reshape(centres, (-1, unit_vectors.shape[1]))


def assign_cliques(
    unit_vectors: np.ndarray, centres: np.ndarray, threshold: float
) -> np.ndarray:
    """Return, per vector, the index of the first centre within half the threshold angle, or `NO_CLIQUE`."""
    if not len(centres):
        return np.full(len(unit_vectors), NO_CLIQUE)
    is_close = (
        unit_vectors @ centres.T >= math.cos(math.acos(threshold) / 2) + COSINE_MARGIN
    )
    return np.where(is_close.any(axis=1), is_close.argmax(axis=1), NO_CLIQUE)
