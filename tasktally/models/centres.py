"""Weighted k-means for a small summary that Spark has aggregated."""

import numpy as np

_RESTARTS = 16
_MAX_ITERATIONS = 100


def fit_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return up to ``k`` centres from the best of several seeded k-means++ runs."""
    rng = np.random.default_rng(0)
    initializations = [_init_centres(points, weights, k, rng) for _ in range(_RESTARTS)]
    candidates = [
        _refine_centres(points, weights, initial) for initial in initializations
    ]
    return min(
        candidates,
        key=lambda centres: weights @ squared_distances(points, centres).min(axis=1),
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centre."""
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    indices, sampling_weights = [], weights
    while len(indices) < k and sampling_weights.sum() > 0:
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points, points[indices]).min(
            axis=1
        )
    return points[indices]


def _refine_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        assignments = squared_distances(points, centres).argmin(axis=1)
        member_weights = (assignments == np.unique(assignments)[:, None]) * weights
        new_centres = (
            member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres
