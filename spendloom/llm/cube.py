"""Balanced sampling by the cube method (Deville and Tillé, 2004) on one shard of documents.

Each document has an inclusion probability. The flight phase applies a zero-mean random walk that
preserves both the sum and the size-weighted sum of these probabilities, until nearly all are 0 or
1. Each document therefore keeps its inclusion probability in expectation, while the sample's
document and token counts are fixed in advance.
"""

from __future__ import annotations

import numpy as np

LANDING_SIZE = 8

_SETTLED_TOLERANCE = 1e-9
# A document is dominant if its squared size exceeds this share of the undecided documents' total.
_DOMINANT_SHARE = 0.05


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Drive all but at most `LANDING_SIZE` probabilities to 0 or 1, preserving both totals.

    Large documents are decided first, while many small ones are still available to offset them.
    This leaves small documents for the landing phase, which cannot preserve the totals exactly.
    """
    probs = probs.astype(float)
    sizes = sizes.astype(float)
    undecided = np.argsort(-sizes, kind="stable")
    while True:
        undecided = undecided[(probs[undecided] > 0) & (probs[undecided] < 1)]
        if len(undecided) <= LANDING_SIZE:
            return probs
        squared_sizes = sizes[undecided] ** 2
        dominant_move = None
        if squared_sizes[0] > _DOMINANT_SHARE * squared_sizes.sum():
            dominant_move = _largest_vs_rest_direction(undecided, probs, sizes)
        groups, directions = dominant_move or _triple_directions(undecided, sizes)
        probs[groups] = _random_walk_step(probs[groups], directions, rng)


def _largest_vs_rest_direction(
    undecided: np.ndarray, probs: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return a null-space direction in which the other documents jointly offset the largest."""
    others = undecided[1:]
    weights = probs[others] * (1 - probs[others])
    weights /= weights.sum()
    mean = weights @ sizes[others]
    variance = weights @ (sizes[others] - mean) ** 2
    if variance < 1e-6:
        return None
    slope = (sizes[undecided[0]] - mean) / variance
    return (
        undecided[None],
        np.append(1, -weights * (1 + slope * (sizes[others] - mean)))[None],
    )


def _triple_directions(
    undecided: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group the larger half into triples, each with a direction orthogonal to both constraints."""
    triples = undecided[: len(undecided) // 6 * 3].reshape(-1, 3)
    directions = sizes[triples[:, [1, 2, 0]]] - sizes[triples[:, [2, 0, 1]]]
    directions[~directions.any(axis=1)] = [1, -1, 0]
    return triples, directions


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Take a zero-mean step along each row's direction until one probability reaches 0 or 1."""
    magnitudes = np.abs(directions)

    def max_step(slack: np.ndarray) -> np.ndarray:
        return np.divide(
            slack, magnitudes, out=np.full_like(slack, np.inf), where=magnitudes > 0
        ).min(axis=1)

    forward_slack = np.where(directions > 0, 1 - probs, probs)
    forward = max_step(forward_slack)
    backward = max_step(1 - forward_slack)
    step = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + step[:, None] * directions
    return np.where(
        np.abs(updated - updated.round()) < _SETTLED_TOLERANCE,
        np.abs(updated.round()),
        updated,
    )


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the undecided probabilities, minimising the error in tokens, then in documents."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    roundings = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    deltas = roundings - probs[undecided]
    token_error = np.abs(deltas @ sizes[undecided]).round(6)
    document_error = np.abs(deltas.sum(axis=1)).round(6)
    best = np.lexsort((rng.random(len(roundings)), document_error, token_error))[0]
    rounded = probs.copy()
    rounded[undecided] = roundings[best]
    return rounded
