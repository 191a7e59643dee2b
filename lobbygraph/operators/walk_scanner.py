"""Rank one queue's signatures for a shard of walks within a task.

This module is pickled by value for the workers, so it must not import from the library.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SCORES_PER_BATCH = 1_000_000


class ScanConfig(NamedTuple):
    weights: list[float]
    player_chances: list[float]
    need: int
    quality: float
    rank_decimals: int


def scan_walks(seeds: pa.Table, signatures: pa.Table, config: ScanConfig) -> pa.Table:
    """For each walk in ``seeds``, return the signatures that may contain one of its top ``need`` players.

    Seeds have a 1-based ``walk_no``. Signatures have a ``players`` count, an ``eligible``
    count, and the ``first_priority`` among the eligible players.

    If ``quality`` is below 1, every walk must have a single seed. A walk short-circuits to its seed's
    signature if that has enough eligible players and scores above ``quality`` times the upper bound.
    """
    seeds, signatures = seeds.sort_by("walk_no"), signatures.sort_by("first_priority")
    player_counts = signatures["players"].to_numpy()
    eligible = signatures["eligible"].to_numpy()
    signature_values = signatures["signature"].to_pylist()
    row_by_signature = {
        tuple(signature): row for row, signature in enumerate(signature_values)
    }
    seed_signatures = np.array(
        [
            row_by_signature[tuple(signature)]
            for signature in seeds["signature"].to_pylist()
        ]
    )

    buckets = np.array(
        [np.unique(column, return_inverse=True)[1] for column in zip(*signature_values)]
    )
    bucket_counts = buckets.max(axis=1) + 1
    bucket_offsets = np.cumsum(bucket_counts) - bucket_counts
    buckets += bucket_offsets[:, None]
    basis = _compute_basis(
        buckets,
        player_counts,
        np.repeat(config.weights, bucket_counts),
        config.player_chances,
    )

    results = []
    needs_scan = np.ones(len(seeds), bool)
    if config.quality < 1:
        seed_scores = sum(
            basis[src, dst]
            for src in buckets[:, seed_signatures]
            for dst in buckets[:, seed_signatures]
        )
        upper_bounds = (
            np.maximum.reduceat(basis, bucket_offsets, axis=1)
            .sum(axis=1)[buckets[:, seed_signatures]]
            .sum(axis=0)
        )
        needs_scan = (eligible[seed_signatures] < config.need) | (
            seed_scores <= config.quality * upper_bounds
        )
        results.append(
            (
                np.flatnonzero(~needs_scan),
                seed_signatures[~needs_scan],
                seed_scores[~needs_scan],
            )
        )
    for seed_idx, start_mass in _starts(
        seeds,
        buckets[:, seed_signatures],
        len(basis),
        SCORES_PER_BATCH // len(player_counts) + 1,
    ):
        seed_idx, shares = (
            seed_idx[needs_scan[seed_idx]],
            start_mass[needs_scan[seed_idx]] @ basis,
        )
        scores = sum(shares[:, column] for column in buckets) * (eligible > 0)
        keys = np.where(
            scores > 0, (scores * player_counts.sum()).round(config.rank_decimals), -1.0
        )
        walk_idx, signature_idx = _top_k_mask(keys, eligible, config.need).nonzero()
        results.append(
            (seed_idx[walk_idx], signature_idx, scores[walk_idx, signature_idx])
        )

    seed_idx, signature_idx, score = map(np.concatenate, zip(*results))
    return (
        seeds.select(["queue", "walk"])
        .take(seed_idx)
        .append_column("signature", signatures["signature"].take(signature_idx))
        .append_column("score", pa.array(score))
        .append_column(
            "rank_key",
            pa.array((score * player_counts.sum()).round(config.rank_decimals)),
        )
    )


def _compute_basis(
    buckets: np.ndarray,
    player_counts: np.ndarray,
    weights: np.ndarray,
    probabilities: list[float],
) -> np.ndarray:
    """Build the basis matrix: entry (i, j) is the score a start in bucket i contributes to each player in bucket j."""
    cooccurrence = np.zeros((len(weights), len(weights)))
    for src in buckets:
        for dst in buckets:
            np.add.at(cooccurrence, (src, dst), player_counts)
    weight_per_player = weights / cooccurrence.diagonal()
    basis = np.zeros_like(cooccurrence)
    visits = np.diag(weight_per_player)
    for probability in probabilities:
        basis += probability * visits
        visits = (visits @ cooccurrence) * weight_per_player
    return basis


def _starts(
    seeds: pa.Table, buckets: np.ndarray, width: int, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of walks: the row index of each walk's first seed, and its total seed mass per bucket."""
    walk_no = seeds["walk_no"].to_numpy() - 1
    mass = seeds["mass"].to_numpy()
    seed_offsets = np.searchsorted(walk_no, np.arange(walk_no[-1] + 2))
    for start in range(0, walk_no[-1] + 1, batch_size):
        bounds = seed_offsets[start : start + batch_size + 1]
        rows = slice(bounds[0], bounds[-1])
        start_mass = np.zeros((len(bounds) - 1, width))
        for column in buckets:
            np.add.at(start_mass, (walk_no[rows] - start, column[rows]), mass[rows])
        yield bounds[:-1], start_mass


def _top_k_mask(keys: np.ndarray, eligible: np.ndarray, need: int) -> np.ndarray:
    """Return a per-row mask of the top keys covering ``need`` players, with up to ``need`` ties at the cutoff."""
    k = min(need, keys.shape[1])
    top_idx = np.argpartition(-keys, k - 1, axis=1)[:, :k]
    top_idx = np.take_along_axis(
        top_idx, np.argsort(-np.take_along_axis(keys, top_idx, axis=1), axis=1), axis=1
    )
    cutoff_rank = np.minimum(
        (eligible[top_idx].cumsum(axis=1) < need).sum(axis=1, keepdims=True), k - 1
    )
    cutoff = np.take_along_axis(
        keys, np.take_along_axis(top_idx, cutoff_rank, axis=1), axis=1
    )
    is_tied = keys == cutoff
    return (keys >= 0) & (
        (keys > cutoff) | (is_tied & (is_tied.cumsum(axis=1) <= need))
    )
