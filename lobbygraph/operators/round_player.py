"""Runs consecutive rounds on a bounded prefix of one queue within a single task.

Each round depends on the previous result, so running one Spark job per round would be dominated
by scheduling overhead. This module is pickled by value for the executors, so it imports nothing
from ``lobbygraph``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ROUND_RESULT_SCHEMA = pa.schema(
    {"round_no": "int64", "queue_size": "int64", "seat": "int32", "score": "float64"}
)


class RoundConfig(NamedTuple):
    weights: list[float]
    player_chances: list[float]
    partners: int
    rank_decimals: int


def play_queue_prefix(prefix: pa.Table, config: RoundConfig) -> pa.Table:
    """Return a queue prefix's matched players with their round's ``head`` and ``ROUND_RESULT_SCHEMA`` fields.

    Each player's ``cohort`` array holds the cohort's first, next and last round, full size and buckets.
    """
    prefix = prefix.sort_by("position")
    cohorts = (
        prefix["cohort"].combine_chunks().flatten().to_numpy().reshape(len(prefix), -1)
    )
    player_rows, head_rows, *result_columns = zip(*_seats(cohorts, config))
    matches = prefix.select(["queue", "priority"]).take(list(player_rows))
    matches = matches.append_column("head", prefix["priority"].take(list(head_rows)))
    for field, values in zip(ROUND_RESULT_SCHEMA, result_columns):
        matches = matches.append_column(field, pa.array(values, field.type))
    return matches


def _seats(players: np.ndarray, config: RoundConfig) -> Iterator[tuple]:
    """Yield seat assignments until all rounds finish or the next may need a player outside the prefix."""
    # Cohorts are consumed in FIFO order, so one cursor per cohort tracks the remaining players.
    sorted_rows = np.lexsort(players.T)
    cursors = np.r_[
        0,
        1
        + np.flatnonzero(
            (players[sorted_rows[1:]] != players[sorted_rows[:-1]]).any(axis=1)
        ),
    ]
    end_offsets = np.r_[cursors[1:], len(sorted_rows)]

    cohorts = players[sorted_rows[cursors]]
    start_round, last_round, remaining = cohorts[:, 1:4].T.copy()
    num_attributes = len(config.weights)
    bucket_codes = np.array(
        [np.unique(column, return_inverse=True)[1] for column in cohorts[:, 4:].T]
    )
    buckets = bucket_codes * num_attributes + np.arange(num_attributes)[:, None]
    bucket_weights = np.resize(config.weights, buckets.max() + 1)

    def pop_longest_waiting(cohort_indices: np.ndarray) -> tuple[int, int]:
        cohort = cohort_indices[sorted_rows[cursors[cohort_indices]].argmin()]
        cursors[cohort] += 1
        remaining[cohort] -= 1
        return cohort, sorted_rows[cursors[cohort] - 1]

    round_no = start_round.min()
    while (is_pending := (remaining > 0) & (last_round >= round_no)).any():
        round_no = max(round_no, start_round[is_pending].min())
        sizes = remaining * (is_pending & (start_round <= round_no))
        if (end_offsets - cursors < np.minimum(sizes, config.partners + 1)).any():
            return
        queue_size = sizes.sum()
        cohort, head_row = pop_longest_waiting(sizes.nonzero()[0])
        yield head_row, head_row, round_no, queue_size, 0, None

        scores = _scores(buckets, bucket_weights, sizes, cohort, config.player_chances)
        rank_keys = (scores * queue_size).round(config.rank_decimals)
        for seat in range(1, config.partners + 1):
            candidates = (scores * sizes * remaining).nonzero()[0]
            if not len(candidates):
                break
            candidate_keys = rank_keys[candidates]
            cohort, row = pop_longest_waiting(
                candidates[candidate_keys == candidate_keys.max()]
            )
            yield row, head_row, round_no, queue_size, seat, scores[cohort]
        round_no += 1


def _scores(
    buckets: np.ndarray,
    bucket_weights: np.ndarray,
    sizes: np.ndarray,
    head_cohort: int,
    probabilities: list[float],
) -> np.ndarray:
    """Compute each cohort's per-player score for a walk starting from a player in ``head_cohort``.

    Walks without restarts are accumulated from longest to shortest, as in Horner's method.
    """
    flat_buckets = buckets.ravel()
    num_attributes = len(buckets)
    rate = bucket_weights / np.maximum(
        np.bincount(flat_buckets, np.concatenate([sizes] * num_attributes)), 1
    )
    scores = np.zeros(len(sizes))
    for probability in reversed(probabilities):
        mass = scores * sizes
        mass[head_cohort] += probability
        contributions = (
            np.bincount(flat_buckets, np.concatenate([mass] * num_attributes)) * rate
        )
        scores = np.add.reduce(contributions.take(buckets))
    return scores
