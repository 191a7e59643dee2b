"""Exact inner-product search within one sorted segment of a pivot-distance index.

By the triangle inequality, the distance from a vector to a query is at least the difference of their
pivot distances. ``q . x = (|q|^2 + |x|^2 - |q - x|^2) / 2`` turns that into an upper bound on the score.
"""

from typing import NamedTuple

import numpy as np

from lobbygraph.llm.arrays import concat_ranges, run_starts

ANNULUS_ROWS = 256
NO_SCORE = np.iinfo(np.int64).min
# Sentinel for scores below the supported range. Underflow is an error only if it reaches the final top k.
UNDERFLOW_SCORE = NO_SCORE + 1
OVERFLOW_MESSAGE = "a score among the best matches does not fit 64 bits"
# Upper bounds are padded by this fraction of the squared norms, which far exceeds any rounding error.
ROUNDING_MARGIN = 1e-6


class Annuli(NamedTuple):
    """Per-annulus statistics: minimum radius, maximum radius and maximum squared vector norm."""

    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def inner_products(
    left: np.ndarray, right: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    dim = min(left.shape[1], right.shape[1])
    return left[:, :dim].astype(dtype) @ right[:, :dim].astype(dtype).T


def pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        squared_norms(vectors)[:, None]
        + squared_norms(pivots)
        - 2 * inner_products(vectors, pivots)
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def score_upper_bounds(
    query_sq_norms: np.ndarray,
    pivot_distances: np.ndarray,
    pivot_sq_norms: np.ndarray | float,
    annuli: Annuli,
) -> np.ndarray:
    """Return an upper bound on each query's score in each annulus, given its distance to that annulus's pivot."""
    min_distances = np.maximum(
        np.maximum(annuli.inner - pivot_distances, pivot_distances - annuli.outer), 0
    )
    sq_norm_sums = query_sq_norms[:, None] + annuli.longest
    upper_bounds = (sq_norm_sums - min_distances**2) / 2 + ROUNDING_MARGIN * (
        sq_norm_sums + pivot_sq_norms
    )
    return np.where(np.isfinite(upper_bounds), upper_bounds, np.inf)


def _checked_inner_products(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute the inner products selected by ``mask`` using arbitrary-precision integers.

    Raises ``OverflowError`` if a score exceeds int64, since that score would rank first.
    """
    to_python_int = np.frompyfunc(int, 1, 1)
    scores = np.where(
        mask, inner_products(to_python_int(left), to_python_int(right), object), 0
    )
    if scores.max() > np.iinfo(np.int64).max:
        raise OverflowError(OVERFLOW_MESSAGE)
    return np.maximum(scores, UNDERFLOW_SCORE).astype(np.int64)


class TopKAccumulator:
    """Tracks the top ``k`` rows by score for each query in a block, breaking ties by lowest id.

    ``lower_bounds`` are per-query scores that ``k`` rows elsewhere in the index are known to reach.
    ``scored`` counts the inner products that could not be pruned.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        lower_bounds: np.ndarray,
        k: int,
    ) -> None:
        self._query_ids = query_ids
        self._queries = queries
        self._floors = lower_bounds
        self._query_squares = squared_norms(queries)
        self._scores = np.full((len(queries), k), NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self.scored = 0

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index within the block, the row id and the score of each current top-k entry."""
        is_filled = self._scores > NO_SCORE
        return np.nonzero(is_filled)[0], self._ids[is_filled], self._scores[is_filled]

    def search(
        self,
        query_indices: np.ndarray,
        pivot: np.ndarray,
        radii: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Search one pivot's rows, sorted by ``radii``, for the queries in ``query_indices``.

        Each query visits the annuli in descending order of upper bound, moving outwards from its own
        pivot distance, and stops once the bound falls below its ``k``-th best score.
        """
        starts = np.arange(0, len(ids), ANNULUS_ROWS)
        max_sq_norms = np.maximum.reduceat(squared_norms(vectors), starts)
        annuli = Annuli(
            np.minimum.reduceat(radii, starts),
            np.maximum.reduceat(radii, starts),
            max_sq_norms,
        )
        pivot_distances = pairwise_distances(self._queries[query_indices], pivot[None])
        upper_bounds = score_upper_bounds(
            self._query_squares[query_indices], pivot_distances, pivot @ pivot, annuli
        )

        ranks = np.argsort(np.argsort(-upper_bounds, axis=1), axis=1)
        next_rank = 0
        while next_rank < len(starts):
            # Advance all queries in exponentially growing steps, so each annulus is scored against many at once.
            should_scan = (
                (ranks >= next_rank)
                & (ranks <= 4 * next_rank)
                & (upper_bounds >= self._bars(query_indices)[:, None])
            )
            if not should_scan.any():
                return
            for annulus in np.flatnonzero(should_scan.any(axis=0)):
                rows = slice(starts[annulus], starts[annulus] + ANNULUS_ROWS)
                self._offer(
                    query_indices[should_scan[:, annulus]],
                    ids[rows],
                    vectors[rows],
                    max_sq_norms[annulus],
                )
            next_rank = 4 * next_rank + 1

    def _bars(self, query_indices: np.ndarray) -> np.ndarray:
        return np.maximum(self._scores[query_indices, -1], self._floors[query_indices])

    def _offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        max_sq_norm: float,
    ) -> None:
        non_self_mask = ids != self._query_ids[query_indices, None]
        squared_bound = self._query_squares[query_indices].max() * max_sq_norm
        if squared_bound < 2.0**124:
            # Doubles are faster, and exact as long as no sum can exceed 2^53.
            dtype = np.float64 if squared_bound < 2.0**104 else np.int64
            scores = inner_products(
                self._queries[query_indices], vectors, dtype
            ).astype(np.int64)
        else:
            scores = _checked_inner_products(
                self._queries[query_indices], vectors, non_self_mask
            )
        self.scored += scores.size
        hit_queries, hit_rows = np.nonzero(
            (scores >= self._bars(query_indices)[:, None]) & non_self_mask
        )
        updated_queries = np.unique(query_indices[hit_queries])
        k = self._scores.shape[1]

        all_query_indices = np.concatenate(
            (query_indices[hit_queries], np.repeat(updated_queries, k))
        )
        all_scores = np.concatenate(
            (scores[hit_queries, hit_rows], self._scores[updated_queries].ravel())
        )
        all_ids = np.concatenate((ids[hit_rows], self._ids[updated_queries].ravel()))
        order = np.lexsort((all_ids, ~all_scores, all_query_indices))
        top_k_indices = order[
            concat_ranges(
                run_starts(all_query_indices[order]), np.full(len(updated_queries), k)
            )
        ].reshape(-1, k)
        self._scores[updated_queries], self._ids[updated_queries] = (
            all_scores[top_k_indices],
            all_ids[top_k_indices],
        )
