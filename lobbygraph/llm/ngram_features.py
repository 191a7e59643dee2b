"""Sparse TF-IDF vectorization of texts using hashed character n-grams."""

from typing import NamedTuple

import numpy as np

from lobbygraph.llm.arrays import run_starts
from lobbygraph.llm.folding import fold_texts

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS


class SparseRows(NamedTuple):
    """CSR matrix with no empty rows. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.features[row_slice], self.values[row_slice]

    def times(
        self, weights: np.ndarray, row_indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Multiply all rows, or only those in ``row_indices``, by a weight matrix with one row per feature."""
        rows = map(
            self.row,
            range(len(self.bounds) - 1) if row_indices is None else row_indices,
        )
        products = [
            values @ weights.take(features, axis=0) for features, values in rows
        ]
        return np.array(products).reshape(-1, weights.shape[1])

    def hashed_into(self, width: int) -> "SparseRows":
        """Return the rows with feature indices reduced modulo ``width``, summing the values of colliding features."""
        if self.features.max() < width:
            return self
        row_starts = np.arange(len(self.bounds)) * width
        flat_indices = (
            np.repeat(row_starts[:-1], np.diff(self.bounds)) + self.features % width
        )
        unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
        values = np.bincount(inverse, self.values).astype(self.values.dtype)
        return SparseRows(
            np.searchsorted(unique_indices, row_starts),
            (unique_indices % width).astype(self.features.dtype),
            values,
        )


def ngram_counts(texts: list[str]) -> SparseRows:
    """Count the hashed character n-grams of length 1 to 3 in each text of a batch, after normalization.

    A normalized text always has a leading space, so no row is empty.
    """
    symbols, offsets, _ = fold_texts(texts)
    row_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets)
    )
    hashes = np.ones(len(symbols), np.uint32)
    keys = []
    for shift in range(MAX_NGRAM_LENGTH):
        last_symbols = symbols[shift:]
        hashes = (hashes[: len(last_symbols)] + last_symbols) * 0x9E3779B1
        hashes ^= hashes >> 15
        start_row_keys = row_keys[: len(last_symbols)]
        keys.append(
            (start_row_keys | (hashes & (NUM_FEATURES - 1)))[
                start_row_keys == row_keys[shift:]
            ]
        )
    sorted_keys = np.sort(np.concatenate(keys))
    starts = run_starts(sorted_keys)
    unique_keys = sorted_keys[starts]
    row_offsets = np.searchsorted(
        unique_keys >> FEATURE_BITS, np.arange(len(texts) + 1)
    )
    return SparseRows(
        row_offsets,
        (unique_keys & (NUM_FEATURES - 1)).astype(np.int32),
        np.diff(starts, append=len(sorted_keys)),
    )


def tf_idf(texts: list[str], idf: np.ndarray) -> SparseRows:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequency scaling."""
    counts = ngram_counts(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf.take(counts.features)
    norms = np.sqrt(np.add.reduceat(values * values, counts.bounds[:-1]))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.bounds)))
