"""Exact sums of ranks and their products within one task."""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa

# Row count and sums of a, a * a and a * b, over the rows where fields a and b are both present.
MOMENTS = ("rows", "total", "squares", "products")
MOMENT_SCHEMA = "a long, b long, " + ", ".join(
    f"{name} decimal(38, 0)" for name in MOMENTS
)
# Ranks are split into digits of this bit width so that per-batch sums of products are exact in float64.
DIGIT_BITS = 14


def task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one task's ``MOMENTS`` for every ordered pair of fields. Missing ranks are encoded as 0."""
    partials = (
        batch_moments(batch["ranks"].flatten().to_numpy().reshape(len(batch), -1))
        for batch in batches
    )
    if (first := next(partials, None)) is not None:
        sums = [
            pa.array(moment.ravel().tolist(), pa.decimal128(38, 0))
            for moment in sum(partials, first)
        ]
        yield pa.record_batch(
            [*np.indices(first.shape[1:]).reshape(2, -1), *sums],
            names=["a", "b", *MOMENTS],
        )


def batch_moments(ranks: np.ndarray) -> np.ndarray:
    def sum_products(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
        return (left.T @ right).astype(np.int64).astype(object) << shift

    valid_mask = (ranks > 0).astype(float)
    shifts = range(0, int(ranks.max()).bit_length(), DIGIT_BITS)
    digits = {
        shift: (ranks >> shift & (1 << DIGIT_BITS) - 1).astype(float)
        for shift in shifts
    }
    total = sum(sum_products(digits[shift], valid_mask, shift) for shift in shifts)
    squares = sum(
        sum_products(digits[i] * digits[j], valid_mask, i + j)
        for i, j in product(shifts, shifts)
    )
    products = sum(
        sum_products(digits[i], digits[j], i + j) for i, j in product(shifts, shifts)
    )
    return np.stack((sum_products(valid_mask, valid_mask, 0), total, squares, products))
