"""Matrix-free solver for the leading eigenpairs of a covariance matrix, using only products with thin matrices.

Based on Zhou, Saad, Tiago and Chelikowsky, "Self-Consistent-Field Calculations Using Chebyshev-Filtered
Subspace Iteration" (2006). A Chebyshev polynomial is bounded by 1 on the unwanted part of the spectrum
and grows faster outside it than any other such polynomial. Each product is a pass over the data, so
the number of products is the only cost that matters.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MatmulFn = Callable[[np.ndarray], np.ndarray]

# A few hundred times machine epsilon, relative to the largest eigenvalue.
TOLERANCE = 2.0**-44
MAX_DEGREE = 8
MIN_OVERSAMPLING = 4
# If two filter iterations reduce the residual by less than this factor, the block ends inside an eigenvalue cluster.
MIN_GAIN = 10
# Minimum gap between the damped interval and the smallest requested eigenvalue, relative to the interval's length.
MIN_SPECTRAL_GAP = 0.02
LANCZOS_STEPS = range(6, 32)


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, with their unit eigenvectors as columns.

    ``residual`` measures convergence: the maximum norm of ``V q - e q``, relative to the largest eigenvalue.
    """

    values: np.ndarray
    vectors: np.ndarray
    residual: float


def leading_eigenpairs(
    matmul: MatmulFn, dimensions: int, k: int, tolerance: float = TOLERANCE
) -> Eigenpairs:
    """Compute the top ``k`` eigenpairs of a nonzero positive semidefinite matrix, or all if it has fewer.

    Repeats filtering, QR and Rayleigh-Ritz until the residual is within ``tolerance``. The block is oversampled
    and grows whenever convergence stalls, so the loop also terminates for repeated or clustered eigenvalues.
    """
    rng = np.random.default_rng(0)
    operator = _LanczosOperator(matmul, rng.normal(size=(dimensions, 1)))
    oversampling = max(k // 2, MIN_OVERSAMPLING)
    block = rng.normal(size=(dimensions, k + oversampling))
    residuals = []
    while True:
        basis = np.linalg.qr(block).Q
        values, vectors, products = _rayleigh_ritz(basis, operator.times(basis))
        residuals.append(
            np.linalg.norm(products - vectors * values, axis=0)[:k].max() / values[0]
        )
        if residuals[-1] <= tolerance or len(values) == dimensions:
            return Eigenpairs(values[:k], vectors[:, :k], float(residuals[-1]))

        kth_value = values[k - 1]
        lower = min(operator.lower_bound(), values[-1])
        upper = min(values[-1], kth_value - MIN_SPECTRAL_GAP * (kth_value - lower))
        center = (upper + lower) / 2
        radius = max((upper - lower) / 2, TOLERANCE * values[0])
        degree = _degree_for_gain(
            residuals[-1] / tolerance, (kth_value - center) / radius
        )
        block = apply_chebyshev_filter(
            operator.times, vectors, products, center, radius, degree
        )
        if len(residuals) > 2 and MIN_GAIN * residuals[-1] > residuals[-3]:
            block = np.hstack((block, rng.normal(size=(dimensions, oversampling))))
            residuals = []


def apply_chebyshev_filter(
    matmul: MatmulFn,
    block: np.ndarray,
    products: np.ndarray,
    center: float,
    radius: float,
    degree: int,
) -> np.ndarray:
    """Return a basis of ``T((V - center) / radius) block`` for ``T`` of this degree, given ``products = V block``.

    The recurrence still holds when both terms are right-multiplied by the same matrix, so each term is
    orthonormalized to keep a dominant eigenvalue from causing loss of precision in the others.
    """
    previous = block
    current = (products - center * block) / radius
    for _ in range(degree - 1):
        current, r_factor = np.linalg.qr(current)
        previous = np.linalg.solve(r_factor.T, previous.T).T
        previous, current = (
            current,
            2 * (matmul(current) - center * current) / radius - previous,
        )
    return current


def _degree_for_gain(gain: float, x: float) -> int:
    """Return the polynomial degree needed to reach ``gain`` at ``x``, plus one, capped at ``MAX_DEGREE``."""
    growth_rate = np.arccosh(max(x, 1 + MIN_SPECTRAL_GAP))
    return min(int(np.arccosh(gain) / growth_rate) + 2, MAX_DEGREE)


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values (descending), Ritz vectors and their matrix products for an orthonormal basis."""
    values, rotation = np.linalg.eigh(basis.T @ products)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


class _LanczosOperator:
    """Linear operator that adds a column to each product for a Lanczos step, to estimate the spectrum's lower bound.

    A narrower damped interval gives a sharper filter, and a flat spectrum has a lower bound far above 0.
    """

    def __init__(self, matmul: MatmulFn, start: np.ndarray) -> None:
        self._multiply = matmul
        self._probe = start / np.linalg.norm(start)
        self._probes = self._images = np.zeros((len(start), 0))

    def times(self, block: np.ndarray) -> np.ndarray:
        block_product, probe_product = np.hsplit(
            self._multiply(np.hstack((block, self._probe))), [block.shape[1]]
        )
        self._probes, self._images = np.hstack((self._probes, self._probe)), np.hstack(
            (self._images, probe_product)
        )
        self._probe = np.linalg.qr(np.hstack((self._probes, probe_product))).Q[
            :, self._probes.shape[1] : LANCZOS_STEPS.stop
        ]
        return block_product

    def lower_bound(self) -> float:
        if self._probes.shape[1] < LANCZOS_STEPS.start:
            return 0.0
        values, vectors, products = _rayleigh_ritz(self._probes, self._images)
        return max(
            values[-1] - np.linalg.norm(products[:, -1] - values[-1] * vectors[:, -1]),
            0.0,
        )
