"""PCA whitening: center embeddings, project them onto the top principal components and scale to unit variance.

Components are computed by Chebyshev-filtered subspace iteration (``subspace_iteration``), where each
matrix product is a pass over all vectors (``centred_rows``). Tasks only ever return thin matrices of
shape (dimensions, components).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    forall,
    lit,
    posexplode,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
)

from lobbygraph.llm.arrays import to_list_array, to_matrix
from lobbygraph.llm.centred_rows import CentredRows
from lobbygraph.llm.documents import nondeterministic_udf
from lobbygraph.llm.subspace_iteration import TOLERANCE, leading_eigenpairs
from lobbygraph.plans.lineage import short_lived_intermediates
from lobbygraph.sources.tables import create_small_table

# Variances below this fraction of the largest are too close to rounding error to divide by safely.
MIN_VARIANCE = 100 * TOLERANCE
MODEL_SCHEMA = (
    "n_vectors long, mean array<double>, components array<double>, variances array<double>, "
    "total_variance double, residual double"
)


class WhiteningModel(NamedTuple):
    """Fitted PCA whitening parameters.

    ``components`` holds unit column vectors in descending order of ``variances``. The eigensolver's
    ``residual`` measures their accuracy.
    """

    n_vectors: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    residual: float

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_finite_vector(column: str) -> Column:
    """Check that the vector is non-null and all its elements are non-null and finite."""
    return coalesce(
        forall(column, lambda x: F.abs(x.cast("double")) < np.inf), lit(False)
    )


def fit_whitening(
    vectors: DataFrame, n_components: int = 32, input_col: str = "embedding"
) -> WhiteningModel:
    """Fit the top ``n_components`` principal components of ``input_col`` using the population covariance.

    Null vectors and vectors with null or non-finite elements are ignored. Duplicate rows are all counted,
    and shorter vectors are zero-padded. Zero-variance directions are dropped, so low-rank data yields
    fewer components, and empty input or identical vectors yield none. Signs are chosen so that each
    component's largest-magnitude element is positive. Repeated eigenvalues may yield any orthonormal basis.
    """
    if n_components < 1:
        raise ValueError("there must be at least one component")
    with short_lived_intermediates():
        rows = CentredRows(vectors.filter(is_finite_vector(input_col)), input_col)
        total_variance = rows.total_variance()
        if not np.isfinite(total_variance * total_variance):
            raise OverflowError(
                "the vectors are too long for their covariance to fit doubles"
            )
        if not total_variance:
            return WhiteningModel(
                rows.count,
                rows.mean,
                np.zeros((len(rows.mean), 0)),
                np.zeros(0),
                0.0,
                0.0,
            )
        eigvals, eigvecs, residual = leading_eigenpairs(
            rows.covariance_times, len(rows.mean), n_components
        )
    signs = np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(eigvals))])
    has_variance = eigvals > MIN_VARIANCE * eigvals[0]
    return WhiteningModel(
        rows.count,
        rows.mean,
        (eigvecs * signs)[:, has_variance],
        eigvals[has_variance],
        total_variance,
        residual,
    )


def whiten(
    vectors: DataFrame,
    model: WhiteningModel,
    input_col: str = "embedding",
    output_col: str = "whitened",
) -> DataFrame:
    """Add the whitened vectors as ``output_col``, overwriting any existing column of that name.

    Null or non-finite vectors produce null. Dimensions beyond those in the model are ignored.
    No shuffle is required, and empty input produces empty output.
    """
    mean = model.mean
    projection = model.components / np.sqrt(model.variances)

    def project(batch: pa.Array) -> pa.Array:
        coordinates = (to_matrix(batch, len(mean)) - mean) @ projection
        whitened = to_list_array(
            coordinates.ravel(), np.full(len(batch), projection.shape[1])
        )
        return pc.if_else(batch.is_valid(), whitened, None)

    finite_vector = when(is_finite_vector(input_col), col(input_col))
    return vectors.withColumn(
        output_col, nondeterministic_udf(project, "array<double>")(finite_vector)
    )


def identity_error(whitened_df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance of all vectors and the identity matrix."""
    with short_lived_intermediates():
        rows = CentredRows(whitened_df.filter(col(column).isNotNull()), column)
        identity = np.eye(len(rows.mean))
        return float(np.abs(rows.covariance_times(identity) - identity).max(initial=0))


def exact_deviation(vectors: DataFrame, column: str) -> Column:
    """Return the squared norm of ``n * x - S`` for each of ``n`` equal-length integer vectors ``x`` with sum ``S``.

    This is the row's squared distance from the mean, multiplied by n squared, as an exact integer.
    The result is null on 64-bit overflow.
    """
    entry_as_long = col("entry").try_cast("long")
    by_dimension = vectors.select(
        posexplode(column).alias("dimension", "entry")
    ).groupBy("dimension")
    totals = by_dimension.agg(
        count("*"), count(entry_as_long), F.sum(entry_as_long.cast("decimal(20, 0)"))
    ).collect()
    if any(n_valid < n for _, n, n_valid, _ in totals):
        return lit(None).cast("long")
    n = totals[0][1] if totals else 0
    divmods = [divmod(int(total), n) for *_, total in sorted(totals)]
    quotients, remainders = (
        lit(np.array([pair[i] for pair in divmods], np.int64)) for i in (0, 1)
    )

    def center_and_scale(entry: Column, dimension: Column) -> Column:
        centered = try_subtract(entry.try_cast("long"), quotients[dimension])
        return try_subtract(try_multiply(centered, lit(n)), remainders[dimension])

    def add_square(acc: Column, x: Column) -> Column:
        return try_add(acc, try_multiply(x, x))

    return aggregate(
        transform(column, center_and_scale), lit(0).cast("long"), add_square
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    create_small_table(
        spark, [model._replace(components=model.components.ravel())], MODEL_SCHEMA
    ).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    row = spark.read.schema(MODEL_SCHEMA).parquet(path).first()
    mean = np.array(row.mean)
    variances = np.array(row.variances)
    components = np.array(row.components).reshape(len(mean), len(variances))
    return WhiteningModel(
        row.n_vectors, mean, components, variances, row.total_variance, row.residual
    )
