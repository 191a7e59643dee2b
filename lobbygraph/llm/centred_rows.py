"""Treat a DataFrame of vectors as a mean-centred matrix ``X`` and multiply by its covariance in distributed passes."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from lobbygraph.llm.arrays import to_matrix
from lobbygraph.plans.lineage import materialize

PACKED_SCHEMA = "doubles binary"
BLOCK_COMPONENTS = 1 << 13
# Tree aggregation fan-in: the approximate maximum number of partial sums combined by a task or the driver.
SUMS_AT_ONCE = 64


class CentredRows:
    """A column of non-null vectors, materialized as packed blocks that each pass can read without parsing.

    ``count`` is the number of vectors and ``mean`` is their mean. Shorter vectors are zero-padded.
    """

    def __init__(self, vectors: DataFrame, column: str) -> None:
        self.count, width = vectors.agg(count("*"), F.max(size(column))).first()
        self._width = width or 0
        self._blocks = materialize(
            vectors.select(column).mapInArrow(
                partial(_pack_blocks, width=self._width), PACKED_SCHEMA
            )
        )
        self._tasks = self._blocks.rdd.getNumPartitions()
        self.mean = np.zeros(self._width)
        # The second pass corrects rounding error from the first, so a constant dimension centres to exactly 0.
        for _ in range(2):
            self.mean = self.mean + self._average(
                lambda rows: rows.sum(axis=0), self.mean.shape
            )

    def total_variance(self) -> float:
        """Return the trace of the covariance matrix."""
        return float(self._average(lambda rows: np.square(rows).sum(), ()))

    def covariance_times(self, block: np.ndarray) -> np.ndarray:
        """Compute ``X'(X block) / n`` without forming the covariance matrix, so the cost is linear in the dimensions."""
        return self._average(lambda rows: rows.T @ (rows @ block), block.shape)

    def _average(
        self, term: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum ``term`` over the centred blocks by tree aggregation and divide by the row count."""
        if not self._width:
            return np.zeros(shape)
        mean, num_partitions = self.mean, self._tasks
        sums = self._blocks.mapInArrow(
            partial(_sum_terms, lambda flat: term(flat.reshape(-1, len(mean)) - mean)),
            PACKED_SCHEMA,
        )
        while num_partitions > SUMS_AT_ONCE:
            num_partitions = -(-num_partitions // SUMS_AT_ONCE)
            sums = sums.repartition(num_partitions).mapInArrow(
                partial(_sum_terms, np.asarray), PACKED_SCHEMA
            )
        return (
            sum(np.frombuffer(row.doubles) for row in sums.collect()).reshape(shape)
            / self.count
        )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    block_rows = BLOCK_COMPONENTS // (width + 1) + 1
    for batch in batches:
        blocks = (
            to_matrix(batch.column(0).slice(start, block_rows), width)
            for start in range(0, len(batch), block_rows)
        )
        yield pa.record_batch(
            {"doubles": pa.array([block.tobytes() for block in blocks], pa.binary())}
        )


def _sum_terms(
    term: Callable[[np.ndarray], np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    terms = (
        term(np.frombuffer(packed.as_py()))
        for batch in batches
        for packed in batch["doubles"]
    )
    if (first := next(terms, None)) is not None:
        yield pa.record_batch({"doubles": [sum(terms, first).tobytes()]})
