"""Truncate lineage using the cluster's shared checkpoint directory, so executor loss is cheap to recover from."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lobbygraph.folders import TempFolder
from lobbygraph.session import configured

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROW_COUNT = "lobbygraph.rows"

# Temporary directories created in the innermost ``short_lived_intermediates`` block, if any.
_INTERMEDIATES: ContextVar[list[TempFolder]] = ContextVar("intermediates")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted on application exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = f"{tempfile.gettempdir()}/lobbygraph-{uuid.uuid4().hex}"
        TempFolder(spark, checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, namespaced by application ID."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_checkpoint_dir(spark)}/lobbygraph-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its rows and partitioning. Best for narrow summary tables."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with its row count, using an observed metric to avoid an extra job."""
    observed_df = df.observe(ROW_COUNT, count("*"))
    checkpointed_df = checkpoint(observed_df)
    # An ``Observation`` would block on the listener bus, which drops events under load.
    metrics = observed_df._jdf.queryExecution().observedMetrics().get(ROW_COUNT)
    return checkpointed_df, (
        metrics.get().getLong(0) if metrics.isDefined() else checkpointed_df.count()
    )


def materialize(
    df: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back.

    If ``path`` is omitted, this creates an intermediate table that lasts until the application exits.
    Unlike a checkpoint, it supports column pruning and has accurate size statistics, which suits wide
    rows and iterative self-joins. The ``partition_by`` column moves to the end of the schema, and
    filters on it benefit from partition pruning.
    """
    path = path or _new_intermediate_path(df.sparkSession)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_batches(
    batches: Iterable[DataFrame], path: str | None = None
) -> DataFrame | None:
    """Append each batch to one Parquet table as it is produced, then read the table back.

    Return None if there are no batches. Completed batches survive an interruption, and the read plan
    does not grow with the number of batches.
    """
    batch_df = None
    for batch_index, batch_df in enumerate(batches):
        path = path or _new_intermediate_path(batch_df.sparkSession)
        batch_df.write.mode("append" if batch_index else "errorifexists").parquet(path)
    return (
        None
        if batch_df is None
        else batch_df.sparkSession.read.schema(batch_df.schema).parquet(path)
    )


def materialize_step(
    spark: SparkSession,
    step_fn: Callable[[], DataFrame],
    partition_by: str | None = None,
) -> DataFrame:
    """Materialize the result of one step of a long-running job and free the step's scratch disk space.

    The step's intermediate tables are deleted when it finishes, and shuffle files as soon as they have been read.
    """
    path = _new_intermediate_path(spark)
    with short_lived_intermediates(), configured(spark, {SHUFFLE_CLEANUP_KEY: "true"}):
        return materialize(step_fn(), path, partition_by)


def _new_intermediate_path(spark: SparkSession) -> str:
    temp_dir = new_scratch_path(spark, "intermediate")
    _INTERMEDIATES.get([]).append(TempFolder(spark, temp_dir))
    return f"{temp_dir}/rows"


@contextmanager
def short_lived_intermediates() -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they do not accumulate in long-running jobs."""
    temp_dirs: list[TempFolder] = []
    token = _INTERMEDIATES.set(temp_dirs)
    try:
        yield
    finally:
        _INTERMEDIATES.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()
