"""Distributed model training over all texts in a table, with one shard of texts per task.

Based on McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron" (2010).
Shards are processed in a few training rounds (``wave``). The shards in a round start from the same
weights and train in parallel, and the next round starts from the average of their results.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from lobbygraph.llm.documents import sum_column
from lobbygraph.plans.joins import MAX_HOT_KEYS
from lobbygraph.plans.lineage import (
    SHUFFLE_CLEANUP_KEY,
    checkpoint_with_count,
    materialize_step,
)
from lobbygraph.plans.ordering import with_row_numbers
from lobbygraph.session import configured

SHARD_BYTES = 4 << 20
# Per-row overhead added to each text's size, so that shards of very short texts are also bounded.
ROW_BYTES = 256
MAX_TRAINING_ROUNDS = 8
QUANTIZATION_SCALE = 1 << 24
# A text is a hot key if its duplicates would add more than this fraction of the shard size.
HOT_KEY_FRACTION = 1 / 8
# An Arrow batch ends at the row that pushes it over this size, so a Python worker holds one full shard at a time.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 1 << 20}

# Trains on a shard's rows, updating flat arrays of weights and accumulated squared gradients in place.
ShardTrainFn = Callable[[pa.Table, np.ndarray, np.ndarray], None]


class Split(NamedTuple):
    """Materialized texts, split into a sharded training set and a calibration set.

    A shard's ``texts`` form one row of ``stored``, so a task reads them together without a shuffle. The files
    are partitioned by ``wave`` (the training round), which is null for the calibration set.
    """

    stored: DataFrame
    shards: int

    @property
    def waves(self) -> int:
        return min(self.shards, MAX_TRAINING_ROUNDS)

    @property
    def training(self) -> DataFrame:
        return _explode_texts(self.stored.filter(col("wave").isNotNull()))

    @property
    def calibrating(self) -> DataFrame:
        return _explode_texts(self.stored.filter(col("wave").isNull())).drop(
            "shard", "draw"
        )


def split_texts(
    df: DataFrame,
    strata: Sequence[str],
    calibrate_every: int,
    shard_bytes: int = SHARD_BYTES,
) -> Split:
    """Deduplicate on ``text`` and the non-null ``strata`` columns, then split into training and calibration sets.

    Within each stratum, one in ``calibrate_every`` texts is held out for calibration. The rest are assigned
    to shards of about ``shard_bytes``. Both assignments depend on the text hashes, not the input partitioning,
    so they are computed from the hashes alone and the texts are shuffled once, directly to their shards.
    """
    hashed_df = df.select(*strata, "text", xxhash64("text").alias("draw"))
    key_cols = [*strata, "draw"]
    row_size = octet_length("text").cast("long") + ROW_BYTES
    key_stats_df = hashed_df.groupBy(*key_cols).agg(
        F.max(row_size).alias("weight"), count("*").alias("copies")
    )
    ranked_df = with_row_numbers(key_stats_df, ["draw"], "place", strata)
    is_calibration = (col("place") + 1) % calibrate_every == 0
    num_shards = -(
        -sum_column(ranked_df.filter(~is_calibration), col("weight")) // shard_bytes
    )

    def build_shards() -> DataFrame:
        calibration_keys_df = ranked_df.filter(is_calibration).select(
            *key_cols, lit(True).alias("mark")
        )
        texts_df = _deduplicate_hot_texts(
            hashed_df, ranked_df, key_cols, shard_bytes
        ).unionByName(calibration_keys_df, allowMissingColumns=True)
        num_partitions = max(num_shards, 1)
        sharded_df = texts_df.withColumn(
            "shard", pmod("draw", lit(num_partitions)).cast("int")
        ).repartitionById(num_partitions, "shard")
        flagged_df = sharded_df.groupBy("shard", *key_cols).agg(
            F.max("text").alias("text"), F.max("mark").alias("mark")
        )
        training_round = when(
            col("mark").isNull(), col("shard") % MAX_TRAINING_ROUNDS
        ).alias("wave")
        shard_texts = collect_list(struct("shard", "draw", *strata, "text")).alias(
            "texts"
        )
        return (
            flagged_df.groupBy("shard", training_round)
            .agg(shard_texts)
            .select("texts", "wave")
        )

    return Split(
        materialize_step(df.sparkSession, build_shards, partition_by="wave"), num_shards
    )


def train_on_shards(
    split: Split, train_fn: ShardTrainFn, weights: np.ndarray, squared_grads: np.ndarray
) -> None:
    """Run ``train_fn`` once per shard. Tasks return only deltas, which update ``weights`` and ``squared_grads`` in place.

    Each delta is averaged over only the shards that update that weight, so updates for rare words are not diluted.
    """
    with configured(
        split.stored.sparkSession,
        {SHUFFLE_CLEANUP_KEY: "true", **SMALL_ARROW_BATCH_CONF},
    ):
        for training_round in range(split.waves):
            mean_deltas = _average_shard_updates(
                split.stored.filter(col("wave") == training_round),
                train_fn,
                weights,
                squared_grads,
            )
            for batch in mean_deltas.to_batches():
                indices = batch["cell"].to_numpy()
                weights[indices] += batch["weight"].to_numpy()
                squared_grads[indices] += batch["square"].to_numpy()


def _explode_texts(shards_df: DataFrame) -> DataFrame:
    return shards_df.select(explode("texts").alias("member")).select("member.*")


def _deduplicate_hot_texts(
    hashed_df: DataFrame, key_stats_df: DataFrame, key_cols: list[str], shard_bytes: int
) -> DataFrame:
    """Deduplicate the hottest keys before sharding to avoid skew, since all copies of a text go to the same task."""
    duplicate_bytes = (col("copies") - 1) * col("weight")
    hot_stats_df = (
        key_stats_df.filter(duplicate_bytes > HOT_KEY_FRACTION * shard_bytes)
        .orderBy(duplicate_bytes.desc())
        .limit(MAX_HOT_KEYS)
    )
    hot_keys_df, num_hot_keys = checkpoint_with_count(hot_stats_df.select(*key_cols))
    if not num_hot_keys:
        return hashed_df
    deduplicated_df = hashed_df.join(
        broadcast(hot_keys_df), key_cols, "left_semi"
    ).dropDuplicates(key_cols)
    return hashed_df.join(broadcast(hot_keys_df), key_cols, "left_anti").unionByName(
        deduplicated_df
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to doubles with few enough fractional bits that their sum does not depend on order."""
    return np.rint(values.astype(np.float64) * QUANTIZATION_SCALE) / QUANTIZATION_SCALE


def _average_shard_updates(
    shards: DataFrame,
    train_fn: ShardTrainFn,
    weights: np.ndarray,
    squared_grads: np.ndarray,
) -> pa.Table:
    broadcast_state = shards.sparkSession.sparkContext.broadcast(
        (weights, squared_grads)
    )

    def compute_deltas(shard: pa.Table) -> pa.RecordBatch:
        local_state = [array.copy() for array in broadcast_state.value]
        train_fn(
            shard.sort_by([(name, "ascending") for name in shard.column_names]),
            *local_state
        )
        weight_delta, squared_grad_delta = (
            np.subtract(after, before, out=after)
            for after, before in zip(local_state, broadcast_state.value)
        )
        indices = np.flatnonzero(
            (weight_delta != 0) | (squared_grad_delta != 0)
        ).astype(np.int32)
        return pa.record_batch(
            {
                "cell": indices,
                "weight": _quantize(weight_delta[indices]),
                "square": _quantize(squared_grad_delta[indices]),
            }
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compute_deltas(pa.Table.from_struct_array(texts.values))
            for batch in batches
            for texts in batch["texts"]
        )

    deltas_df = shards.select("texts").mapInArrow(
        train_partition, "cell int, weight double, square double"
    )
    mean_exprs = [avg(name).cast("float").alias(name) for name in ("weight", "square")]
    try:
        return deltas_df.groupBy("cell").agg(*mean_exprs).toArrow()
    finally:
        broadcast_state.destroy()
