"""Tests for sharded training over the full set of texts."""

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from lobbygraph.llm.shards import (
    MAX_TRAINING_ROUNDS,
    ROW_BYTES,
    train_on_shards,
    split_texts,
)
from tests.samples import get_shuffle_write_bytes

SCHEMA = "text string, kind string"


def test_each_distinct_text_is_used_once_in_a_bounded_shard_or_for_calibration(spark):
    rows = [
        (str(text_id), "rare" if text_id < 4 else "common") for text_id in range(1004)
    ]
    split = split_texts(
        spark.createDataFrame(rows * 2, SCHEMA), ["kind"], 5, 40 * ROW_BYTES
    )

    def train_step(shard, visit_counts, shard_sizes):
        text_ids = [int(text) for text in shard["text"].to_pylist()]
        np.add.at(visit_counts, text_ids, 1)
        shard_sizes[text_ids] = len(text_ids)

    visit_counts, shard_sizes = np.zeros((2, len(rows)), np.float32)
    train_on_shards(split, train_step, visit_counts, shard_sizes)
    calibration_ids = sorted(int(row.text) for row in split.calibrating.collect())
    assert len(calibration_ids) == 200 and calibration_ids[0] >= 4
    assert visit_counts.tolist() == [
        text_id not in calibration_ids for text_id in range(len(rows))
    ]
    assert split.shards > MAX_TRAINING_ROUNDS and shard_sizes.max() < 80


def test_hash_partitions_empty_duplicate_and_hot_texts_into_shards(spark, configure):
    configure(
        {
            "spark.sql.files.maxRecordsPerFile": 3,
            "spark.sql.files.maxPartitionBytes": "2k",
        }
    )
    rows = [(str(text_id), "ab"[text_id % 2]) for text_id in range(60)] + [
        ("", "a"),
        ("", "a"),
        ("", "b"),
        ("0", "b"),
    ]
    texts = spark.createDataFrame(rows + [("hot", "a")] * 500, SCHEMA)
    hashed_rows = sorted(set(texts.select("kind", xxhash64("text"), "text").collect()))
    calibration_rows = [
        row
        for kind in "ab"
        for row in [row for row in hashed_rows if row.kind == kind][4::5]
    ]
    training_rows = [row for row in hashed_rows if row not in calibration_rows]
    num_shards = -(-sum(len(row.text) + ROW_BYTES for row in training_rows) // 5000)

    split = split_texts(texts, ["kind"], 5, 5000)
    assert split.shards == num_shards == 3
    assert sorted(split.calibrating.collect()) == sorted(
        (kind, text) for kind, _, text in calibration_rows
    )
    expected = sorted(
        (text_hash % num_shards, text_hash, kind, text)
        for kind, text_hash, text in training_rows
    )
    assert sorted(split.training.collect()) == expected

    def train_step(shard, shard_sizes, call_counts):
        shard_sizes[shard["shard"][0].as_py()] += len(shard)
        call_counts += 1

    shard_sizes, call_counts = np.zeros((2, num_shards), np.float32)
    train_on_shards(split, train_step, shard_sizes, call_counts)
    assert (
        shard_sizes.tolist() == np.bincount([row[0] for row in expected]).tolist()
        and call_counts.tolist() == [3] * 3
    )


def test_empty_input_produces_no_shards(spark):
    split = split_texts(spark.createDataFrame([], SCHEMA), ["kind"], 5)
    assert (
        split.shards,
        split.waves,
        split.training.collect(),
        split.calibrating.collect(),
    ) == (0, 0, [], [])


@pytest.mark.parametrize("hot_copies", [0, 400])
def test_shuffles_texts_once_and_hot_keys_once_per_task(spark, hot_copies):
    rng = np.random.default_rng(0)
    rows = [(rng.bytes(5000).hex(), "noise") for _ in range(200)]
    # Make the hot text long enough that shuffle compression cannot hide its duplicates.
    rows += [(rng.bytes(50_000).hex(), "noise")] * hot_copies
    texts = spark.createDataFrame(rows, SCHEMA)
    baseline_bytes = get_shuffle_write_bytes(spark)
    train_on_shards(
        split_texts(texts, ["kind"], 5, 600_000),
        lambda *_: None,
        *np.zeros((2, 1), np.float32),
    )
    hot_bytes = 100_000 * (texts.rdd.getNumPartitions() + 1) * bool(hot_copies)
    assert (
        0
        < get_shuffle_write_bytes(spark) - baseline_bytes
        < 1.2 * 200 * 10_000 + hot_bytes
    )
