"""Test that the helpers for scalable query plans return correct results below and above their size limits."""

import random
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, repeat, when

from lobbygraph.operators.bucket_graph import BucketGraph
from lobbygraph.operators.features import to_players
from lobbygraph.operators.walk import candidate_scores
from lobbygraph.plans.joins import (
    HotKeySalter,
    target_rows_per_task,
    skew_join,
    effective_row_count,
)
from lobbygraph.plans.limits import BROADCAST_ROWS_KEY, TASK_ROWS_KEY
from lobbygraph.plans.lineage import (
    checkpoint_with_count,
    new_scratch_path,
    get_checkpoint_dir,
    short_lived_intermediates,
    materialize_step,
    materialize,
)
from lobbygraph.plans.ordering import (
    count_aggregate,
    top_n_per_group,
    max_aggregate,
    with_row_numbers,
    with_prefix_aggregates,
)
from lobbygraph.sources.tables import load_table
from tests.samples import rows, table


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_prefix_aggregates_handle_dense_sparse_and_extreme_keys(spark, any_limits):
    rng = random.Random(1)
    keys = {
        *range(8180, 8200),
        -(2**63),
        2**63 - 1,
        *[rng.randrange(-(2**50), 2**50) for _ in range(40)],
    }
    data = sorted((rng.choice("aab"), key, rng.random() < 0.4) for key in keys)
    aggregates = {
        "marked": count_aggregate(col("mark")),
        "previous": max_aggregate(col("key")),
    }
    actual_df = with_prefix_aggregates(
        table(spark, data, "g string, key bigint, mark boolean"),
        "key",
        aggregates,
        ["g"],
    )

    expected = []
    for _, group in groupby(data, lambda row: row[0]):
        marked_count, previous_key = 0, None
        for row in group:
            expected.append((*row, marked_count, previous_key))
            marked_count = marked_count + row[2]
            previous_key = row[1]
    assert rows(actual_df) == expected


def test_row_numbers_are_consecutive_across_partitions(spark, configure, any_limits):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data = [(None if n % 5 == 0 else "hot", n // 50, -n) for n in range(200)]
    numbered_df = with_row_numbers(
        table(spark, data, "pool string, at int, id int"), ["at", "id"], "n", ["pool"]
    )
    rows_by_pool = [
        sorted(row for row in data if row[0] == pool) for pool in (None, "hot")
    ]
    assert rows(numbered_df) == [
        (*row, n) for pool_rows in rows_by_pool for n, row in enumerate(pool_rows)
    ]


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group_with_small_and_large_limits(spark, any_limits, limit):
    numbers_df = spark.range(3000).withColumn("odd", col("id") % 2)
    top_df = top_n_per_group(numbers_df, ["odd"], [desc("id")], limit)
    expected = [
        (odd, n + 1, 2998 + odd - 2 * n) for odd in (0, 1) for n in range(limit)
    ]
    assert rows(top_df, "odd", "place", "id") == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tight_limits, how):
    facts_df = table(
        spark,
        [(None if n == 0 else max(n - 40, 1), n) for n in range(50)],
        "key int, n int",
    )
    lookup_df = table(
        spark,
        [(1, "hot"), (1, "again"), (3, "cold"), (77, "unused")],
        "key int, name string",
    )
    assert rows(skew_join(facts_df, lookup_df, ["key"], 4, how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot", [-1, None])
def test_salting_splits_only_hot_key(spark, configure, hot):
    configure({TASK_ROWS_KEY: 100})
    facts_df = spark.range(3000).withColumn(
        "key", when(col("id") < 1000, hot).otherwise(col("id"))
    )
    counts_df = (
        HotKeySalter(facts_df, ["key"]).salted(facts_df).groupBy("key", "salt").count()
    )
    assert counts_df.agg(F.max("count")).first()[0] < 150
    assert rows(counts_df.filter("salt > 0").select("key").distinct()) == [(hot,)]


def test_salts_are_stable_under_floating_point_error(spark, configure):
    configure({TASK_ROWS_KEY: 10})
    original_df, recomputed_df = (
        spark.range(100).select("id", lit(1).alias("key"), lit(total))
        for total in (0.3, 0.1 + 0.2)
    )
    salter = HotKeySalter(original_df, ["key"])
    assert rows(salter.salted(original_df), "id", "salt") == rows(
        salter.salted(recomputed_df), "id", "salt"
    )


def test_table_over_row_limit_is_not_broadcast(spark, tight_limits, capsys):
    assert "Broadcast" not in get_physical_plan(
        skew_join(spark.range(9), spark.range(5), ["id"], 5), capsys
    )


def test_scoring_prunes_columns_and_avoids_shuffling_players(spark, data_dir, capsys):
    graph = BucketGraph(to_players(load_table(spark, data_dir, "waiting_players")))
    plan = get_physical_plan(candidate_scores(graph), capsys)
    assert (
        "ReadSchema: struct<priority:bigint,league_index:string,total_hours:string,action_latency:string>"
        in plan
    )
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(
        get_checkpoint_dir(spark)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_context_exit_deletes_only_its_own_intermediates(spark, tmp_path):
    def is_stored(df) -> bool:
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    existing_df = materialize(spark.range(3))
    with short_lived_intermediates():
        intermediate_df = materialize(spark.range(3))
        explicit_path_df = materialize(spark.range(3), f"{tmp_path}/named")
        assert is_stored(intermediate_df)
    assert [
        is_stored(existing_df),
        is_stored(intermediate_df),
        is_stored(explicit_path_df),
    ] == [True, False, True]


@pytest.mark.parametrize("condition", ["true", "id % 7 = 0", "id * id < 0", "false"])
def test_checkpoint_returns_row_count(spark, condition):
    df = (
        spark.range(0, 500, 1, 4)
        .filter(condition)
        .groupBy((col("id") % 100).alias("key"))
        .count()
    )
    checkpointed_df, row_count = checkpoint_with_count(df.orderBy("key"))
    assert row_count == checkpointed_df.count() == df.count()


@pytest.mark.parametrize(("characters", "broadcast"), [(10, True), (10_000, False)])
def test_broadcast_limit_accounts_for_row_size(spark, configure, characters, broadcast):
    configure({BROADCAST_ROWS_KEY: 100, "spark.sql.autoBroadcastJoinThreshold": -1})
    lines_df = spark.range(3).withColumn(
        "line", repeat(col("id").cast("string"), characters)
    )
    joined_df = skew_join(
        spark.range(2), lines_df, ["id"], effective_row_count(lines_df, 3)
    )

    assert sorted(joined_df.collect()) == [(0, "0" * characters), (1, "1" * characters)]
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcast


def test_materialize_step_keeps_result_and_deletes_intermediates(spark):
    artifacts, original_conf = [], spark.conf.getAll

    def run_step():
        artifacts.append(materialize(spark.range(9).repartition(2)))
        artifacts.extend(artifacts[0].inputFiles())
        return artifacts[0].groupBy().sum()

    assert (
        materialize_step(spark, run_step).collect() == [(36,)]
        and spark.conf.getAll == original_conf
    )
    assert artifacts[1:] and not any(
        Path(urlparse(file).path).exists() for file in artifacts[1:]
    )


def test_hot_key_is_salted_in_proportion_to_row_share(spark):
    skewed_df = spark.range(8000).select(greatest("id", lit(2999)).alias("key"), "id")
    assert HotKeySalter(skewed_df, ["key"]).on == ["key"]
    salter = HotKeySalter(
        skewed_df, ["key"], per_task=target_rows_per_task(spark, 8000)
    )
    assert (
        salter.salted(skewed_df)
        .filter("key = 2999")
        .select(salter.on)
        .distinct()
        .count()
        == 3
    )
