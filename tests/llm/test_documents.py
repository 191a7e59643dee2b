"""Tests for joining findings back to documents and partitioning rows into blocks."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import array, col, lit, repeat

from lobbygraph.llm.documents import collect_in_blocks, text_digest, join_findings
from lobbygraph.plans.limits import BROADCAST_ROWS_KEY


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("characters", "broadcast"), [(10, True), (100_000, False)])
def test_large_findings_are_not_broadcast_despite_low_row_count(
    spark, configure, characters, broadcast
):
    configure({BROADCAST_ROWS_KEY: 100, "spark.sql.autoBroadcastJoinThreshold": -1})
    documents = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    findings_col = array(repeat("text", characters)).alias("found")
    joined_df = join_findings(
        documents,
        documents.dropna().select(text_digest().alias("digest"), findings_col),
        "marks",
    )

    assert sorted(joined_df.collect()) == [
        (1, "a", ["a" * characters]),
        (2, None, None),
    ]
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast


def test_blocks_contain_each_distinct_row_once_and_use_partition_pruning(
    spark, monkeypatch
):
    input_df = spark.range(200).select((col("id") % 100).alias("block"))
    to_arrow_spy = Mock(wraps=type(input_df).toArrow)
    monkeypatch.setattr(type(input_df), "toArrow", lambda df: to_arrow_spy(df))
    blocks = list(collect_in_blocks(input_df, lit(1), block_weight=50))

    assert [block.column_names for block in blocks] == [["block"]] * 4
    assert sorted(
        value for block in blocks for value in block["block"].to_pylist()
    ) == list(range(100))
    assert [
        "PartitionFilters: [isnotnull" in get_physical_plan(*call.args)
        for call in to_arrow_spy.call_args_list
    ] == [True] * 4


def test_empty_input_yields_no_blocks(spark):
    assert list(collect_in_blocks(spark.range(0), lit(1), block_weight=50)) == []
