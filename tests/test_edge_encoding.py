"""Tests for encoding edges as matrix coordinates, including degenerate queues. All player data is synthetic."""

from collections import Counter
from itertools import product

from lobbygraph.operators.bucket_graph import BucketGraph
from lobbygraph.operators.graph import DEFAULT_KINDS, encoded_attribute_edges
from lobbygraph.plans.limits import BROADCAST_ROWS_KEY
from tests.samples import get_shuffle_write_bytes

SCHEMA = "queue int, priority bigint, signature array<bigint>"


def test_encoding_avoids_shuffle_for_many_signatures_in_few_buckets(spark, configure):
    configure({BROADCAST_ROWS_KEY: 100, "spark.sql.autoBroadcastJoinThreshold": -1})
    players = [
        (0, priority, list(signature))
        for priority, signature in enumerate(product(range(5), repeat=3))
    ]
    edges_df = encoded_attribute_edges(
        BucketGraph(spark.createDataFrame(players, SCHEMA))
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert len(edges_df.collect()) == 6 * len(players)
    assert get_shuffle_write_bytes(spark) == shuffle_bytes_before


def test_preserves_edges_and_indices_for_null_and_duplicate_priorities(
    spark, any_limits
):
    players = [
        (0, 1, [5, -1, 0]),
        (0, 1, [5, -1, 0]),
        (0, None, [5, 2, 0]),
        (1, 1, [5, 2, 2]),
    ]
    edges = encoded_attribute_edges(
        BucketGraph(spark.createDataFrame(players, SCHEMA))
    ).collect()
    memberships = [
        (queue, priority and f"player{priority}", f"{kind}{bucket}")
        for queue, priority, signature in players
        for kind, bucket in zip(DEFAULT_KINDS, signature)
    ]
    expected = memberships + [
        (queue, bucket, player) for queue, player, bucket in memberships
    ]
    assert Counter((edge.queue, edge.src, edge.dst) for edge in edges) == Counter(
        expected
    )
    vertices = {(edge.queue, edge.src, edge.col_index) for edge in edges}
    assert vertices == {(edge.queue, edge.dst, edge.row_index) for edge in edges}
    assert sorted(index for _, _, index in vertices) == list(range(len(players) + 7))


def test_empty_queue_has_no_edges(spark):
    assert (
        encoded_attribute_edges(
            BucketGraph(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )
