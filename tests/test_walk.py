"""Test random walk with restart against worked examples, a brute-force reference and matrix power iteration."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from lobbygraph.operators import connectivity, diagnostics, estimates, graph, matrix
from lobbygraph.operators.bucket_graph import BucketGraph
from lobbygraph.operators.features import to_players
from lobbygraph.operators.ranking import select_match_members, top_matches
from lobbygraph.operators.walk import hop, random_walk_with_restart
from lobbygraph.settings import Attribute, SettingsByQueue, WalkSettings
from tests import brute_force
from tests.samples import (
    make_chain_queue,
    make_mixed_queue,
    players,
    rows,
    create_sample_players_df,
    table,
)

# Each case holds player buckets in priority order and expected scores after ten steps, derived with exact fractions.
GRAPH_CASES = {
    "pair": ([(5, 2, 6)] * 2, [0.4016387072, 0.2016387072]),
    "twins": ([(5, 2, 6)] * 3, [0.3344258048, 0.1344258048, 0.1344258048]),
    "lone": ([(8, 6, 20), (5, 2, 6), (5, 2, 6)], [0.6032774144]),
    "chain": (
        list(make_chain_queue(7).values()),
        [
            0.450632899592,
            0.115915701289,
            0.029472060211,
            0.006290154455,
            0.000904681488,
            0.000061917364,
        ],
    ),
    "flip": (
        [(1, 2, 1), (2, 3, 2), (1, 3, 1), (3, 2, 2)],
        [0.352217811943, 0.038708925825, 0.105609923592, 0.106740753039],
    ),
    "twin_loses": (
        [(1, 2, 1), (1, 2, 1), (1, 2, 3), (2, 1, 1), (3, 3, 1)],
        [0.32122536, 0.12122536, 0.12158099, 0.01962285, 0.01962285],
    ),
}


@pytest.fixture(scope="module")
def shapes(spark) -> BucketGraph:
    return BucketGraph(
        players(
            spark, *[dict(enumerate(buckets)) for buckets, _ in GRAPH_CASES.values()]
        )
    )


def test_walk_scores_match_worked_examples(shapes):
    actual = rows(
        random_walk_with_restart(shapes).filter("kind = 'player'"),
        "queue",
        "id",
        "score",
    )
    for queue_id, (name, (_, expected)) in enumerate(GRAPH_CASES.items()):
        tolerance = 1e-8 if name == "twin_loses" else 1e-11
        assert [score for qid, _, score in actual if qid == queue_id] == pytest.approx(
            expected, abs=tolerance
        ), name


def test_selected_matches_agree_with_worked_examples(shapes):
    match_by_queue = dict(
        rows(select_match_members(shapes).filter("seat = 1"), "queue", "priority")
    )
    match_by_case = {
        name: match_by_queue.get(queue_id) for queue_id, name in enumerate(GRAPH_CASES)
    }
    assert match_by_case == {
        "pair": 1,
        "twins": 1,
        "lone": None,
        "chain": 1,
        "flip": 3,
        "twin_loses": 2,
    }


def test_power_iteration_matches_walk_scores(spark):
    bucket_graph = BucketGraph(to_players(create_sample_players_df(spark)))
    vertices_df = graph.index_vertices(bucket_graph)
    edges = graph.encode_edges(
        graph.add_restart(bucket_graph), vertices_df
    ).withColumnRenamed("weight", "cell_value")
    seed_df = vertices_df.filter("node = 'player0'").select(
        col("node_index").alias("row_index"),
        lit(0).alias("col_index"),
        lit(1.0).alias("cell_value"),
    )
    labels = dict(rows(vertices_df, "node_index", "node"))
    actual = {
        labels[index]: score
        for index, _, score in matrix.power_iteration(edges, seed_df, 10).collect()
    }

    assert sorted(labels) == list(range(17)) and edges.count() == 50
    assert actual == pytest.approx(
        dict(rows(random_walk_with_restart(bucket_graph), "node", "score")), rel=1e-12
    )
    expected = [
        0.321880630526,
        0.066096488645,
        0.084186262536,
        0.1073803399,
        0.023733692793,
    ]
    assert [actual[f"player{priority}"] for priority in range(5)] == pytest.approx(
        expected, abs=1e-11
    )


def test_walk_applies_per_queue_settings(spark, any_limits):
    skewed = tuple(
        Attribute(name, name, 1, weight)
        for name, weight in [("mmr", 0.1), ("ping", 0.2), ("hrs", 0.7)]
    )
    settings = [
        WalkSettings(),
        WalkSettings(steps=1),
        WalkSettings(steps=2),
        WalkSettings(skewed, 0.5, 7),
    ]
    queues = [make_mixed_queue(seed) for seed in range(len(settings))]
    scores = random_walk_with_restart(
        BucketGraph(players(spark, *queues), SettingsByQueue(dict(enumerate(settings))))
    )

    expected = {
        (queue_id, *vertex): score
        for queue_id, queue in enumerate(queues)
        for vertex, score in brute_force.compute_walk_scores(
            queue, settings=settings[queue_id]
        ).items()
    }
    actual = {row[:3]: row[3] for row in rows(scores, "queue", "kind", "id", "score")}
    assert actual == pytest.approx(expected, rel=1e-11, abs=0)


def test_top_matches_breaks_ties_across_signatures_by_priority(spark):
    queue = {0: (1, 1, 1), 1: (1, 2, 5), 2: (2, 1, 5), 3: (2, 1, 5), 4: (1, 2, 5)}
    assert rows(
        top_matches(BucketGraph(players(spark, queue)), 3), "place", "priority"
    ) == [(1, 1), (2, 2), (3, 3)]


@pytest.mark.parametrize(("error", "hops"), [(0.5, 0), (0.3, 1), (0.05, 2), (0.005, 3)])
def test_estimates_use_fewer_hops_within_error_bound(spark, monkeypatch, error, hops):
    queue = {
        **make_chain_queue(9),
        **{100 + n: (1 + n % 2, 50, 50) for n in range(400)},
        999: (70, 70, 70),
    }
    queue[-1] = (1, 50, 50)
    exact_scores = dict(brute_force.rank_candidates(queue))
    monkeypatch.setattr(estimates, "hop", Mock(wraps=hop))
    actual = dict(
        rows(
            estimates.estimate_scores(BucketGraph(players(spark, queue)), error).drop(
                "queue"
            )
        )
    )

    total_error = sum(
        abs(exact_scores.get(priority, 0) - estimate)
        for priority, estimate in actual.items()
    )
    assert estimates.hop.call_count == hops
    assert (
        len(actual) == len(queue) - 1 and actual[999] == 0 and min(actual.values()) >= 0
    )
    assert 1e-9 < total_error <= error * sum(exact_scores.values())


@pytest.mark.parametrize(("error", "exact"), [(0.5, False), (0.05, True)])
def test_queue_with_rarest_head_determines_fallback_to_exact_scores(
    spark, error, exact
):
    base_queue = {n: (n % 3, n % 2, 1) for n in range(1, 300)}
    queues = [
        {0: (0, 0, 1), **base_queue},
        {0: (9, 9, 9), **base_queue, 300: (9, 8, 8), 301: (7, 8, 1)},
    ]
    actual = estimates.estimate_scores(
        BucketGraph(players(spark, *queues)), error
    ).collect()

    for queue_id, queue in enumerate(queues):
        exact_scores = dict(brute_force.rank_candidates(queue))
        errors = [
            abs(exact_scores[row.priority] - row.score_estimate)
            for row in actual
            if row.queue == queue_id
        ]
        assert len(errors) == len(queue) - 1 and sum(errors) <= error * sum(
            exact_scores.values()
        )
        assert (sum(errors) < 1e-9) == exact


def test_dangling_node_score_is_redistributed_to_seeds(spark):
    schema = "row_index bigint, col_index bigint, cell_value double"
    edges = table(spark, [(1, 0, 5.0)], schema)
    seeds = table(spark, [(0, 0, 2.0), (1, 1, 1.0), (7, 9, 1.0)], schema)
    # From vertex 0 the score vectors are (1, 0), (0.2, 0.8), (0.84, 0.16). The other walks start on dangling nodes.
    expected = [(0, 0, 0.84), (1, 0, 0.16), (1, 1, 1.0), (7, 9, 1.0)]
    assert rows(matrix.restarting_walk(edges, seeds, steps=2)) == [
        pytest.approx(row) for row in expected
    ]


def test_limit_scores_are_accurate_near_zero_and_can_change_top_match(spark):
    queues = [
        {**make_chain_queue(16), 99: (70, 70, 70)},
        dict(enumerate(GRAPH_CASES["flip"][0])),
    ]
    limit_scores_df = diagnostics.limit_scores(BucketGraph(players(spark, *queues)))
    actual = {(row.queue, row.priority): row for row in limit_scores_df.collect()}

    expected = {
        (queue_id, priority): score
        for queue_id, queue in enumerate(queues)
        for (kind, priority), score in brute_force.compute_walk_scores(
            queue, settings=WalkSettings(steps=400)
        ).items()
        if kind == "player"
    }
    assert {key: row.limit_score for key, row in actual.items()} == pytest.approx(
        expected, rel=1e-9, abs=0
    )
    assert actual[0, 15].limit_score < 1e-8 and actual[0, 15].score == 0
    assert (
        actual[1, 3].score > actual[1, 2].score
        and actual[1, 3].limit_score < actual[1, 2].limit_score
    )


def test_hops_from_head_has_no_depth_limit(spark):
    queue = {**make_chain_queue(20), 30: make_chain_queue(1)[0], 31: (70, 70, 70)}
    actual = rows(
        connectivity.hops_from_head(BucketGraph(players(spark, queue))),
        "priority",
        "hops",
        "in_reach",
    )
    assert actual == [
        *[(n, n, n <= 5) for n in range(20)],
        (30, 1, True),
        (31, None, False),
    ]


def test_finds_connected_components_of_long_shuffled_chain(spark):
    queue = {
        (n * 37) % 101 + 5: buckets for n, buckets in make_chain_queue(101).items()
    }
    queue |= {1: (900, 900, 900), 200: (800, 801, 802), 3: (803, 804, 802)}
    actual = rows(
        connectivity.components(BucketGraph(players(spark, queue))),
        "priority",
        "component",
        "component_size",
    )
    assert actual == [
        (1, 1, 1),
        (3, 3, 2),
        *[(n, 5, 101) for n in range(5, 106)],
        (200, 3, 2),
    ]


def test_adjacency_pagination_includes_all_neighbors(spark):
    queue = {priority: (1, 2, priority) for priority in (10, 9, -1, 100_000, 2)}
    pages_df = graph.adjacency(players(spark, queue), page_size=2).filter(
        "node IN ('mmr1', 'player-1')"
    )
    assert rows(pages_df, "node", "page_no", "degree", "neighbors") == [
        ("mmr1", 0, 5, ["player-1", "player2"]),
        ("mmr1", 1, 5, ["player9", "player10"]),
        ("mmr1", 2, 5, ["player100000"]),
        ("player-1", 0, 3, ["hrs-1", "mmr1"]),
        ("player-1", 1, 3, ["ping2"]),
    ]


def test_sparse_matmul_sums_duplicates_keeps_zeros_and_ignores_non_finite_values(
    spark, any_limits
):
    schema = "row_index bigint, col_index bigint, cell_value double"
    skewed = [(row, 0, 1.0) for row in range(10, 30)]
    left = [
        (1, 5, 2.0),
        (1, 5, 2.0),
        (2, 5, 0.0),
        (3, 5, None),
        (4, 5, float("nan")),
        (4, 6, float("-inf")),
        *skewed,
    ]
    right = [
        (5, -3, 1.5),
        (5, 9, 1.0),
        (5, 9, 1.0),
        (6, 9, 1.0),
        (0, 8, 7.0),
        (77, 0, 1.0),
    ]
    assert rows(
        matrix.sparse_matmul(table(spark, left, schema), table(spark, right, schema))
    ) == [
        (1, -3, 6.0),
        (1, 9, 8.0),
        (2, -3, 0.0),
        (2, 9, 0.0),
        *[(row, 8, 7.0) for row in range(10, 30)],
    ]
