"""Tests for queries with no exact SQL equivalent, checked on the sample tables against error bounds or brute force."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd

from lobbygraph.plans.limits import TASK_ROWS_KEY
from lobbygraph.queries import (
    features,
    features_sql,
    feed,
    graph,
    graph_sql,
    partners,
    partners_sql,
    rounds,
    walk,
    walk_sql,
)
from tests import brute_force
from tests.comparison import as_tuples, assert_same_rows, run_sql


def run_reference_sql(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def result(query, spark, data_dir: str) -> pd.DataFrame:
    return query(spark, data_dir).toArrow().to_pandas()


def test_vertex_indices_are_contiguous(spark, data_dir):
    vertices_pdf = result(graph.index_vertices, spark, data_dir)
    assert sorted(vertices_pdf.node) == sorted(
        set(run_reference_sql(graph_sql.ATTRIBUTE_EDGES, data_dir).src)
    )
    assert sorted(vertices_pdf.node_index) == list(range(len(vertices_pdf)))
    assert (vertices_pdf.node == vertices_pdf.kind + vertices_pdf.id.astype(str)).all()


def test_edge_encoding_uses_consistent_contiguous_indices(spark, data_dir):
    edges_pdf = result(graph.encode_edges, spark, data_dir)
    expected_pdf = run_reference_sql(graph_sql.ATTRIBUTE_EDGES, data_dir)
    vertex_indices = {
        *zip(edges_pdf.src, edges_pdf.col_index),
        *zip(edges_pdf.dst, edges_pdf.row_index),
    }
    assert sorted(zip(edges_pdf.src, edges_pdf.dst)) == sorted(
        zip(expected_pdf.src, expected_pdf.dst)
    )
    assert sorted(index for _, index in vertex_indices) == list(
        range(expected_pdf.src.nunique())
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    players_pdf = run_reference_sql(features_sql.SELECT_FEATURES, data_dir)
    estimates_pdf = result(features.approx_attribute_quantiles, spark, data_dir)
    assert len(estimates_pdf) == 27
    for kind, percentile, estimate in estimates_pdf.itertuples(index=False):
        ranks = np.flatnonzero(np.sort(players_pdf[kind]) == estimate) + 1
        assert (
            np.abs(ranks - len(players_pdf) * percentile / 100).min()
            <= len(players_pdf) / 1000 + 1
        )


def test_account_estimates_are_within_five_percent(spark, data_dir):
    exact_pdf = run_reference_sql(features_sql.EXACT_BUCKET_ACCOUNTS, data_dir)
    joined_pdf = result(features.approx_bucket_accounts, spark, data_dir).merge(
        exact_pdf, "outer", ["kind", "bucket", "degree"]
    )
    assert (
        (joined_pdf.accounts_estimate - joined_pdf.accounts).abs()
        <= np.maximum(0.05 * joined_pdf.accounts, 2)
    ).all()
    assert (joined_pdf.accounts_estimate <= joined_pdf.degree).all()


def test_score_estimates_are_within_five_percent_in_total(spark, any_data_dir):
    exact_pdf = run_reference_sql(walk_sql.CANDIDATE_SCORES, any_data_dir)
    joined_pdf = result(walk.approx_walk_scores, spark, any_data_dir).merge(
        exact_pdf, "left", "priority"
    )
    assert (
        sorted(joined_pdf.priority)
        == sorted(run_reference_sql(features_sql.BUCKETIZE, any_data_dir).priority)[1:]
    )
    assert (
        joined_pdf.score_estimate - joined_pdf.score.fillna(0)
    ).abs().sum() <= 0.05 * exact_pdf.score.sum()
    assert (joined_pdf.score_estimate[joined_pdf.score.isna()] == 0).all()


def test_approx_best_partners_reach_ninety_percent_of_best_score(spark, any_data_dir):
    group_ids = dict(as_tuples(run_sql(partners_sql.TWIN_GROUP_IDS, any_data_dir)))
    group_scores = {
        row[:2]: row[2]
        for row in as_tuples(run_sql(partners_sql.TWIN_GROUP_SCORES, any_data_dir))
    }
    best_scores = {
        row[0]: row[2]
        for row in as_tuples(run_sql(partners_sql.BEST_PARTNER_FOR_ALL, any_data_dir))
    }
    approx_partners = as_tuples(
        partners.approx_best_partners(spark, any_data_dir).toArrow()
    )

    assert [priority for priority, _ in approx_partners] == sorted(best_scores)
    for priority, partner in approx_partners:
        assert partner != priority and (partner is None) == (
            best_scores[priority] is None
        )
        assert (
            partner is None
            or group_scores[group_ids[priority], group_ids[partner]]
            >= 0.9 * best_scores[priority]
        )


def test_drain_hourly_queues_matches_brute_force(spark, data_dir):
    assert as_tuples(
        rounds.drain_hourly_queues(spark, data_dir).toArrow()
    ) == brute_force.simulate_hourly_queues(data_dir)


def test_rolling_lobbies_match_hourly_simulation(spark, data_dir):
    assert as_tuples(
        feed.stream_rolling_matches(spark, data_dir).toArrow()
    ) == brute_force.simulate_rolling_lobbies(data_dir)


def test_results_are_independent_of_task_row_limit(spark, data_dir, configure):
    queries = [
        partners.requested_matches,
        partners.party_matches,
        partners.matches_without_rematch,
        partners.best_partner_for_all,
        partners.approx_best_partners,
        rounds.match_rounds,
    ]
    with ThreadPoolExecutor(len(queries)) as pool:
        in_task_results = list(
            pool.map(lambda query: query(spark, data_dir).toArrow(), queries)
        )
        configure({TASK_ROWS_KEY: 100})
        for join_result, expected in zip(
            pool.map(lambda query: query(spark, data_dir).toArrow(), queries),
            in_task_results,
        ):
            assert_same_rows(join_result, expected)
