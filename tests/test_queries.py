"""Test each deterministic query against its DuckDB reference SQL on the sample tables and their edge-case variant."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lobbygraph.queries import (
    features,
    features_sql,
    feed,
    feed_sql,
    files,
    files_sql,
    graph,
    graph_sql,
    learning,
    learning_sql,
    outcomes,
    outcomes_sql,
    partners,
    partners_sql,
    rounds,
    rounds_sql,
    upkeep,
    upkeep_sql,
    walk,
    walk_sql,
)
from tests.comparison import assert_same_rows, run_sql

REFERENCE_SQL = {
    features.fill_missing: features_sql.FILL_MISSING,
    features.select_features: features_sql.SELECT_FEATURES,
    features.bucketize: features_sql.BUCKETIZE,
    features.queue_head: features_sql.QUEUE_HEAD,
    features.field_correlations: features_sql.FIELD_CORRELATIONS,
    graph.attribute_edges: graph_sql.ATTRIBUTE_EDGES,
    graph.adjacency: graph_sql.ADJACENCY,
    graph.transition_weights: graph_sql.TRANSITION_WEIGHTS,
    graph.add_restart: graph_sql.ADD_RESTART,
    graph.seed_vector: graph_sql.SEED_VECTOR,
    graph.hops_from_head: graph_sql.HOPS_FROM_HEAD,
    graph.queue_components: graph_sql.QUEUE_COMPONENTS,
    graph.sparse_matmul: graph_sql.SPARSE_MATMUL,
    graph.matrix_power_iteration: graph_sql.MATRIX_POWER_ITERATION,
    graph.random_walk_with_restart: graph_sql.RANDOM_WALK_WITH_RESTART,
    walk.walk_scores: walk_sql.WALK_SCORES,
    walk.candidate_scores: walk_sql.CANDIDATE_SCORES,
    walk.custom_attribute_walk: walk_sql.CUSTOM_ATTRIBUTE_WALK,
    walk.top_matches: walk_sql.TOP_MATCHES,
    walk.match_members: walk_sql.MATCH_MEMBERS,
    walk.profile_sweep: walk_sql.PROFILE_SWEEP,
    walk.signature_groups: walk_sql.SIGNATURE_GROUPS,
    walk.score_breakdown: walk_sql.SCORE_BREAKDOWN,
    walk.walk_step_trace: walk_sql.WALK_STEP_TRACE,
    walk.walk_to_convergence: walk_sql.WALK_TO_CONVERGENCE,
    partners.requested_matches: partners_sql.REQUESTED_MATCHES,
    partners.party_matches: partners_sql.PARTY_MATCHES,
    partners.matches_without_rematch: partners_sql.MATCHES_WITHOUT_REMATCH,
    partners.best_partner_for_all: partners_sql.BEST_PARTNER_FOR_ALL,
    partners.bulk_pair_by_buckets: partners_sql.BULK_PAIR_BY_BUCKETS,
    upkeep.match_records: upkeep_sql.MATCH_RECORDS,
    upkeep.remove_matched: upkeep_sql.REMOVE_MATCHED,
    upkeep.compact_priorities: upkeep_sql.COMPACT_PRIORITIES,
    upkeep.priority_gaps: upkeep_sql.PRIORITY_GAPS,
    upkeep.append_arrivals: upkeep_sql.APPEND_ARRIVALS,
    upkeep.merge_queue_changes: upkeep_sql.MERGE_QUEUE_CHANGES,
    files.read_players: files_sql.READ_PLAYERS,
    files.read_queue: files_sql.READ_QUEUE,
    files.validate_queue: files_sql.VALIDATE_QUEUE,
    files.write_queue: files_sql.WRITE_QUEUE,
    files.prepare_queue: files_sql.PREPARE_QUEUE,
    files.replicate_queue: files_sql.REPLICATE_QUEUE,
    files.read_match_log: files_sql.READ_MATCH_LOG,
    files.write_matches: files_sql.WRITE_MATCHES,
    rounds.match_round: rounds_sql.MATCH_ROUND,
    rounds.match_rounds: rounds_sql.MATCH_ROUNDS,
    rounds.exports_to_matches: rounds_sql.EXPORTS_TO_MATCHES,
    rounds.resume_match_rounds: rounds_sql.RESUME_MATCH_ROUNDS,
    rounds.pool_lobby_rounds: rounds_sql.POOL_LOBBY_ROUNDS,
    feed.assign_priority: feed_sql.ASSIGN_PRIORITY,
    feed.stream_queue_state: feed_sql.STREAM_QUEUE_STATE,
    feed.stream_bucket_degrees: feed_sql.STREAM_BUCKET_DEGREES,
    feed.stream_head_candidates: feed_sql.STREAM_HEAD_CANDIDATES,
    feed.stream_hourly_matches: feed_sql.STREAM_HOURLY_MATCHES,
    feed.stream_wait_times: feed_sql.STREAM_WAIT_TIMES,
    feed.stream_ingest_exports: feed_sql.STREAM_INGEST_EXPORTS,
    learning.match_quality: learning_sql.MATCH_QUALITY,
    outcomes.audit_match_runs: outcomes_sql.AUDIT_MATCH_RUNS,
}


@pytest.fixture(scope="module")
def results(request, spark, any_data_dir):
    """Run the selected queries concurrently, since one query on small tables leaves most cores idle."""
    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(
                lambda query_fn: query_fn(spark, any_data_dir).toArrow(), query
            )
            for query in selected_queries
        }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, any_data_dir, query):
    assert_same_rows(
        results[query].result(), run_sql(REFERENCE_SQL[query], any_data_dir)
    )
