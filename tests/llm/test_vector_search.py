"""Tests for exact top-k vector search."""

import math

import numpy as np
import pytest

from lobbygraph.llm import queries, queries_sql, vector_search
from lobbygraph.llm.annuli import NO_SCORE, TopKAccumulator, pairwise_distances
from lobbygraph.llm.vector_search import (
    build_index,
    load_index,
    quantize_embeddings,
    top_k,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.brute_force import top_k_rows
from tests.llm.samples import canonicalize_rows, with_clashing_columns


def create_vectors_df(spark, rows):
    return quantize_embeddings(
        with_clashing_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        )
    )


def quantise_rows(rows):
    return [
        (vec_id, [math.floor(256 * x) for x in embedding]) for vec_id, embedding in rows
    ]


def test_bounds_prune_most_annuli_without_changing_results():
    angles = np.random.default_rng(0).uniform(0, 2 * np.pi, 20_000)
    vectors = np.floor(
        10**6 * np.column_stack((np.cos(angles), np.sin(angles)))
    ).astype(np.int64)
    pivot = np.array([10.0**6, 0.0])
    radii = pairwise_distances(vectors, pivot[None])[:, 0]
    ids = np.argsort(radii)
    accumulator = TopKAccumulator(
        np.arange(20), vectors[:20], np.full(20, NO_SCORE), k=3
    )
    accumulator.search(np.arange(20), pivot, radii[ids], ids, vectors[ids])

    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in top_k_rows(rows, rows[:20], 3)
    ]
    assert list(zip(*accumulator.found())) == expected
    assert accumulator.scored < 0.1 * 20 * len(vectors)


@pytest.mark.parametrize("block_components", [10**6, 150])
def test_matches_brute_force_with_mixed_lengths_ties_and_duplicates(
    spark, block_components, tmp_path
):
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, (rng.normal(size=4) * rng.uniform(0, 3)).tolist())
        for vec_id in range(400)
    ]
    rows += [(vec_id, [9.0, 9.0, 0.0, 0.0]) for vec_id in range(400, 700)]
    rows += [
        (700, []),
        (701, [-0.001]),
        (702, [0.0] * 4 + [5.0]),
        (703, [4e6 + 0.004, 1.0]),
        (704, [4e6 + 0.012]),
    ]
    rows += [rows[0], (1, [-7.0, 2.0])]
    query_rows = [*rows[::40], *rows[-7:], rows[1]]
    build_index(create_vectors_df(spark, rows), str(tmp_path), sample_rows=50)
    actual = top_k(
        load_index(spark, str(tmp_path)),
        create_vectors_df(spark, query_rows),
        5,
        block_components,
    ).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        top_k_rows(quantise_rows(rows), quantise_rows(query_rows[1:]), 5)
    )


def test_job_count_is_independent_of_block_count(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rows = list(enumerate(np.random.default_rng(2).normal(size=(120, 5)).tolist()))
    vectors = create_vectors_df(spark, rows)
    sc = spark.sparkContext
    index = build_index(vectors, sample_rows=4)
    job_counts = []
    for num_blocks in (1, 20):
        sc.setJobGroup(f"{num_blocks} blocks", "search")
        actual = top_k(index, vectors, 5, block_components=1200 // num_blocks).collect()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"{num_blocks} blocks"))
        )
        assert canonicalize_rows(actual) == canonicalize_rows(
            top_k_rows(quantise_rows(rows), quantise_rows(rows), 5)
        )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[0] == job_counts[1] > 0


def test_queries_on_clustered_vectors_probe_few_pivots(spark, monkeypatch):
    rng = np.random.default_rng(3)
    original_best = vector_search._Search._best
    probe_counts = []
    rows = list(
        enumerate(
            (
                np.eye(16)[rng.integers(16, size=1600)]
                + rng.normal(0, 0.02, (1600, 16))
            ).tolist()
        )
    )

    def best_spy(search, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_best(search, probes_df, *args)

    monkeypatch.setattr(vector_search._Search, "_best", best_spy)
    index = build_index(create_vectors_df(spark, rows))
    actual = top_k(index, create_vectors_df(spark, rows[:30]), 3).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        top_k_rows(quantise_rows(rows), quantise_rows(rows[:30]), 3)
    )
    assert probe_counts[1] < 0.25 * 30 * len(index.pivots)


def test_excludes_invalid_vectors(spark):
    valid_rows = [(0, [1.0, -0.5]), (1, [-1.0, 0.25])]
    invalid_rows = [
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan]),
        (5, [-math.inf]),
        (6, [math.inf]),
        (None, [1.0]),
    ]
    vectors = create_vectors_df(spark, valid_rows + invalid_rows)
    assert sorted(top_k(build_index(vectors), vectors, 5).collect()) == [
        (0, 1, 1, -73728),
        (1, 1, 0, -73728),
    ]


def test_supports_large_magnitudes_when_top_scores_fit_int64(spark):
    rows = [
        (0, [1.0, 0.5]),
        (1, [-1.0, 0.25]),
        (2, [1e14, 0.004]),
        (3, [0.0, 2.0, 1e30]),
        (4, [-1e14]),
    ]
    vectors = create_vectors_df(spark, rows)
    actual = top_k(build_index(vectors), vectors, 3).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        top_k_rows(quantise_rows(rows), quantise_rows(rows), 3)
    )


@pytest.mark.parametrize("component", [1e30, -1e30])
def test_raises_when_top_score_overflows_int64(spark, component):
    vectors = create_vectors_df(spark, [(0, [1.0]), (1, [component])])
    with pytest.raises(Exception, match="does not fit 64 bits"):
        top_k(build_index(vectors), vectors, 1).collect()


def test_empty_input_returns_no_rows(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(0, [1.0])])
    assert (
        top_k(build_index(empty_df), single_row_df, 5).collect()
        == top_k(build_index(single_row_df), empty_df, 5).collect()
        == []
    )


def test_query_matches_sql(spark, any_data_dir):
    actual = queries.nearest_embeddings(spark, any_data_dir).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.NEAREST_EMBEDDINGS, any_data_dir))
