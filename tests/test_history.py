"""Tests for player suggestions based on match history and for rank correlations between fields."""

import random

import numpy as np
import pandas as pd
import pytest

from lobbygraph.operators.correlations import rank_correlations
from lobbygraph.operators.rank_moments import batch_moments
from lobbygraph.operators.suggestions import suggest_strangers
from lobbygraph.queries import outcomes
from lobbygraph.queries.inputs import load_match_history
from lobbygraph.settings import WalkSettings


def assert_near_dense_walks(
    suggestions, members, tolerance: float, beta: float = 0.8, steps: int = 10
) -> None:
    membership_pdf = pd.crosstab(
        *map(
            list, zip(*{(account, str(match)) for match, account in members if account})
        )
    )
    incidence = membership_pdf.to_numpy(float)
    account_index = {
        account: index for index, account in enumerate(membership_pdf.index)
    }
    account_scores = np.eye(len(incidence))
    match_scores = np.zeros(incidence.shape)
    to_matches = incidence / incidence.sum(axis=1, keepdims=True)
    to_accounts = (incidence / incidence.sum(axis=0)).T
    for _ in range(steps):
        next_account_scores = beta * match_scores @ to_accounts + (1 - beta) * np.eye(
            len(incidence)
        )
        account_scores, match_scores = (
            next_account_scores,
            beta * account_scores @ to_matches,
        )
    candidate_scores = account_scores * (incidence @ incidence.T == 0)

    assert sorted(row.game_id for row in suggestions) == sorted(account_index)
    for row in suggestions:
        exact_scores, suggested_indices = candidate_scores[
            account_index[row.game_id]
        ], [account_index[suggested_id] for suggested_id in row.suggested_ids]
        assert (
            row.matches == incidence[account_index[row.game_id]].sum()
            and len(set(suggested_indices)) == len(suggested_indices) <= 5
        )
        assert row.scores == sorted(row.scores, reverse=True) and all(
            score > 0 for score in row.scores
        )
        assert all(
            -1e-12 <= error < tolerance
            for error in exact_scores[suggested_indices] - row.scores
        )
        assert (
            np.delete(exact_scores, suggested_indices).max()
            < (row.scores[4] if len(suggested_indices) == 5 else 0) + tolerance
        )


def test_suggestions_from_sample_logs_are_within_tolerance(spark, any_data_dir):
    history = load_match_history(spark, any_data_dir, ["game_id"]).collect()
    suggestions = outcomes.suggest_from_history(spark, any_data_dir).collect()
    assert_near_dense_walks(
        suggestions,
        [((row.log_id, row.round_no), row.game_id) for row in history],
        0.001,
    )


def test_suggestions_exclude_past_partners_despite_hub_and_large_match_pruning(
    spark, tight_limits
):
    rng = random.Random(0)
    members = [
        (match, str(rng.choice([0, rng.randrange(60)])))
        for match in range(1, 70)
        for _ in range(3)
    ]
    members += [(0, str(account)) for account in range(30, 830)] + [
        (1, None),
        (2, ""),
        (99, "alone"),
    ]
    members_df = spark.createDataFrame(members, "round_no long, game_id string")
    suggestions = suggest_strangers(
        members_df, ["round_no"], settings=WalkSettings(beta=0.7, steps=5)
    ).collect()
    assert_near_dense_walks(suggestions, members, 0.001, beta=0.7, steps=5)
    assert any(len(row.scores) == 5 for row in suggestions)


def test_empty_history_returns_no_suggestions(spark):
    empty_df = spark.createDataFrame([], "round_no long, game_id string")
    assert (
        suggest_strangers(
            empty_df, ["round_no"], settings=WalkSettings(steps=2)
        ).collect()
        == []
    )


def test_tied_values_share_global_rank(spark, any_limits):
    columns = {
        "spelled": ["1", " 1.0 ", "-0", "0", "1e14", "5", '"?"'],
        "gappy": ["3", None, "1", "2", "9", "NaN", "4"],
        "constant where known": ["7", "8", "7", "+7", "7", "9", "7"],
        "unknown": [None] * 7,
    }
    records_df = spark.createDataFrame(
        list(zip(*columns.values())), ", ".join(f"`{name}` string" for name in columns)
    )
    actual = {
        row[:2]: row[2:]
        for row in rank_correlations(records_df, list(columns)).collect()
    }
    expected = np.corrcoef([3.5, 1.5, 1.5, 6], [3, 1, 2, 5])[0, 1]
    assert len(actual) == 6 and actual["spelled", "gappy"] == (
        4,
        pytest.approx(expected),
    )
    assert actual["gappy", "constant where known"] == (5, None) and actual[
        "spelled", "unknown"
    ] == (0, None)


def test_batch_moments_are_exact_for_large_ranks():
    ranks = np.array([[2**41 - 1, 3], [2**40 + 7, 0], [5, 2**41 - 3]])
    exact_ranks = ranks.astype(object)
    valid_mask = (ranks > 0).astype(int).astype(object)
    expected = [
        valid_mask.T @ valid_mask,
        exact_ranks.T @ valid_mask,
        (exact_ranks * exact_ranks).T @ valid_mask,
        exact_ranks.T @ exact_ranks,
    ]
    assert batch_moments(ranks).tolist() == np.stack(expected).tolist()


def test_empty_input_returns_null_correlation_for_every_pair(spark):
    empty_df = spark.createDataFrame([], "a string, b string")
    assert rank_correlations(empty_df, ["a", "b"]).collect() == [("a", "b", 0, None)]
