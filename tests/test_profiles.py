"""Tests for walk profile validation and parameter sweeps."""

import math

import pytest

from lobbygraph.operators import profiles
from lobbygraph.queries import walk
from lobbygraph.sources.tables import TABLE_SCHEMAS
from tests import brute_force
from tests.samples import (
    make_player_fields,
    create_players_df,
    rows,
    table,
    run_with_scratch_folder,
)

DEFAULT_PROFILE = {
    "mmr_width": 1.0,
    "ping_width": 25.0,
    "hrs_width": 500.0,
    "mmr_weight": 0.45,
    "ping_weight": 0.45,
    "hrs_weight": 0.1,
    "beta": 0.8,
    "steps": 10,
    "top_k": 3,
}
INVALID_PROFILE_CASES = [
    ({"mmr_width": None}, "mmr_width must be finite and positive"),
    ({"ping_width": math.nan}, "ping_width must be finite and positive"),
    ({"hrs_width": math.inf}, "hrs_width must be finite and positive"),
    ({"hrs_weight": 0.0}, "hrs_weight must be finite and positive"),
    ({"hrs_weight": 0.2}, "the weights must sum to 1"),
    ({"beta": 1.0}, "beta must lie strictly between 0 and 1"),
    ({"steps": 0}, "steps must be at least 1"),
    ({"top_k": None}, "top_k must be at least 1"),
]
# Maps priority to (league, latency). The queue head's best partner shares its league but not its latency.
PLAYERS = {0: (5, 50), 1: (4, 50), 2: (5, 200), 3: (3, 50), 4: (2, 50), 5: (-5, 50)}


def write_input_tables(spark, input_dir, profile_overrides: list[dict]) -> str:
    profile_rows = [
        (profile_id, "name", *(DEFAULT_PROFILE | overrides).values())
        for profile_id, overrides in enumerate(profile_overrides)
    ]
    table(spark, profile_rows, TABLE_SCHEMAS["walk_profiles"]).write.parquet(
        f"{input_dir}/walk_profiles.parquet"
    )
    queue = {
        priority: make_player_fields(priority, str(league), str(latency))
        for priority, (league, latency) in PLAYERS.items()
    }
    create_players_df(spark, queue).write.parquet(
        f"{input_dir}/waiting_players.parquet"
    )
    return str(input_dir)


def test_sweeps_large_profile_table_and_writes_rejected_profiles(spark, tmp_path):
    invalid_cases = INVALID_PROFILE_CASES * 1250
    input_dir = write_input_tables(
        spark, tmp_path, [overrides for overrides, _ in invalid_cases] + [{}]
    )
    sweep_df, report_path = run_with_scratch_folder(
        spark, walk.profile_sweep, input_dir, "rejected-profiles"
    )
    assert rows(sweep_df, "profile_id", "place") == [
        (10_000, 1),
        (10_000, 2),
        (10_000, 3),
    ]
    assert rows(spark.read.parquet(report_path)) == [
        (profile_id, reason) for profile_id, (_, reason) in enumerate(invalid_cases)
    ]


def test_tiny_widths_keep_buckets_distinct_in_every_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(profiles, "PROFILES_PER_BATCH", 2)
    input_dir = write_input_tables(
        spark, tmp_path, [{"mmr_width": width} for width in (1.0, 1e-20, 1e-320)]
    )
    ranking = brute_force.rank_candidates(
        {priority: (*values, 0) for priority, values in PLAYERS.items()}
    )[:3]
    expected = [
        (profile_id, rank, *candidate)
        for profile_id in range(3)
        for rank, candidate in enumerate(ranking, 1)
    ]
    assert rows(walk.profile_sweep(spark, input_dir)) == [
        pytest.approx(row) for row in expected
    ]
    assert ranking[0][0] == 2
