"""Tests for match log audits, team balancing and baselines. The synthetic logs are deliberately corrupted."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import fmean

import numpy as np
import pytest

from lobbygraph.operators import nearest
from lobbygraph.operators.audit import audit_rounds
from lobbygraph.operators.baselines import DISTANCE_COLUMNS, compare_with_baselines
from lobbygraph.operators.teams import balance_teams
from lobbygraph.queries import outcomes, outcomes_sql
from lobbygraph.sources.tables import TABLE_SCHEMAS
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    make_player_fields,
    make_player_line,
    create_players_df,
    rows,
    table,
)


def test_audit_assigns_first_applicable_verdict_per_round(spark, any_limits):
    line_1 = make_player_line(1)
    line_2 = make_player_line(2)
    rounds = [
        ([line_1, line_2, ""], (2, 0, None, "ok")),
        ([f"{line_2}\r", line_1, "\r"], (2, 0, 1, "repeated")),
        ([""], (0, 0, None, "failed")),
        ([""], (0, 0, None, "failed")),
        ([line_1, " ", line_2, ""], (2, 1, 1, "damaged")),
        ([line_1, ""], (1, 0, None, "alone")),
        ([line_1, line_2, line_1, ""], (3, 0, None, "same_account")),
        (
            [
                make_player_line(""),
                make_player_line("", league="5"),
                make_player_line("a"),
                make_player_line("A"),
                "",
            ],
            (4, 0, None, "ok"),
        ),
        ([line_1], (1, 0, 6, "unclosed")),
    ]
    log_lines = [line for lines, _ in rounds for line in lines]
    log_rows = [
        (5000 * index, log_id, line)
        for log_id in (1, 2)
        for index, line in enumerate(log_lines)
    ]
    expected = [
        (log_id, round_no, *verdict)
        for log_id in (1, 2)
        for round_no, (_, verdict) in enumerate(rounds, 1)
    ]
    assert (
        rows(audit_rounds(table(spark, log_rows, TABLE_SCHEMAS["match_log_lines"])))
        == expected
    )


def test_audit_report_counts_verdicts_per_log(spark, data_dir, tmp_path):
    verdict_counts = Counter(
        rows(
            outcomes.audit_match_runs(spark, data_dir, f"{tmp_path}/report"),
            "log_id",
            "verdict",
        )
    )
    assert rows(spark.read.parquet(f"{tmp_path}/report")) == sorted(
        (*key, count) for key, count in verdict_counts.items()
    )


def assert_teams_balanced(members) -> None:
    skills = [member.mmr for member in sorted(members, key=lambda member: member.seat)]
    first_team = {
        index
        for index, member in enumerate(sorted(members, key=lambda m: m.seat))
        if member.team == 1
    }
    all_indices = set(range(len(skills)))
    tolerance = 1e-9 * max(map(abs, skills))

    def compute_skill_gap(team: set[int]) -> float:
        return abs(
            fmean(skills[index] for index in team)
            - fmean(skills[index] for index in all_indices - team)
        )

    if len(skills) <= 10:
        candidate_teams = map(set, combinations(all_indices, len(skills) // 2))
    else:
        swap_candidates = [
            {skills[index]: index for index in team}.values()
            for team in (first_team, all_indices - first_team)
        ]
        candidate_teams = (first_team ^ set(swap) for swap in product(*swap_candidates))
    assert 0 in first_team and abs(2 * len(first_team) - len(skills)) <= 1
    assert all(
        abs(member.skill_gap - compute_skill_gap(first_team)) <= tolerance
        for member in members[:10]
    )
    assert (
        compute_skill_gap(first_team)
        <= min(map(compute_skill_gap, candidate_teams)) + tolerance
    )


def test_balances_teams_for_any_lobby_size(spark, any_limits):
    rng = random.Random(1)
    lobbies = [
        [rng.choice([1.0, 2.0, 7.0, rng.uniform(-9, 9)]) for _ in range(size)]
        for size in [*range(1, 40)] * 2
    ]
    lobbies += [[0.0] * 12, [1e14, 3.0, 4.0], rng.choices([1.0, 2.5, 8.0], k=3001)]
    member_rows = [
        (lobby, 3 * seat + 2, skill)
        for lobby, skills in enumerate(lobbies)
        for seat, skill in enumerate(skills)
    ]
    members_by_lobby = defaultdict(list)
    for member in balance_teams(
        table(spark, member_rows, "lobby int, seat int, mmr double"), ["lobby"]
    ).collect():
        members_by_lobby[member.lobby].append(member)
    assert sorted(map(len, members_by_lobby.values())) == sorted(
        len(skills) for skills in lobbies if len(skills) > 1
    )
    for members in members_by_lobby.values():
        assert_teams_balanced(members)


def test_balances_teams_for_every_logged_lobby(spark, any_data_dir):
    teams = outcomes.balance_lobby_teams(spark, any_data_dir).toArrow()
    assert_same_rows(
        teams.drop(["team", "skill_gap"]),
        run_sql(outcomes_sql.LOBBY_MEMBERS, any_data_dir),
    )
    for _, members in teams.to_pandas().groupby(["log_id", "round_no"]):
        assert_teams_balanced(list(members.itertuples()))


def test_nearest_neighbor_search_handles_dense_clusters_and_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(nearest, "MOST_POINTS_PER_CELL", 8)
    monkeypatch.setattr(nearest, "GRID_FACTOR", 64)
    rng = np.random.default_rng(0)
    scales = (
        [[1, 25, 500]] * 200
        + [[1e-6, 1e-5, 1e-3]] * 100
        + [[1e4, 1e4, 1e6]] * 3
        + [[0, 0, 0]] * 3
    )
    points = rng.normal(size=(len(scales), 3)) * scales
    distances = np.abs(points[:, None] - points) @ [
        0.45,
        0.45 / 25,
        0.1 / 500,
    ] + np.diag([np.inf] * len(points))
    player_rows = [(priority, *point) for priority, point in enumerate(points.tolist())]
    actual = rows(
        nearest.nearest_players(
            table(
                spark,
                player_rows,
                "priority bigint, mmr double, ping double, hrs double",
            )
        )
    )
    assert [row[1] for row in actual] == pytest.approx(
        distances.min(axis=1), rel=1e-12, abs=0
    )
    assert [distances[row[0], row[2]] for row in actual] == distances.min(
        axis=1
    ).tolist()


@pytest.mark.parametrize("players", [0, 1])
def test_no_distances_with_fewer_than_two_valid_players(spark, players):
    queue_df = create_players_df(
        spark,
        {priority: make_player_fields(priority) for priority in range(players)}
        | {9: make_player_fields(9, "junk")},
    )
    assert (
        rows(compare_with_baselines(queue_df))
        == [(0, None, None, None, None)] * players
    )


def test_baselines_match_sql_and_report_mean_distances(spark, any_data_dir, tmp_path):
    actual = outcomes.evaluate_against_baselines(
        spark, any_data_dir, f"{tmp_path}/report"
    ).toArrow()
    assert_same_rows(
        actual.drop(["nearest_priority"]),
        run_sql(outcomes_sql.BASELINE_DISTANCES, any_data_dir),
    )
    assert spark.read.parquet(f"{tmp_path}/report").first() == pytest.approx(
        tuple(actual.to_pandas()[DISTANCE_COLUMNS].mean())
    )
