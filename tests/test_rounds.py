"""Tests for consecutive matchmaking rounds and queue maintenance between rounds."""

import random
from datetime import UTC, datetime

import pytest

from lobbygraph.operators import queues
from lobbygraph.operators.changes import apply_changes, get_ignored_changes
from lobbygraph.operators.matching import match_round, match_rounds
from lobbygraph.operators.rounds import (
    play_round_batches,
    play_rounds,
    play_scheduled_rounds,
)
from lobbygraph.plans.limits import TASK_ROWS_KEY
from lobbygraph.sources.tables import TABLE_SCHEMAS
from tests import brute_force
from tests.samples import (
    make_player_fields,
    make_mixed_queue,
    players,
    create_players_df,
    rows,
    create_sample_players_df,
    table,
)


def seats(
    input_queues: list[dict], partners: int, rounds: int | None = None
) -> list[tuple]:
    return [
        (queue_id, round_no, seat, priority, match[0])
        for queue_id, queue in enumerate(input_queues)
        for round_no, match in enumerate(
            brute_force.play(queue, partners, rounds), start=1
        )
        for seat, priority in enumerate(match)
    ]


def collect_round_rows(df) -> list[tuple]:
    return rows(df, "queue", "round_no", "seat", "priority", "head")


@pytest.mark.parametrize("partners", [1, 4])
def test_drains_multiple_queues(spark, partners):
    input_queues = [
        make_mixed_queue(seed, size) for seed, size in enumerate([1, 2, 7, 40, 61, 90])
    ]
    assert collect_round_rows(
        play_rounds(players(spark, *input_queues), partners=partners)
    ) == seats(input_queues, partners)


def test_degrees_include_players_beyond_queue_front(spark):
    input_queues = [make_mixed_queue(11, 300)]
    assert collect_round_rows(
        play_rounds(players(spark, *input_queues), rounds=3)
    ) == seats(input_queues, 1, rounds=3)


def test_queue_over_task_limit_is_drained_in_batches(spark, configure):
    configure({TASK_ROWS_KEY: 60})
    input_queues = [{n: (n % 2, n % 3, 0) for n in range(130)}, make_mixed_queue(1, 9)]
    assert collect_round_rows(play_rounds(players(spark, *input_queues))) == seats(
        input_queues, 1
    )


def test_queue_with_too_many_signatures_falls_back_to_one_walk_per_round(
    spark, configure
):
    configure({TASK_ROWS_KEY: 10})
    input_queues = [make_mixed_queue(2, 50), make_mixed_queue(3, 2)]
    assert collect_round_rows(
        play_rounds(players(spark, *input_queues), rounds=2, partners=2)
    ) == seats(input_queues, 2, rounds=2)


def test_oversized_queue_does_not_block_other_queues(spark, configure):
    configure({TASK_ROWS_KEY: 12})
    input_queues = [
        make_mixed_queue(2, 50),
        make_mixed_queue(3, 11),
        make_mixed_queue(4, 9),
    ]
    expected = seats(input_queues, 1, rounds=3)
    first_batch_df = next(play_round_batches(players(spark, *input_queues), rounds=3))
    assert collect_round_rows(first_batch_df) == [
        row for row in expected if row[0] > 0 or row[1] == 1
    ]

    log_df = play_rounds(players(spark, *input_queues), rounds=3)
    assert collect_round_rows(log_df) == expected
    assert "Union" not in log_df._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("task_limit", [1_000_000, 130])
def test_scheduled_rounds_count_players_only_while_queued(spark, configure, task_limit):
    configure({TASK_ROWS_KEY: task_limit})
    rng = random.Random(4)
    round_ranges = {
        n: rng.choice([(1, 2), (1, 8), (2, 5), (4, 8), (11, 12), (3, 2)])
        for n in range(900)
    }
    queue = {
        n: rng.choice([(1, 1, 1), (1, 1, 1), (1, 2, 1), (2, 2, 3)])
        for n in round_ranges
    }
    queue |= {n: (n % 3, 5 + n, n % 4) for n in range(12)}
    schema = "priority bigint, first_round bigint, last_round bigint"
    schedule_df = table(
        spark, [(n, *round_range) for n, round_range in round_ranges.items()], schema
    )
    actual_df = play_scheduled_rounds(
        players(spark, queue).join(schedule_df, "priority")
    )

    expected = []
    for round_no in range(1, 13):
        active_players = {
            n: buckets
            for n, buckets in queue.items()
            if round_ranges[n][0] <= round_no <= round_ranges[n][1]
        }
        for match in brute_force.play(active_players, rounds=1):
            expected += [
                (round_no, seat, priority, len(active_players))
                for seat, priority in enumerate(match)
            ]
            queue = {n: buckets for n, buckets in queue.items() if n not in match}
    assert rows(actual_df, "round_no", "seat", "priority", "queue_size") == expected


def test_single_round_on_sample_queue(spark):
    log_df, remaining_df = match_round(create_sample_players_df(spark))
    assert rows(log_df, "seat", "game_id") == [(0, "p0"), (1, "p3")]
    assert rows(remaining_df, "priority", "game_id") == [
        (0, "p1"),
        (1, "p2"),
        (2, "p4"),
        (3, "p5"),
    ]
    assert remaining_df.filter("game_id = 'p2'").first().total_hours == '"?"'


@pytest.mark.parametrize(
    ("partners", "expected"),
    [
        (1, [(1, 0, 0), (1, 3, 3), (2, 1, 0), (2, 4, 2), (3, 2, 0), (4, 5, 0)]),
        (2, [(1, 0, 0), (1, 2, 2), (1, 3, 3), (2, 1, 0), (2, 4, 1), (3, 5, 0)]),
    ],
)
def test_rounds_stop_early_once_sample_queue_is_empty(spark, partners, expected):
    log_df, remaining_df = match_rounds(
        create_sample_players_df(spark), rounds=30, partners=partners
    )
    assert rows(log_df, "round_no", "old_priority", "priority") == expected
    assert remaining_df.isEmpty()


def test_long_run_priorities_match_per_round_renumbering(spark):
    queue = make_mixed_queue(8, 120)
    player_fields = {
        n: make_player_fields(n, str(mmr), str(25 * ping), str(500 * hrs))
        for n, (mmr, ping, hrs) in queue.items()
    }
    log_df, remaining_df = match_rounds(
        create_players_df(spark, player_fields), rounds=45
    )

    current_priorities, expected = {n: n for n in queue}, []
    for round_no, match in enumerate(brute_force.play(queue, rounds=45), start=1):
        expected += [(round_no, n, current_priorities.pop(n)) for n in sorted(match)]
        current_priorities = {
            n: priority - sum(matched_priority < n for matched_priority in match)
            for n, priority in current_priorities.items()
        }
    assert rows(log_df, "round_no", "old_priority", "priority") == expected
    assert rows(remaining_df, "old_priority", "priority") == sorted(
        current_priorities.items()
    )


def create_priorities_df(spark, priorities):
    return table(spark, [(priority,) for priority in priorities], "priority bigint")


@pytest.mark.parametrize("priorities", [[0, 1, 1], [0, None]])
def test_rejects_duplicate_or_null_priorities(spark, priorities):
    with pytest.raises(ValueError, match="unique"):
        queues.validate_priorities(create_priorities_df(spark, priorities))


def test_compaction_preserves_gaps_and_ignores_unknown_priorities(spark):
    compacted_df = queues.compact_priorities(
        create_priorities_df(spark, [0, 2, 5, 9]),
        create_priorities_df(spark, [0, 5, 5, 1, None]),
    )
    assert rows(compacted_df, "old_priority", "priority") == [(2, 1), (9, 7)]


def test_finds_priority_gaps_across_blocks(spark):
    gaps_df = queues.find_priority_gaps(
        create_priorities_df(spark, [-4, 2, 3, 8191, 8192, 10**15])
    )
    assert rows(gaps_df) == [
        (0, 1, 2),
        (4, 8190, 8187),
        (8193, 10**15 - 1, 10**15 - 8193),
    ]


@pytest.mark.parametrize(
    ("length", "passes", "expected"),
    [
        (5, 2, ["0123", "0123"]),
        (3, 5, ["012", "0", "012", "0", "012"]),
        (2, 3, ["01"] * 3),
        (0, 3, []),
        (3, 0, []),
    ],
)
def test_replication_ends_pass_at_block_boundary(spark, length, passes, expected):
    replicated_df = queues.replicate_queue(
        create_priorities_df(spark, range(length)), passes, block=4
    )
    expected_rows = [
        (pass_no, int(source))
        for pass_no, sources in enumerate(expected)
        for source in sources
    ]
    assert rows(replicated_df, "priority", "pass_no", "source_priority") == [
        (n, *row) for n, row in enumerate(expected_rows)
    ]


def test_changes_merge_per_field_and_deletes_take_precedence(spark):
    earlier_ts = datetime(2025, 1, 1, tzinfo=UTC)
    later_ts = datetime(2025, 1, 2, tzinfo=UTC)
    queue_df = create_players_df(
        spark, {priority: make_player_fields(priority) for priority in (0, 1, 5)}
    )
    changes = [
        (1, 0, "cancel", earlier_ts, None, None, None),
        (2, 0, "update", later_ts, "8", None, None),
        (3, 5, "update", later_ts, "6", None, None),
        (4, 5, "update", later_ts, "junk", None, None),
        (5, 5, "update", earlier_ts, "2", "70", None),
        (6, 5, "update", None, "1", "10", None),
        (7, 1, "CANCEL", later_ts, None, None, None),
        (8, 3, "matched", later_ts, None, None, None),
        (9, None, "cancel", later_ts, None, None, None),
    ]
    changes = table(spark, changes, TABLE_SCHEMAS["queue_changes"])
    merged_rows = rows(
        apply_changes(queue_df, changes),
        "priority",
        "league_index",
        "action_latency",
        "total_hours",
    )
    assert merged_rows == [(0, "4", "50", "500"), (4, "junk", "70", "500")]
    ignored_rows = rows(get_ignored_changes(queue_df, changes), "change_id", "reason")
    assert ignored_rows == [
        (7, "unknown_type"),
        (8, "unknown_priority"),
        (9, "unknown_priority"),
    ]
