"""End-to-end tests for file-based jobs, covering the CLI and failure recovery."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from lobbygraph import cli
from lobbygraph.folders import Folder
from lobbygraph.jobs.resumable import ResumableRun
from lobbygraph.jobs.stored_queue import StoredQueue
from lobbygraph.sources.tables import TABLE_SCHEMAS
from tests.samples import (
    SAMPLE_PLAYERS,
    make_player_fields,
    make_player_line,
    read_parts,
    create_players_df,
    rows,
    create_sample_players_df,
    table,
    write_text,
)

LINES = [
    make_player_line(f"p{index}", *values)
    for index, values in enumerate(SAMPLE_PLAYERS)
]


@pytest.fixture
def run(spark, capsys):
    def run_command(name: str, **options) -> str:
        args = cli.build_parser().parse_args(
            [name, *[f"--{key}={value}" for key, value in options.items()]]
        )
        args.action(spark, args)
        return capsys.readouterr().out.strip()

    return run_command


def stop_before_commit(*args) -> None:
    raise OSError("stopped")


def test_round_output_is_valid_input_for_next_round(run, tmp_path):
    write_text(tmp_path / "exports/day1.csv", ["header", *LINES[:4]])
    write_text(tmp_path / "exports/day2.csv", ["header", "cut,line", *LINES[4:]])
    run(
        "prepare",
        exports=tmp_path / "exports",
        queue=tmp_path / "queue0",
        quarantine=tmp_path / "bad0",
    )
    for n in (1, 2):
        outputs = {"output": tmp_path / f"queue{n}", "matches": tmp_path / f"match{n}"}
        run(
            "match-round",
            queue=tmp_path / f"queue{n - 1}",
            quarantine=tmp_path / f"bad{n}",
            **outputs,
        )

    assert read_parts(tmp_path / "queue0") == [
        f"{text},{n}" for n, text in enumerate(LINES)
    ]
    assert read_parts(tmp_path / "match1") == [LINES[0], LINES[3]]
    assert read_parts(tmp_path / "match2") == [LINES[1], LINES[4]]
    assert read_parts(tmp_path / "queue2") == [f"{LINES[2]},0", f"{LINES[5]},1"]


def test_each_run_starts_with_empty_log_and_does_not_modify_input(run, tmp_path):
    queue_path = Path(
        write_text(
            tmp_path / "queue.csv", [f"{text},{10 * n}" for n, text in enumerate(LINES)]
        )
    )
    original_bytes = queue_path.read_bytes()
    hours_only_settings = {
        "attributes": [
            {
                "name": "hrs",
                "column": "total_hours",
                "width": 30000,
                "weight": 1,
                "fill": 0,
            }
        ]
    }
    settings_path = write_text(
        tmp_path / "settings.json", [json.dumps(hours_only_settings)]
    )
    first_run_dir = run(
        "match-rounds", queue=queue_path, work=tmp_path / "work", rounds=3
    )
    second_run_dir = run(
        "match-rounds",
        queue=queue_path,
        work=tmp_path / "work",
        partners=2,
        settings=settings_path,
    )

    assert read_parts(f"{first_run_dir}/matches") == [
        LINES[0],
        LINES[3],
        "",
        LINES[1],
        LINES[4],
        "",
        LINES[2],
        "",
    ]
    assert read_parts(f"{first_run_dir}/queue") == [f"{LINES[5]},45"]
    assert read_parts(f"{second_run_dir}/matches") == [*LINES[:3], ""]
    assert queue_path.read_bytes() == original_bytes


def test_replicated_queue_is_written_in_order(run, tmp_path):
    exports_path = write_text(tmp_path / "players.csv", ["header", *LINES])
    run(
        "replicate",
        exports=exports_path,
        queue=tmp_path / "queue",
        quarantine=tmp_path / "bad",
        passes=50,
        block=4,
    )
    assert read_parts(tmp_path / "queue") == [f"{LINES[n % 4]},{n}" for n in range(200)]


def test_run_recovers_from_failure_at_each_commit(spark, tmp_path, monkeypatch):
    def reopen_run() -> ResumableRun:
        return ResumableRun(spark, str(tmp_path))

    queue_df = create_sample_players_df(spark).union(
        create_players_df(spark, {-1: make_player_fields("unusable", "?")})
    )
    for step in (
        lambda job: job.begin(queue_df),
        ResumableRun.log_next_match,
        lambda job: job.play_until(2),
    ):
        with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
            patcher.setattr(Folder, "publish_note", stop_before_commit)
            step(reopen_run())
        step(reopen_run())
    existing_paths = set(tmp_path.rglob("*"))
    reopen_run().play_until(2)

    assert set(tmp_path.rglob("*")) == existing_paths
    assert rows(reopen_run().log(), "round_no", "game_id") == [
        (1, "p0"),
        (1, "p3"),
        (2, "p1"),
        (2, "p4"),
    ]
    assert rows(reopen_run().queue(), "priority", "game_id") == [(0, "p2"), (1, "p5")]


def test_commit_marker_reads_are_constant_per_round(spark, tmp_path, monkeypatch):
    job = ResumableRun(spark, str(tmp_path))
    read_note_spy = Mock(wraps=Folder.read_note)
    read_counts = []
    job.begin(create_sample_players_df(spark))
    monkeypatch.setattr(Folder, "read_note", lambda *args: read_note_spy(*args))
    for round_no in (1, 2, 3):
        job.play_until(round_no)
        read_counts.append(read_note_spy.call_count)
        read_note_spy.reset_mock()
    assert read_counts[0] == read_counts[1] == read_counts[2] > 0


def test_stored_queue_applies_exports_and_changes_exactly_once(
    spark, tmp_path, monkeypatch
):
    stored_queue = StoredQueue(spark, f"{tmp_path}/store")
    exports_dir = f"{tmp_path}/exports"
    changes_df = table(
        spark,
        [(1, 0, "cancel", None, None, None, None)] * 2,
        TABLE_SCHEMAS["queue_changes"],
    )
    write_text(
        tmp_path / "exports/b.csv",
        ["header", make_player_line("a"), make_player_line("b")],
    )
    assert stored_queue.append_exports(exports_dir) == ["b.csv"]

    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr(Folder, "publish_note", stop_before_commit)
        stored_queue.merge_changes(changes_df)
    assert rows(stored_queue.read(), "priority", "game_id") == [(0, "a"), (1, "b")]
    assert [
        stored_queue.merge_changes(changes_df),
        stored_queue.merge_changes(changes_df),
    ] == [True, False]

    write_text(tmp_path / "exports/a [late].csv", ["header", make_player_line("c")])
    assert [
        stored_queue.append_exports(exports_dir),
        stored_queue.append_exports(exports_dir),
    ] == [["a [late].csv"], []]
    assert rows(stored_queue.read(), "priority", "game_id", "source") == [
        (0, "b", "b.csv"),
        (1, "c", "a [late].csv"),
    ]
