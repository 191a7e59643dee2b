"""Tests for text file I/O and persisted tables. The malformed lines are synthetic test data."""

import gzip

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from lobbygraph.sources import match_log
from lobbygraph.sources.commits import CommitLog
from lobbygraph.sources.keyed_table import KeyedTable
from lobbygraph.sources.records import (
    read_players,
    read_queue,
    validate_queue,
    write_queue,
)
from lobbygraph.sources.text import (
    BYTE_ORDER_MARK,
    read_lines,
    write_lines,
    write_sources,
)
from tests.samples import (
    make_player_fields,
    make_player_line,
    read_parts,
    create_players_df,
    rows,
    table,
    write_text,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_read_lines_preserves_order_across_splits_and_files(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    line_counts = {
        "a b+c%.csv": 300,
        "b.csv": 1,
        "c/part-0": 40,
        "c/part-1": 0,
        "c/part-2": 90,
    }
    expected = []
    for name, count in line_counts.items():
        lines = [f"{name} 霧 {n}" * (n % 3) for n in range(count)]
        write_text(tmp_path / name, lines)
        expected += [(name.split("/")[0], text) for text in lines]
    (tmp_path / "d.gz").write_bytes(gzip.compress(b"x\r\nno line feed"))
    expected += [("d.gz", "x\r"), ("d.gz", "no line feed")]

    actual = rows(
        read_lines(spark, str(tmp_path)), "position", "line_no", "source", "line_text"
    )
    assert [row[2:] for row in actual] == expected
    assert [row[0] for row in actual] == list(range(1, len(expected) + 1))
    assert [row[1] for row in actual] == [
        n + 1 for count in (300, 1, 130, 2) for n in range(count)
    ]


def test_part_files_preserve_order_and_leading_byte_order_mark(
    spark, tmp_path, configure
):
    configure(NO_COALESCING)
    lines = [
        ("ab"[n > 150], n, f"{BYTE_ORDER_MARK}{n}" if n != 151 else "")
        for n in range(200)
    ]
    lines_df = table(spark, lines, "file string, n int, line_text string")
    write_lines(lines_df, col("line_text"), ["n"], f"{tmp_path}/one")
    write_sources(lines_df, "file", "n", f"{tmp_path}/many")

    assert len(list((tmp_path / "many" / "file=a").glob("part-*"))) > 1
    for output_dir in ("one", "many"):
        actual = rows(
            read_lines(spark, f"{tmp_path}/{output_dir}"), "position", "line_text"
        )
        assert actual == [(n + 1, text) for _, n, text in lines]


def test_read_players_treats_only_first_line_of_each_export_as_header(spark, tmp_path):
    edge_case_line = make_player_line(2, " 4 ", "", '"?"', complex_abilities_used="")
    write_text(
        tmp_path / "in/a.csv",
        [
            make_player_line(1),
            edge_case_line + "\r",
            edge_case_line,
            "",
            make_player_line('"x,y"'),
            make_player_line(3) + ",",
        ],
    )
    write_text(tmp_path / "in/b.csv", ["", make_player_line("game_id")])
    players_df = read_players(spark, f"{tmp_path}/in", f"{tmp_path}/quarantine")

    assert rows(players_df) == [
        *[("a.csv", *edge_case_line.split(","))] * 2,
        ("b.csv", *make_player_fields("game_id")),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/quarantine"), "source", "line_no") == [
        ("a.csv", n) for n in (4, 5, 6)
    ]


def test_queue_round_trip_preserves_valid_records(spark, tmp_path, configure):
    configure(NO_COALESCING)
    valid_records = {
        10: make_player_fields(' "é" ', "+5", "", '"?"'),
        9: make_player_fields("\\", age=None),
        100: make_player_fields("x" * 20_000),
    }
    invalid_records = {
        1: make_player_fields("a,b"),
        2: make_player_fields("a\nb"),
        3: make_player_fields(3, complex_abilities_used="\r"),
    }
    write_queue(
        create_players_df(spark, valid_records | invalid_records),
        f"{tmp_path}/queue",
        f"{tmp_path}/unwritable",
    )

    expected = [
        (*[value or "" for value in valid_records[priority]], priority)
        for priority in sorted(valid_records)
    ]
    assert read_parts(tmp_path / "queue") == [
        ",".join(map(str, row)) for row in expected
    ]
    assert rows(
        read_queue(spark, f"{tmp_path}/queue", f"{tmp_path}/unreadable")
    ) == sorted(expected)
    assert rows(spark.read.parquet(f"{tmp_path}/unwritable"), "priority") == [
        (1,),
        (2,),
        (3,),
    ]


def test_existing_output_is_never_overwritten(spark, tmp_path):
    existing_file = write_text(tmp_path / "out/precious.txt", ["keep me"])
    with pytest.raises(AnalysisException):
        write_lines(spark.range(3), lit("x"), ["id"], f"{tmp_path}/out")
    assert [str(path) for path in (tmp_path / "out").iterdir()] == [existing_file]


def test_validate_queue_reports_first_failed_check_per_line(spark, any_limits):
    cases = [
        (f"{make_player_line('b')},7", "repeated_priority", 7),
        (f"{make_player_line('a')},007\r", "ok", 7),
        (f"{make_player_line('a')},007", "repeated_priority", 7),
        (f"{make_player_line('0', 'x', 'x')},7", "bad_league", 7),
        (f"{make_player_line(1, '4', 'NaN', '?')},8", "bad_latency", 8),
        (f"{make_player_line(1, hours='')},9", "bad_hours", 9),
        (f"{make_player_line(1, 'x')},12.0", "bad_priority", None),
        (f"{make_player_line(1)},{'9' * 19}", "bad_priority", None),
        (f"{make_player_line(1)},10,", "field_count", None),
        ("", "field_count", None),
    ]
    lines_df = table(
        spark,
        [(n, case[0]) for n, case in enumerate(cases)],
        "line_id bigint, line_text string",
    )
    actual = rows(validate_queue(lines_df).rows, "line_id", "verdict", "priority")
    assert actual == [(n, *case[1:]) for n, case in enumerate(cases)]


def create_log_df(spark, logs: dict):
    lines = [
        (5000 * n, log_id, text)
        for log_id, texts in logs.items()
        for n, text in enumerate(texts)
    ]
    return table(spark, lines, "line_id bigint, log_id bigint, line_text string")


def test_match_log_counts_failed_rounds_and_allows_unterminated_last_round(spark):
    first_log_lines = [
        "",
        make_player_line("a"),
        " ",
        "cut",
        make_player_line("b"),
        "\r",
        "",
        make_player_line("c"),
        make_player_line("c"),
    ]
    log_df = create_log_df(spark, {1: first_log_lines, 2: [make_player_line("d"), ""]})
    assert rows(match_log.read_match_log(log_df)) == [
        (1, 2, 1, True, make_player_line("a")),
        (1, 2, 2, True, make_player_line("b")),
        (1, 4, 1, False, make_player_line("c")),
        (1, 4, 2, False, make_player_line("c")),
        (2, 1, 1, True, make_player_line("d")),
    ]
    assert rows(match_log.find_malformed_log_lines(log_df), "player_line") == [
        (" ",),
        ("cut",),
    ]


def test_match_log_append_is_idempotent(spark, tmp_path):
    runs = {
        5: [
            make_player_line("b"),
            make_player_line("a"),
            "",
            "",
            make_player_line("c"),
        ],
        2: [make_player_line("d"), ""],
    }
    first_run_df, both_runs_df = (
        match_log.extract_members(create_log_df(spark, logs))
        for logs in ({5: runs[5]}, runs)
    )
    appended = [
        match_log.MatchLog(spark, str(tmp_path)).append(members_df, "line_id")
        for members_df in (first_run_df, both_runs_df, both_runs_df)
    ]

    assert appended == [True, True, False]
    written_rows = rows(match_log.MatchLog(spark, str(tmp_path)).read())
    assert [row[2] for row in written_rows] == [
        make_player_line("b"),
        make_player_line("a"),
        "",
        make_player_line("c"),
        "",
        make_player_line("d"),
        "",
    ]
    assert [row[1] for row in written_rows] == [1, 1, 1, 2, 2, 3, 3]


def test_commit_log_ignores_failed_commit_and_rejects_concurrent_write(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    concurrent_log = CommitLog(spark, str(tmp_path))
    with pytest.raises(OSError), log.commit():
        raise OSError("stopped")
    assert len(log) == 0
    with pytest.raises(FileExistsError), log.commit(
        writer="slow"
    ), concurrent_log.commit(writer="fast"):
        pass
    assert [commit.note for commit in log.commits()] == [{"writer": "fast"}]


def test_keyed_table_retains_last_two_snapshots_and_deletes_older_files(
    spark, tmp_path
):
    batches = [
        {1: "a", 2: "b", 9: None},
        {2: None, 3: "c"},
        {1: "d"},
        {2: "e"},
        {2: "f", 3: None},
        {3: "g", 1: None},
    ]
    table_args = (
        spark,
        str(tmp_path),
        "key int, value string",
        ["key"],
        col("key") % 2,
    )
    keyed_table = KeyedTable(*table_args)
    snapshots = [{}]
    for batch_id, batch in enumerate([*batches, {}]):
        changes_df = table(spark, batch.items(), keyed_table.schema).withColumn(
            "deleted", col("value").isNull()
        )
        keyed_table.upsert(batch_id, changes_df)
        keyed_table.upsert(batch_id, changes_df.withColumn("value", lit("repeated")))
        snapshots.append(
            {key: value for key, value in (snapshots[-1] | batch).items() if value}
        )
        assert [
            dict(rows(KeyedTable(*table_args).read(version)))
            for version in (batch_id - 1, batch_id)
        ] == snapshots[-2:]
        assert keyed_table.parts_changed_by(batch_id) == {key % 2 for key in batch}
    assert len(list(tmp_path.rglob("part=*"))) == 2
