"""Tests for query side outputs: quarantined records, cleaned copies and ignored changes."""

from collections import Counter
from glob import glob

import pytest

from lobbygraph.queries import features, features_sql, files, files_sql, rounds, upkeep
from lobbygraph.queries.common_sql import MATCH_LOG_CTES
from tests.comparison import as_tuples, run_sql
from tests.samples import read_parts, rows, run_with_scratch_folder


def stored(spark, pattern: str):
    [path] = glob(pattern)
    return spark.read.parquet(path)


@pytest.mark.parametrize(
    ("query", "purpose", "table"),
    [
        (features.select_features, "quarantine", ""),
        (rounds.resume_match_rounds, "resumable-run", "/*/*/quarantine"),
    ],
)
def test_invalid_records_are_quarantined_with_all_columns(
    spark, any_data_dir, query, purpose, table
):
    quarantine_df = stored(
        spark, run_with_scratch_folder(spark, query, any_data_dir, purpose)[1] + table
    )
    invalid_sql = f"SELECT * FROM waiting_players ANTI JOIN ({features_sql.SELECT_FEATURES}) USING (priority)"
    assert (
        rows(quarantine_df.drop("reason"))
        == as_tuples(run_sql(invalid_sql, any_data_dir))
        != []
    )
    assert all(reason.startswith("bad_") for (reason,) in rows(quarantine_df, "reason"))


def test_validation_splits_queue_into_clean_and_quarantined_lines(spark, any_data_dir):
    _, output_dir = run_with_scratch_folder(
        spark, files.validate_queue, any_data_dir, "validation"
    )
    verdict_counts = Counter(
        run_sql(files_sql.VALIDATE_QUEUE, any_data_dir)["verdict"].to_pylist()
    )
    clean_sql = f"""SELECT rtrim(line_text, chr(13)) AS line FROM queue_lines SEMI JOIN
                (FROM ({files_sql.VALIDATE_QUEUE}) WHERE verdict = 'ok') USING (line_id)"""
    assert sorted(read_parts(f"{output_dir}/queue")) == sorted(
        run_sql(clean_sql, any_data_dir)["line"].to_pylist()
    )
    del verdict_counts["ok"]
    assert (
        Counter(
            verdict
            for (verdict,) in rows(stored(spark, f"{output_dir}/quarantine"), "verdict")
        )
        == verdict_counts
    )


def test_malformed_log_lines_are_quarantined(spark, any_data_dir):
    _, output_dir = run_with_scratch_folder(
        spark, files.read_match_log, any_data_dir, "match-history"
    )
    malformed_sql = f"WITH {MATCH_LOG_CTES} SELECT log_id, line_id, line FROM log_lines WHERE line <> '' AND len(fields) <> 20"
    actual = rows(
        stored(spark, f"{output_dir}/quarantine"), "log_id", "line_id", "player_line"
    )
    assert actual == as_tuples(run_sql(malformed_sql, any_data_dir)) != []


def test_ignored_changes_are_stored(spark, any_data_dir):
    _, output_dir = run_with_scratch_folder(
        spark, upkeep.merge_queue_changes, any_data_dir, "stored-queue"
    )
    ignored_sql = """SELECT DISTINCT change_id FROM queue_changes
                 WHERE NOT coalesce(change_type IN ('update', 'cancel', 'matched')
                                    AND priority IN (SELECT priority FROM waiting_players), false)"""
    assert (
        rows(stored(spark, f"{output_dir}/*/ignored"), "change_id")
        == as_tuples(run_sql(ignored_sql, any_data_dir))
        != []
    )
