"""Matching jobs that read and write text files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lobbygraph.jobs.preparation import prepare_queue
from lobbygraph.operators.matching import MatchResult, match_round, match_rounds
from lobbygraph.settings import DEFAULT_SETTINGS, WalkSettings
from lobbygraph.sources.commits import CommitLog
from lobbygraph.sources.match_log import write_matches
from lobbygraph.sources.records import read_valid_queue, write_queue_lines
from lobbygraph.sources.text import write_lines


class RunResult(NamedTuple):
    """Result of a run. ``folder`` contains the ``matches`` text log, the remaining ``queue`` and the ``quarantine``."""

    folder: str
    matched: MatchResult


def run_round(
    spark: SparkSession,
    queue_path: str,
    output_path: str,
    matches_path: str,
    quarantine_path: str,
    partners: int = 1,
    settings: WalkSettings = DEFAULT_SETTINGS,
) -> MatchResult:
    """Match the player at the head of a queue file.

    Writes the matched players' 20-field lines to ``matches_path``. The remaining players are
    renumbered and written to ``output_path`` as a queue file for the next round.
    """
    queue_df = read_valid_queue(spark, queue_path, quarantine_path, settings.attributes)
    result = match_round(queue_df, partners, settings)
    write_lines(result.log, col("player_line"), ["priority"], matches_path)
    write_queue_lines(result.rest, output_path)
    return result


def run_rounds(
    spark: SparkSession,
    queue_path: str,
    work_dir: str,
    rounds: int = 1,
    partners: int = 1,
    settings: WalkSettings = DEFAULT_SETTINGS,
) -> RunResult:
    """Run matching rounds on a queue file without modifying it.

    Each run gets a new directory under ``work_dir``, so it starts with an empty log. Rounds are
    appended to the log in batches, with one numbered directory per batch.
    """
    with CommitLog(spark, work_dir).commit(queue=queue_path, rounds=rounds) as run_dir:
        return _execute_rounds(spark, queue_path, run_dir, rounds, partners, settings)


def run_from_exports(
    spark: SparkSession,
    exports_dir: str,
    work_dir: str,
    rounds: int = 1,
    partners: int = 1,
    settings: WalkSettings = DEFAULT_SETTINGS,
) -> RunResult:
    """Prepare a queue from a directory of raw exports, then match it as in ``run_rounds``.

    The run directory also contains the ``prepared`` queue file and the ``export_quarantine``.
    """
    with CommitLog(spark, work_dir).commit(
        exports=exports_dir, rounds=rounds
    ) as run_dir:
        prepare_queue(
            spark, exports_dir, f"{run_dir}/prepared", f"{run_dir}/export_quarantine"
        )
        return _execute_rounds(
            spark, f"{run_dir}/prepared", run_dir, rounds, partners, settings
        )


def _execute_rounds(
    spark: SparkSession,
    queue_path: str,
    run_dir: str,
    rounds: int,
    partners: int,
    settings: WalkSettings,
) -> RunResult:
    def append_to_log(batch_id: int, members_df: DataFrame) -> None:
        write_matches(
            members_df, f"{run_dir}/matches/{batch_id:010d}", ["round_no"], "priority"
        )

    queue_df = read_valid_queue(
        spark, queue_path, f"{run_dir}/quarantine", settings.attributes
    )
    result = match_rounds(queue_df, rounds, partners, settings, append_to_log)
    write_queue_lines(result.rest, f"{run_dir}/queue")
    return RunResult(run_dir, result)
