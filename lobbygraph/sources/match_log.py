"""Read and write text match logs: one 20-field line per member, and an empty line after each round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from lobbygraph.functions.text import field_count, strip_carriage_return
from lobbygraph.plans.joins import count_and_skew_join
from lobbygraph.plans.lineage import materialize
from lobbygraph.plans.ordering import (
    count_aggregate,
    max_aggregate,
    with_prefix_aggregates,
)
from lobbygraph.schema import PLAYER_FIELDS
from lobbygraph.sources.commits import CommitLog
from lobbygraph.sources.text import read_lines, write_lines

LOG_KEYS = ["log_id"]


def _classify_lines(lines: DataFrame) -> DataFrame:
    line = col("player_line")
    return lines.select(
        *LOG_KEYS,
        "line_id",
        strip_carriage_return(col("line_text")).alias("player_line"),
    ).withColumns(
        {"ends_round": line == "", "is_member": field_count(line) == len(PLAYER_FIELDS)}
    )


def find_malformed_log_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines that have the wrong field count."""
    malformed = _classify_lines(lines).filter(~col("ends_round") & ~col("is_member"))
    return malformed.select(
        *LOG_KEYS, "line_id", "player_line", lit("field_count").alias("verdict")
    )


def assign_round_numbers(lines: DataFrame) -> DataFrame:
    """Return each ``player_line`` with its ``round_no`` and the ``is_member`` and ``ends_round`` flags.

    ``lines`` must have ``log_id``, ``line_id`` and ``line_text``. Rounds are numbered from 1 within
    each log, including empty rounds.
    """
    with_counts = with_prefix_aggregates(
        _classify_lines(lines),
        "line_id",
        {"ended": count_aggregate(col("ends_round"))},
        LOG_KEYS,
    )
    return with_counts.withColumn("round_no", col("ended") + 1)


def extract_members(lines: DataFrame) -> DataFrame:
    """Return only the member rows from ``assign_round_numbers``."""
    return (
        assign_round_numbers(lines)
        .filter("is_member")
        .select(*LOG_KEYS, "round_no", "line_id", "player_line")
    )


def read_match_log(lines: DataFrame) -> DataFrame:
    """Return each round's members with their ``seat`` and a ``closed`` flag, set if an empty line ended the round."""
    classified = _classify_lines(lines)
    count_aggs = {
        "ended": count_aggregate(col("ends_round")),
        "seated": count_aggregate(col("is_member")),
    }
    with_counts = materialize(
        with_prefix_aggregates(classified, "line_id", count_aggs, LOG_KEYS)
    )
    seat_offset_agg = {
        "seated_earlier": max_aggregate(when(col("ends_round"), col("seated")))
    }
    members = with_prefix_aggregates(
        with_counts, "line_id", seat_offset_agg, LOG_KEYS
    ).filter("is_member")
    closed_rounds = with_counts.groupBy(*LOG_KEYS).agg(
        count_if("ends_round").alias("closed_rounds")
    )
    return count_and_skew_join(members, closed_rounds, LOG_KEYS).select(
        *LOG_KEYS,
        (col("ended") + 1).alias("round_no"),
        (col("seated") - coalesce("seated_earlier", lit(0)) + 1)
        .cast("int")
        .alias("seat"),
        (col("ended") < col("closed_rounds")).alias("closed"),
        "player_line",
    )


def write_matches(
    members: DataFrame, path: str, round_keys: list[str], member_order: str
) -> None:
    """Write each member's ``player_line`` to a new text log, ordered by round."""
    lines = members.select(
        *round_keys, member_order, "player_line", lit(False).alias("closes")
    )
    delimiters = (
        members.select(*round_keys)
        .distinct()
        .withColumns({"player_line": lit(""), "closes": lit(True)})
    )
    log_lines = lines.unionByName(delimiters, allowMissingColumns=True)
    write_lines(
        log_lines, col("player_line"), [*round_keys, "closes", member_order], path
    )


def read_log_lines(
    spark: SparkSession, folder: str, entries: list[str] | None = None
) -> DataFrame:
    """Read every ``log_line`` of a log with its 1-based ``line_no`` and ``round_no``."""
    lines = read_lines(spark, folder, entries).select("position", "line_text")
    with_counts = with_prefix_aggregates(
        lines, "position", {"ended": count_aggregate(col("line_text") == "")}
    )
    return with_counts.select(
        col("position").alias("line_no"),
        (col("ended") + 1).alias("round_no"),
        col("line_text").alias("log_line"),
    )


class MatchLog:
    """An append-only text log shared by multiple runs. Appends are idempotent per run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._log = CommitLog(spark, path)

    def append(self, members: DataFrame, member_order: str = "seat") -> bool:
        """Append the runs that are not yet in the log, ordered by ``log_id`` and ``round_no``.

        Returns True if anything was appended.
        """
        if commits := self._log.commits():
            existing_runs = self.spark.read.parquet(
                *[f"{commit.path}/runs" for commit in commits]
            )
            members = count_and_skew_join(members, existing_runs, LOG_KEYS, "left_anti")
        if members.isEmpty():
            return False
        with self._log.commit() as folder:
            write_matches(
                members, f"{folder}/lines", [*LOG_KEYS, "round_no"], member_order
            )
            members.select(*LOG_KEYS).distinct().write.parquet(f"{folder}/runs")
        return True

    def read(self) -> DataFrame:
        """Read all committed lines, with the same schema as ``read_log_lines``."""
        entries = [
            f"{commit.path.rpartition('/')[2]}/lines" for commit in self._log.commits()
        ]
        return read_log_lines(self.spark, self._log.path, entries)
