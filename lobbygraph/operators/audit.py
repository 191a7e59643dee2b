"""Audit completed runs using only their logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    conv,
    count,
    count_if,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from lobbygraph.plans.joins import HotKeySalter
from lobbygraph.plans.lineage import materialize
from lobbygraph.sources.match_log import assign_round_numbers

ROUND_KEYS = ["log_id", "round_no"]
LINEUP_KEYS = ["log_id", "line_up"]
HEX_DIGITS_PER_PART = 15


def audit_rounds(lines_df: DataFrame) -> DataFrame:
    """Assign a ``verdict`` to each round, given log lines with ``log_id``, ``line_id`` and ``line_text``.

    The first matching rule applies:

    - ``damaged``: has ``bad_lines``.
    - ``failed``: has no ``members``.
    - ``unclosed``: lacks the terminating empty line.
    - ``repeated``: has the same member lines as an earlier round of its log, given in ``repeats_round``.
    - ``alone``: has one member.
    - ``same_account``: has multiple members with the same account.
    - ``ok``: any other round.
    """
    rounds_df = materialize(_summarize_rounds(assign_round_numbers(lines_df)))
    duplicates_df = materialize(
        rounds_df.filter(col("members") > 0)
        .groupBy(*LINEUP_KEYS)
        .agg(F.min("round_no").alias("first_round"), count("*").alias("n_rounds"))
        .filter(col("n_rounds") > 1)
    )
    duplicate_of = when(col("first_round") < col("round_no"), col("first_round"))
    verdict = (
        when(col("bad_lines") > 0, "damaged")
        .when(col("members") == 0, "failed")
        .when(~col("closed"), "unclosed")
        .when(duplicate_of.isNotNull(), "repeated")
        .when(col("members") == 1, "alone")
        .when(col("same_account"), "same_account")
        .otherwise("ok")
    )
    joined_df = HotKeySalter(duplicates_df, LINEUP_KEYS, "n_rounds").join(
        rounds_df, duplicates_df, "left"
    )
    return joined_df.select(
        *ROUND_KEYS,
        "members",
        "bad_lines",
        duplicate_of.alias("repeats_round"),
        verdict.alias("verdict")
    )


def count_rounds_by_verdict(audit_df: DataFrame) -> DataFrame:
    """Count ``rounds`` per log and verdict."""
    return audit_df.groupBy("log_id", "verdict").agg(count("*").alias("rounds"))


def _summarize_rounds(lines_df: DataFrame) -> DataFrame:
    """Aggregate log lines into one row per round.

    ``line_up`` is an order-independent fingerprint. Summing member hashes avoids holding a whole round in memory.
    """
    is_member = col("is_member")
    line = col("player_line")
    digest = when(is_member, sha2(line, 256))
    hash_high, hash_low = (
        conv(substring(digest, start, HEX_DIGITS_PER_PART), 16, 10).cast(
            "decimal(28, 0)"
        )
        for start in (1, 1 + HEX_DIGITS_PER_PART)
    )
    accounts_df = lines_df.groupBy(
        *ROUND_KEYS, when(is_member, substring_index(line, ",", 1)).alias("account")
    ).agg(
        count_if(is_member).alias("members"),
        count_if(~is_member & ~col("ends_round")).alias("bad_lines"),
        bool_or("ends_round").alias("closed"),
        F.sum(hash_high).alias("high"),
        F.sum(hash_low).alias("low"),
    )
    return accounts_df.groupBy(*ROUND_KEYS).agg(
        F.sum("members").alias("members"),
        F.sum("bad_lines").alias("bad_lines"),
        bool_or("closed").alias("closed"),
        bool_or((col("account") != "") & (col("members") > 1)).alias("same_account"),
        struct(F.sum("high").alias("high"), F.sum("low").alias("low")).alias("line_up"),
    )
