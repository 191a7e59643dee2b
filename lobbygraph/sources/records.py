"""Player exports and queue files. Invalid lines are quarantined with a reason instead of failing the job.

An export is a header followed by lines of 20 fields. A queue file has no header, and each of its
lines ends in a 21st field, the priority.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
)

from lobbygraph.functions.numbers import is_unknown, parse_number
from lobbygraph.functions.text import (
    field_count,
    join_fields,
    last_field,
    extract_fields,
    strip_priority,
    append_priority,
    strip_carriage_return,
)
from lobbygraph.plans.joins import skew_join
from lobbygraph.plans.lineage import checkpoint, checkpoint_with_count, materialize
from lobbygraph.plans.projections import with_columns_no_pushdown
from lobbygraph.schema import PLAYER_FIELDS
from lobbygraph.settings import DEFAULT_ATTRIBUTES, Attribute
from lobbygraph.sources.text import read_lines, scan_lines, write_lines

LOGGER = logging.getLogger(__name__)

OK = "ok"
PRIORITY_PATTERN = r"\A[0-9]{1,18}\z"
PARSE_ERROR_VERDICTS = {
    "league_index": "bad_league",
    "action_latency": "bad_latency",
    "total_hours": "bad_hours",
}


class ValidationResult(NamedTuple):
    """Validated rows, whose ``verdict`` column is either ``ok`` or the rejection reason."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(col("verdict") == OK).drop("verdict")

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter(col("verdict") != OK)

    def quarantine(self, path: str) -> DataFrame:
        """Write the rejected rows to a new Parquet table and return the accepted rows."""
        quarantined = materialize(self.rejected, path)
        if LOGGER.isEnabledFor(logging.INFO):
            LOGGER.info(
                "quarantined in %s: %s",
                path,
                dict(quarantined.groupBy("verdict").count().collect()),
            )
        return self.accepted


def validate_exports(lines: DataFrame, is_header: Column) -> ValidationResult:
    """Drop headers without parsing them and validate the field count of each remaining ``player_line``."""
    data_lines = lines.filter(~is_header).select(
        "source",
        "line_no",
        "position",
        strip_carriage_return(col("line_text")).alias("player_line"),
    )
    has_valid_field_count = field_count(col("player_line")) == len(PLAYER_FIELDS)
    return ValidationResult(
        data_lines.withColumn(
            "verdict", when(has_valid_field_count, OK).otherwise("field_count")
        )
    )


def read_exports(
    spark: SparkSession, folder: str, entries: Sequence[str] | None = None
) -> ValidationResult:
    """Read and validate the exports in a folder, concatenated in name order."""
    return validate_exports(
        read_lines(spark, folder, entries), is_header=col("line_no") == 1
    )


def read_players(spark: SparkSession, folder: str, quarantine_path: str) -> DataFrame:
    """Read players from a folder of exports, returning ``source`` and the 20 fields as raw strings."""
    lines = read_exports(spark, folder).quarantine(quarantine_path)
    return lines.select("source", *extract_fields(col("player_line")))


def _with_layout_verdict(lines: DataFrame) -> DataFrame:
    """Validate the field count and priority format of queue lines, adding ``verdict`` and ``priority``."""
    text = col("line_text")
    has_valid_field_count = field_count(text) == len(PLAYER_FIELDS) + 1
    has_valid_priority = last_field(text).rlike(PRIORITY_PATTERN)
    return (
        lines.withColumn("line_text", strip_carriage_return(text))
        .withColumn(
            "verdict",
            when(~has_valid_field_count, "field_count")
            .when(~has_valid_priority, "bad_priority")
            .otherwise(OK),
        )
        .withColumn(
            "priority", when(col("verdict") == OK, last_field(text).try_cast("long"))
        )
    )


def read_queue(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Read a queue file as 20 raw, unvalidated string fields and a numeric ``priority``."""
    lines = ValidationResult(_with_layout_verdict(scan_lines(spark, path))).quarantine(
        quarantine_path
    )
    return lines.select(*extract_fields(col("line_text")), "priority")


def validate_queue(
    lines: DataFrame, attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES
) -> ValidationResult:
    """Validate queue lines, given as ``line_id`` and ``line_text``, for use in matching.

    The layout is checked first, then each attribute. Lines that pass are deduplicated by priority,
    keeping the smallest ``line_text`` and breaking ties by the lowest ``line_id``.
    """
    columns = list(dict.fromkeys(attribute.column for attribute in attributes))
    with_fields = _with_layout_verdict(lines).select(
        "*", *extract_fields(col("line_text"), columns)
    )
    parsed = with_fields.withColumns(
        {column: parse_number(col(column)) for column in columns}
        | {f"{column}_unknown": is_unknown(col(column)) for column in columns}
    )

    def check_attribute(attribute: Attribute) -> Column:
        column = attribute.column
        is_fillable = col(f"{column}_unknown") & lit(attribute.fill is not None)
        return when(
            col(column).isNull() & ~is_fillable,
            PARSE_ERROR_VERDICTS.get(column, f"bad_{column}"),
        )

    verdict = coalesce(
        nullif("verdict", lit(OK)), *map(check_attribute, attributes), lit(OK)
    )
    validated = materialize(
        parsed.select(*lines.columns, "priority", *columns, verdict.alias("verdict"))
    )

    # Find duplicate priorities first, so that line text is shuffled only for those rows.
    valid_lines = ValidationResult(validated).accepted
    duplicates = valid_lines.groupBy("priority").count().filter(col("count") > 1)
    duplicate_keys, key_count = checkpoint_with_count(duplicates.drop("count"))
    if not key_count:
        return ValidationResult(validated)
    winner_id = F.min(struct("line_text", "line_id"))["line_id"].alias("winner")
    winners = checkpoint(
        skew_join(valid_lines, duplicate_keys, ["priority"], key_count)
        .groupBy("priority")
        .agg(winner_id)
    )

    is_duplicate = (col("verdict") == OK) & (col("line_id") != col("winner"))
    flagged = skew_join(validated, winners, ["priority"], key_count, "left").withColumn(
        "verdict", when(is_duplicate, "repeated_priority").otherwise(col("verdict"))
    )
    return ValidationResult(flagged.drop("winner"))


def read_valid_queue(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES,
) -> DataFrame:
    """Read the valid lines of a queue file as ``priority``, ``player_line`` and numeric attribute columns."""
    lines = scan_lines(spark, path).select(
        "path", monotonically_increasing_id().alias("line_id"), "line_text"
    )
    valid_lines = validate_queue(lines, attributes).quarantine(quarantine_path)
    return valid_lines.withColumn("player_line", strip_priority(col("line_text"))).drop(
        "path", "line_id", "line_text"
    )


def write_queue_lines(queue: DataFrame, path: str) -> None:
    """Write each ``player_line`` followed by its ``priority`` to a queue file, sorted by priority."""
    write_lines(
        queue, append_priority(col("player_line"), col("priority")), ["priority"], path
    )


def write_queue(queue: DataFrame, path: str, quarantine_path: str) -> None:
    """Write records to a queue file, quarantining rows whose fields contain a delimiter or line break."""
    line = col("player_line")
    is_malformed = (
        line.contains("\n")
        | line.contains("\r")
        | (field_count(line) != len(PLAYER_FIELDS))
    )
    verdict = when(is_malformed, "separator_in_field").otherwise(OK)
    validation = ValidationResult(
        with_columns_no_pushdown(queue, {"player_line": join_fields()}).withColumn(
            "verdict", verdict
        )
    )
    write_queue_lines(validation.quarantine(quarantine_path), path)
