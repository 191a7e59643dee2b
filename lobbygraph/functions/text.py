"""Column expressions for comma-separated lines and vertex labels.

Lines are not parsed as CSV: quotes do not escape delimiters and are never added or removed, so
records round-trip unchanged.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    find_in_set,
    get,
    left,
    length,
    lit,
    split,
    substring_index,
    when,
)

from lobbygraph.schema import PLAYER_FIELDS


def strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def field_count(line: Column) -> Column:
    """Count the fields in a line, including trailing empty fields.

    Lines never contain a line feed, so locating one appended as a sentinel gives the count without a split.
    """
    return find_in_set(lit("\n"), concat(line, lit(",\n"))) - 1


def extract_fields(
    line: Column, columns: Iterable[str] = PLAYER_FIELDS
) -> list[Column]:
    """Extract player columns from a line by position. Missing fields are null."""
    fields = split(line, ",", -1)
    return [get(fields, PLAYER_FIELDS.index(name)).alias(name) for name in columns]


def join_fields(columns: Iterable[str] = PLAYER_FIELDS) -> Column:
    """Concatenate columns into a comma-separated line. Nulls become empty fields to preserve positions."""
    return array_join(array(*[col(name).cast("string") for name in columns]), ",", "")


def last_field(line: Column) -> Column:
    return substring_index(line, ",", -1)


def strip_priority(queue_line: Column) -> Column:
    """Remove the priority field from a queue line."""
    return substring_index(queue_line, ",", len(PLAYER_FIELDS))


def append_priority(player_line: Column, priority: Column) -> Column:
    return concat(player_line, lit(","), priority.cast("string"))


def vertex_label(vertex_type: Column, vertex_id: Column) -> Column:
    """Build a vertex label, such as ``player7``, ``mmr4`` or ``ping-1``."""
    return concat(vertex_type, vertex_id.cast("string"))
