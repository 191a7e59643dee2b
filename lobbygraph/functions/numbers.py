"""Column expressions for parsing numbers and rounding them to buckets and ranking keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    rint,
    shiftrightunsigned,
    substring,
    trim,
    when,
    xxhash64,
)

from lobbygraph.schema import UNKNOWN_MARKER
from lobbygraph.settings import Attribute

MAGNITUDE_LIMIT = 1e15
RANK_DECIMALS = 9
MAX_BUCKET = 2**62


def parse_number(text: Column) -> Column:
    """Parse ASCII decimal text as a double, returning null if it is malformed or out of range.

    A sign, decimal point, exponent and surrounding spaces are allowed. A plain cast would also accept
    leading or trailing control characters, literals such as NaN, suffixes as in ``45d``, and hexadecimal.
    Checking for those directly is much faster than a regex, which matters because this runs on every scan.
    """
    trimmed = trim(text)
    has_valid_start = trimmed >= "+"
    has_valid_end = substring(trimmed, -1, 1).between(".", "9")
    is_hex = text.contains("x") | text.contains("X")
    return null_if_out_of_range(
        when(has_valid_start & has_valid_end & ~is_hex, text.try_cast("double"))
    )


def null_if_out_of_range(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or its magnitude is at least ``MAGNITUDE_LIMIT``."""
    # Multiplying evaluates ``value`` once; placing it inside the branch would evaluate it again.
    return value * when(F.abs(value) < MAGNITUDE_LIMIT, 1.0)


def is_unknown(text: Column) -> Column:
    return text.isNull() | (text == UNKNOWN_MARKER)


def parse_attribute(attribute: Attribute, is_numeric: bool = False) -> Column:
    """Parse an attribute, replacing unknowns with its fill value and returning null for invalid input.

    The column is treated as a string unless ``is_numeric`` is true.
    """
    raw_value = col(attribute.column).cast("double" if is_numeric else "string")
    value = null_if_out_of_range(raw_value) if is_numeric else parse_number(raw_value)
    if attribute.fill is None:
        return value
    return coalesce(
        value,
        when(
            raw_value.isNull() if is_numeric else is_unknown(raw_value),
            float(attribute.fill),
        ),
    )


def nearest_bucket(value: Column, width: Column | float) -> Column:
    """Round ``value / width`` to the nearest integer, with ties towards positive infinity.

    ``round`` rounds negative ties away from zero, and ``floor(x + 0.5)`` is wrong for the largest
    double below 0.5.

    With a very small width the result may overflow 64 bits. Such buckets get a hashed id in a range
    that does not overlap the regular bucket ids.
    """
    quotient = value / width
    floored = floor(quotient)
    rounded = when(quotient - floored >= 0.5, ceil(quotient)).otherwise(floored)
    if not isinstance(width, Column) and MAGNITUDE_LIMIT / width < MAX_BUCKET:
        return rounded
    overflow_value = when(F.abs(quotient) == float("inf"), value)
    hashed_bucket = (
        shiftrightunsigned(xxhash64(quotient, overflow_value), 2) + MAX_BUCKET
    )
    return when(F.abs(quotient) >= MAX_BUCKET, hashed_bucket).otherwise(rounded)


def rank_key(score: Column, queue_size: Column) -> Column:
    """Return the candidate sort key, rounded so that floating-point noise does not break ties.

    Scores shrink as the queue grows, so they are scaled by the queue size before rounding.
    The steps mirror NumPy's ``round`` exactly, so in-task and join-based rankings agree.
    """
    scale = 10.0**RANK_DECIMALS
    return rint(score * queue_size * scale) / scale
