"""Parse raw player records into numeric features and bucketize them for matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when
from pyspark.sql.types import NumericType

from lobbygraph.functions.numbers import parse_attribute, nearest_bucket, parse_number
from lobbygraph.plans.projections import with_columns_no_pushdown
from lobbygraph.schema import UNKNOWN_MARKER
from lobbygraph.settings import DEFAULT_ATTRIBUTES, Attribute


def fill_missing(
    df: DataFrame,
    input_col: str,
    output_col: str,
    marker: str = UNKNOWN_MARKER,
    fill_value: float = 0.0,
) -> DataFrame:
    """Parse ``input_col`` into the numeric ``output_col``, using ``fill_value`` for nulls and ``marker``.

    All rows and their original text are preserved. ``status`` indicates whether the value was
    ``given``, ``filled`` or ``unreadable``.
    """
    text = col(input_col).cast("string")
    is_missing = text.isNull() | (text == marker)
    status = (
        when(is_missing, "filled")
        .when(col(output_col).isNull(), "unreadable")
        .otherwise("given")
    )
    value = coalesce(
        parse_number(when(~is_missing, text)), when(is_missing, float(fill_value))
    )
    return df.withColumn(output_col, value).withColumn("status", status)


def select_features(
    records: DataFrame,
    attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES,
    keep: Sequence[str] = ("priority",),
) -> DataFrame:
    """Return valid records with the ``keep`` columns and one numeric column per attribute."""
    feature_cols = _values(records, attributes)
    return (
        with_columns_no_pushdown(records, feature_cols)
        .select(*keep, *feature_cols)
        .dropna(subset=list(feature_cols))
    )


def _values(records: DataFrame, attributes: Sequence[Attribute]) -> dict[str, Column]:
    numeric_cols = {
        field.name
        for field in records.schema
        if isinstance(field.dataType, NumericType)
    }
    return {
        attribute.name: parse_attribute(attribute, attribute.column in numeric_cols)
        for attribute in attributes
    }


def unusable_reason(attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES) -> Column:
    """Return ``bad_<column>`` for a record's first invalid attribute column, or null if all are valid."""
    return coalesce(
        *[when(parse_attribute(a).isNull(), f"bad_{a.column}") for a in attributes]
    )


def unusable_records(
    records: DataFrame, attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES
) -> DataFrame:
    """Return the records rejected by ``select_features``, with all their columns and a ``reason``."""
    return with_columns_no_pushdown(
        records, {"reason": unusable_reason(attributes)}
    ).dropna(subset=["reason"])


def bucketize(
    features: DataFrame, attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES
) -> DataFrame:
    """Replace each attribute's value with the index of its nearest bucket."""
    buckets = {
        a.bucket_column: nearest_bucket(col(a.name), a.width) for a in attributes
    }
    return features.withColumns(buckets).drop(
        *[attribute.name for attribute in attributes]
    )


def to_players(
    records: DataFrame,
    attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES,
    queue: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert valid records to the schema expected by the walk and matching operators.

    - ``queue`` splits players into independently matched groups. It is a constant or a given non-null column.
    - ``priority`` orders a queue and identifies a player within it. It can be any sortable type.
    - ``signature`` lists the player's buckets in attribute order.
    """
    feature_cols = _values(records, attributes)
    # Hide a constant queue from Catalyst, which would otherwise fold joins on it into cross joins.
    parsed = with_columns_no_pushdown(
        records, {"queue": lit(0) if queue is None else queue, **feature_cols}
    )
    signature = array(*[nearest_bucket(col(a.name), a.width) for a in attributes])
    return parsed.dropna(subset=list(feature_cols)).select(
        "queue", "priority", signature.alias("signature"), *keep
    )


def queue_head(features: DataFrame, target_priority: int | None = None) -> DataFrame:
    """Return the next player to match: the one with ``target_priority`` if given, else the longest waiting."""
    if target_priority is not None:
        return features.filter(col("priority") == target_priority)
    return features.orderBy("priority").limit(1)
