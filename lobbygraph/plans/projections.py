"""Projection helpers that avoid redundant or slow evaluation of expensive per-row expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns like ``withColumns``, but block predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the expression at every reference.
    It does not push one through a generator, so the columns are wrapped in a single-row generator.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *other_cols, inline(array(struct(*columns)))
    )


def select_wide(df: DataFrame, key_col: str, columns: Sequence[Column]) -> DataFrame:
    """Select a key and many expensive columns, bypassing whole-stage code generation.

    Whole-stage codegen would fuse them into one method that is too large to JIT-compile and runs
    several times slower. It skips projections that contain a lambda, which are generated as small
    methods instead, so the key is passed through an identity lambda.
    """
    return df.select(
        transform(array(key_col), lambda value: value)[0].alias(key_col), *columns
    )
