"""Rank correlations between player metrics, used to identify redundant attributes."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    monotonically_increasing_id,
    posexplode,
    when,
)

from lobbygraph.functions.numbers import parse_number
from lobbygraph.operators import rank_moments
from lobbygraph.operators.rank_moments import MOMENT_SCHEMA, MOMENTS, task_moments
from lobbygraph.plans.joins import skew_join
from lobbygraph.plans.lineage import short_lived_intermediates, materialize
from lobbygraph.plans.ordering import (
    with_row_numbers,
    sum_aggregate,
    with_prefix_aggregates,
)
from lobbygraph.sources.tables import create_small_table

RESULT_SCHEMA = "field_a string, field_b string, both_known bigint, correlation double"

cloudpickle.register_pickle_by_value(rank_moments)


def rank_correlations(records_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the rank ``correlation`` and pairwise-complete row count (``both_known``) for each pair of ``fields``.

    Each field is ranked once across all records, with ties assigned their average rank. Non-numeric
    values are treated as missing. The correlation is null if a pair has fewer than two complete rows
    or either field is constant over them. All sums are exact integers, so neither the zero-variance
    check nor the result depends on accumulated rounding error or partitioning.
    """
    with short_lived_intermediates():
        raw_values = array(*[col(field).cast("string") for field in fields])
        indexed_df = records_df.select(
            monotonically_increasing_id().alias("row"), raw_values.alias("texts")
        )
        unpivoted_df = indexed_df.select(
            "row", posexplode("texts").alias("field", "text")
        )
        values_df = materialize(
            unpivoted_df.select(
                "row", "field", parse_number(col("text")).alias("value")
            )
        ).dropna()
        rank_cols = [
            F.max(when(col("field") == index, col("rank")).otherwise(0))
            for index in range(len(fields))
        ]
        ranks_df = (
            _with_ranks(values_df).groupBy("row").agg(array(*rank_cols).alias("ranks"))
        )
        partial_moments_df = ranks_df.select("ranks").mapInArrow(
            task_moments, MOMENT_SCHEMA
        )
        moments = {
            (a, b): list(map(int, sums))
            for a, b, *sums in partial_moments_df.groupBy("a", "b")
            .sum(*MOMENTS)
            .collect()
        }

    rows = []
    for a, b in combinations(range(len(fields)), 2):
        count, sum_a, sum_sq_a, sum_ab = moments.get((a, b), [0] * len(MOMENTS))
        _, sum_b, sum_sq_b, _ = moments.get((b, a), [0] * len(MOMENTS))
        denominator = math.sqrt(
            (count * sum_sq_a - sum_a**2) * (count * sum_sq_b - sum_b**2)
        )
        rows.append(
            (
                fields[a],
                fields[b],
                count,
                (count * sum_ab - sum_a * sum_b) / denominator if denominator else None,
            )
        )
    return create_small_table(records_df.sparkSession, rows, RESULT_SCHEMA)


def _with_ranks(values_df: DataFrame) -> DataFrame:
    """Add ``rank``, twice each value's average rank within its field. Only distinct values are sorted."""
    counts_df = with_row_numbers(
        materialize(values_df.groupBy("field", "value").count()),
        ["value"],
        "place",
        ["field"],
    )
    prefix_df = with_prefix_aggregates(
        counts_df, "place", {"lower": sum_aggregate(col("count"))}, ["field"]
    )
    ranks_df = materialize(
        prefix_df.select(
            "field", "value", (2 * col("lower") + col("count") + 1).alias("rank")
        )
    )
    return skew_join(values_df, ranks_df, ["field", "value"], ranks_df.count())
