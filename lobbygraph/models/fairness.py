"""Models of perceived match fairness, trained on player ratings of past matches.

Both models are logistic regressions on low-cardinality features. Spark aggregates the ratings
into counts per feature combination, and fitting on those counts is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, least, lit, log1p, rint

from lobbygraph.settings import DEFAULT_ATTRIBUTES, Attribute
from lobbygraph.sources.tables import create_small_table

WEIGHTS_SCHEMA = "kind string, coefficient double, weight double, examples bigint"
NEWTON_STEPS = 200
MIN_STEP_SIZE = 1e-12
MAX_SPREAD_LEVEL = 16


class LogisticModel(NamedTuple):
    intercept: float
    coefficients: list[float]
    examples: int

    def chance(self, features: Sequence[Column]) -> Column:
        """Return the predicted probability that a match is rated fair."""
        margin = sum(
            (weight * value for weight, value in zip(self.coefficients, features)),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-margin))


def fit_ratings(
    quality_df: DataFrame, features: Sequence[Column]
) -> LogisticModel | None:
    """Fit a logistic regression to the ratings in a ``match_quality`` table.

    Return None unless both fair and unfair ratings are present. The objective is the summed log loss
    plus an L2 penalty of half the sum of squared coefficients, excluding the intercept.
    """
    count_rows = (
        quality_df.filter(col("ratings") > 0)
        .groupBy(
            *[
                value.cast("double").alias(f"input_{index}")
                for index, value in enumerate(features)
            ]
        )
        .agg(F.sum("ratings"), F.sum("fair_ratings"))
        .collect()
    )
    table = np.array(sorted(count_rows), dtype=float).reshape(
        len(count_rows), len(features) + 2
    )
    rating_counts = table[:, -2]
    fair_counts = table[:, -1]
    if not 0 < fair_counts.sum() < rating_counts.sum():
        return None
    params = _fit_newton(
        np.column_stack([np.ones(len(table)), table[:, :-2]]),
        rating_counts,
        fair_counts,
    )
    return LogisticModel(
        float(params[0]), params[1:].tolist(), int(rating_counts.sum())
    )


def _fit_newton(
    design_matrix: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    penalty = np.r_[0.0, np.ones(design_matrix.shape[1] - 1)]
    params = np.zeros(design_matrix.shape[1])
    for _ in range(NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design_matrix @ params))
        gradient = (
            design_matrix.T @ (trials * probability - successes) + penalty * params
        )
        hessian = (
            design_matrix.T * (trials * probability * (1 - probability))
        ) @ design_matrix + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        # Damp the step so that no margin changes by more than 1, which prevents overshooting.
        params -= step / max(1.0, np.abs(design_matrix @ step).max())
        if np.abs(step).max() < MIN_STEP_SIZE:
            break
    return np.where(np.abs(params) < MIN_STEP_SIZE, 0.0, params)


def learn_attribute_weights(
    quality_df: DataFrame, attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES
) -> DataFrame:
    """Estimate how much sharing each attribute's bucket raises the odds of a fair rating.

    The positive coefficients are normalized to sum to 1 and used as the random walk's ``weight``.
    """
    model = fit_ratings(
        quality_df, [col(f"same_{attribute.name}") for attribute in attributes]
    )
    rows = []
    if model is not None:
        total = sum(max(coefficient, 0.0) for coefficient in model.coefficients)
        rows = [
            (
                attribute.name,
                coefficient,
                max(coefficient, 0.0) / total if total else None,
                model.examples,
            )
            for attribute, coefficient in zip(attributes, model.coefficients)
        ]
    return create_small_table(quality_df.sparkSession, rows, WEIGHTS_SCHEMA)


def with_learned_weights(
    weights_df: DataFrame, attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES
) -> tuple[Attribute, ...]:
    """Apply positive learned weights and drop the other attributes. Return all unchanged if none has one."""
    weights = {
        row.kind: row.weight
        for row in weights_df.filter(col("weight") > 0).take(len(attributes))
    }
    return tuple(
        replace(a, weight=weights[a.name]) for a in attributes if a.name in weights
    ) or tuple(attributes)


def spread_levels(attributes: Sequence[Attribute] = DEFAULT_ATTRIBUTES) -> list[Column]:
    """Discretize each attribute's spread on a capped log scale, independent of bucket boundaries."""
    return [
        least(rint(4 * log1p(col(f"{a.name}_spread") / a.width)), lit(MAX_SPREAD_LEVEL))
        for a in attributes
    ]
