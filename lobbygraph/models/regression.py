"""Predict one field of a player record from the other fields.

The model is a ridge regression. Features are clipped to a quantile range and square-root
transformed to limit the effect of long tails and outliers. The model is stored as a small
table, and inference is a native column expression.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    rint,
    sqrt,
    when,
)

from lobbygraph.functions.numbers import is_unknown, parse_number
from lobbygraph.plans.joins import repartition_if_few_files
from lobbygraph.plans.lineage import materialize
from lobbygraph.plans.projections import select_wide
from lobbygraph.schema import PLAYER_FIELDS
from lobbygraph.sources.tables import create_small_table

LOGGER = logging.getLogger(__name__)

HOLDOUT_EVERY = 5
LOWEST_LEAGUE, HIGHEST_LEAGUE = 1, 8
SCALING_QUANTILES = [0.002, 0.5, 0.998]
RIDGE_PENALTY = 1e-3
MAX_LOG_HOURS = 30.0
MODEL_SCHEMA = (
    "intercept double, median_label double, "
    "inputs array<struct<field: string, low: double, median: double, high: double>>, coefficients array<double>"
)


@dataclass(frozen=True)
class Target:
    """A regression target.

    ``label`` transforms the field's value to the scale used for training and evaluation, or to null
    for unlabelled rows. ``admissible`` constrains a raw prediction to that scale's valid range.
    ``wanted`` is a predicate on the field's raw text and label that selects the rows to predict.
    """

    field: str
    label: Callable[[Column], Column]
    admissible: Callable[[Column], Column]
    wanted: Callable[[Column, Column], Column]

    @property
    def inputs(self) -> list[str]:
        return [name for name in PLAYER_FIELDS if name not in ("game_id", self.field)]


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


LEAGUE = Target(
    "league_index",
    label=lambda league: when(
        league.isin(*range(LOWEST_LEAGUE, HIGHEST_LEAGUE + 1)), league
    ),
    admissible=lambda prediction: _clip(
        rint(prediction), LOWEST_LEAGUE, HIGHEST_LEAGUE
    ),
    wanted=lambda text, label: label.isNull(),
)
HOURS = Target(
    "total_hours",
    label=lambda hours: when(hours >= 0, log1p(hours)),
    admissible=lambda prediction: _clip(prediction, 0.0, MAX_LOG_HOURS),
    wanted=lambda text, label: is_unknown(text),
)


def predict_league(records_df: DataFrame, model_dir: str) -> DataFrame:
    """Return ``predicted_league`` for unranked players and for the ``held_out`` validation rows."""
    predictions_df = train_and_estimate(records_df, LEAGUE, model_dir)
    return predictions_df.select(
        "priority", "held_out", col("estimate").cast("int").alias("predicted_league")
    )


def impute_total_hours(records_df: DataFrame, model_dir: str) -> DataFrame:
    """Return ``predicted_hours`` for players with unknown hours and for the ``held_out`` validation rows."""
    predictions_df = train_and_estimate(records_df, HOURS, model_dir)
    return predictions_df.select(
        "priority", "held_out", expm1("estimate").alias("predicted_hours")
    )


def impute_records(records_df: DataFrame, model_dir: str) -> DataFrame:
    """Impute non-numeric league and hours values, and flag the imputed values.

    This makes those players eligible for matching and avoids treating unknown hours as zero.
    Existing numeric values are never overwritten. Both models are saved under ``model_dir``.
    """
    leagues_df = (
        predict_league(records_df, f"{model_dir}/league")
        .filter(~col("held_out"))
        .drop("held_out")
    )
    hours_target = replace(HOURS, wanted=lambda text, label: label.isNull())
    predictions_df = train_and_estimate(
        records_df, hours_target, f"{model_dir}/hours"
    ).filter(~col("held_out"))
    hours_df = predictions_df.select(
        "priority", expm1("estimate").alias("predicted_hours")
    )
    league_missing, hours_missing = (
        parse_number(col(target.field)).isNull() for target in (LEAGUE, HOURS)
    )
    rounded_hours = rint("predicted_hours").cast("long")
    imputed_cols = {
        LEAGUE.field: when(
            league_missing, col("predicted_league").cast("string")
        ).otherwise(col(LEAGUE.field)),
        HOURS.field: when(hours_missing, rounded_hours.cast("string")).otherwise(
            col(HOURS.field)
        ),
        "league_estimated": league_missing,
        "hours_estimated": hours_missing,
    }
    joined_df = records_df.join(leagues_df, "priority", "left").join(
        hours_df, "priority", "left"
    )
    return joined_df.withColumns(imputed_cols).drop(
        "predicted_league", "predicted_hours"
    )


def train_and_estimate(
    records_df: DataFrame, target: Target, model_dir: str
) -> DataFrame:
    """Train on an 80/20 split of the labelled rows, then predict the holdout and ``wanted`` rows.

    Writes two tables under ``model_dir``: the ``model``, which is read back for inference, and a
    ``report`` comparing its holdout mean absolute error with a median baseline.
    """
    examples_df = _build_examples(records_df, target)
    train_df = examples_df.filter(col("label").isNotNull() & ~col("held_out"))
    model = materialize(_fit(train_df, target), f"{model_dir}/model").first()

    inference_df = examples_df.filter(col("held_out") | col("wanted"))
    predictions_df = inference_df.withColumn("estimate", _estimate(model, target))
    metrics_df = predictions_df.filter("held_out").agg(
        count("*").alias("held_out_rows"),
        avg(F.abs(col("label") - col("estimate"))).alias("error"),
        avg(F.abs(col("label") - model.median_label)).alias("error_of_median"),
    )
    LOGGER.info(
        "%s: %s",
        target.field,
        materialize(metrics_df, f"{model_dir}/report").first().asDict(),
    )
    return predictions_df.select("priority", "held_out", "estimate")


def estimate_with_saved_model(
    records_df: DataFrame, target: Target, model_dir: str
) -> DataFrame:
    """Score new records with the model saved in ``model_dir``. ``estimate`` is on the label's scale."""
    model = (
        records_df.sparkSession.read.schema(MODEL_SCHEMA)
        .parquet(f"{model_dir}/model")
        .first()
    )
    return _build_examples(records_df, target).select(
        "priority", _estimate(model, target).alias("estimate")
    )


def _build_examples(records_df: DataFrame, target: Target) -> DataFrame:
    numeric_cols = [
        parse_number(col(name)).alias(name) for name in [target.field, *target.inputs]
    ]
    records_df = repartition_if_few_files(records_df, ["priority"])
    parsed_df = select_wide(
        records_df, "priority", [col(target.field).alias("text"), *numeric_cols]
    )
    label = target.label(col(target.field))
    examples_df = parsed_df.select(
        "priority",
        label.alias("label"),
        (label.isNotNull() & (col("priority") % HOLDOUT_EVERY == 0)).alias("held_out"),
        target.wanted(col("text"), label).alias("wanted"),
        *target.inputs,
    )
    return materialize(examples_df)


def _fit(train_df: DataFrame, target: Target) -> DataFrame:
    """Return the fitted model as one row. The first pass computes feature quantiles and the second fits."""
    quantile_aggs = [
        percentile_approx(name, SCALING_QUANTILES, 2000)
        for name in ["label", *target.inputs]
    ]
    label_quantiles, *feature_quantiles = train_df.agg(*quantile_aggs).first()
    specs = [
        (name, *q)
        for name, q in zip(target.inputs, feature_quantiles)
        if q and q[0] < q[2]
    ]
    median_label = label_quantiles[1] if label_quantiles else 0.0
    intercept, coefficients = median_label, []
    if specs:
        features = array_to_vector(array(*[_scale_feature(*spec) for spec in specs]))
        estimator = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
        model = estimator.fit(train_df.select("label", features.alias("features")))
        intercept = model.intercept
        coefficients = model.coefficients.toArray().tolist()
    return create_small_table(
        train_df.sparkSession,
        [(intercept, median_label, specs, coefficients)],
        MODEL_SCHEMA,
    )


def _scale_feature(field: str, low: float, median: float, high: float) -> Column:
    return sqrt((_clip(coalesce(field, lit(median)), low, high) - low) / (high - low))


def _estimate(model: Row, target: Target) -> Column:
    terms = [
        weight * _scale_feature(*spec)
        for spec, weight in zip(model.inputs, model.coefficients)
    ]
    return target.admissible(sum(terms, lit(model.intercept)))
