"""Tune the random walk settings to maximize predicted match fairness."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from lobbygraph.models.fairness import (
    LogisticModel,
    fit_ratings,
    learn_attribute_weights,
    spread_levels,
    with_learned_weights,
)
from lobbygraph.operators.bucket_graph import BucketGraph
from lobbygraph.operators.partners import with_best_partner
from lobbygraph.operators.profiles import batch_profiles, bucketize_per_settings
from lobbygraph.plans.joins import repartition_if_few_files
from lobbygraph.plans.lineage import materialize
from lobbygraph.settings import (
    DEFAULT_SETTINGS,
    Attribute,
    SettingsByQueue,
    WalkSettings,
)
from lobbygraph.sources.tables import create_small_table

REPORT_SCHEMA = (
    "place int, candidate string, mmr_width double, ping_width double, hrs_width double, "
    "mmr_weight double, ping_weight double, hrs_weight double, beta double, steps int, "
    "players bigint, with_partner bigint, expected_fair_share double"
)


def generate_candidate_settings(
    base: WalkSettings, learned_attributes: Sequence[Attribute]
) -> dict[str, WalkSettings]:
    """Return ``base`` and variants that each change one setting, keyed by candidate name."""
    candidates = {"base": base}
    for index, attribute in enumerate(base.attributes):
        for name, factor in (("narrower", 0.5), ("wider", 2.0)):
            attributes = list(base.attributes)
            attributes[index] = replace(attribute, width=attribute.width * factor)
            candidates[f"{name} {attribute.name}"] = replace(
                base, attributes=tuple(attributes)
            )
    if len(learned_attributes) == len(base.attributes):
        candidates["learned weights"] = replace(
            base, attributes=tuple(learned_attributes)
        )
    candidates["earlier restart"] = replace(base, beta=base.beta / 2)
    candidates["two steps"] = replace(base, steps=2)
    return candidates


def tune_settings(
    features_df: DataFrame, quality_df: DataFrame, proposed: Mapping[str, WalkSettings]
) -> DataFrame:
    """Rank the ``proposed`` settings and variants of the defaults by descending expected fairness.

    A model that predicts fairness from attribute spreads is trained on the rated matches in
    ``quality_df``. For each candidate, every player in ``features_df`` is paired with their best partner
    and the model scores the match. ``expected_fair_share`` is the mean score over all players, with
    unmatched players counted as 0. Finally, the best attributes are evaluated with the best walk
    parameters. The result is empty unless both fair and unfair ratings are present.
    """
    quality_df = materialize(quality_df)
    model = fit_ratings(quality_df, spread_levels())
    if model is None:
        return create_small_table(features_df.sparkSession, [], REPORT_SCHEMA)
    learned_attributes = with_learned_weights(learn_attribute_weights(quality_df))
    candidate_names: dict[WalkSettings, str] = {}
    for name, settings in {
        **proposed,
        **generate_candidate_settings(DEFAULT_SETTINGS, learned_attributes),
    }.items():
        candidate_names.setdefault(settings, name)
    features_df = materialize(repartition_if_few_files(features_df, ["priority"]))

    def evaluate_candidates(candidates: list[WalkSettings]) -> dict[WalkSettings, Row]:
        return {
            batch[row.queue]: row
            for batch in batch_profiles(candidates)
            for row in sorted(
                expected_fairness(
                    features_df, SettingsByQueue(dict(enumerate(batch))), model
                ).collect()
            )
        }

    results = evaluate_candidates(list(candidate_names))
    if (
        results
        and (combined_settings := _combine_best_settings(_rank_by_fairness(results)))
        not in candidate_names
    ):
        candidate_names[combined_settings] = "best of each"
        results |= evaluate_candidates([combined_settings])

    report_rows = []
    for rank, settings in enumerate(_rank_by_fairness(results), start=1):
        widths = [float(attribute.width) for attribute in settings.attributes]
        params = (*widths, *settings.weights, settings.beta, settings.steps)
        report_rows.append(
            (rank, candidate_names[settings], *params, *results[settings][1:])
        )
    return create_small_table(features_df.sparkSession, report_rows, REPORT_SCHEMA)


def _rank_by_fairness(results: Mapping[WalkSettings, Row]) -> list[WalkSettings]:
    return sorted(
        results, key=lambda settings: -round(results[settings].expected_fair_share, 9)
    )


def _combine_best_settings(ranked: Sequence[WalkSettings]) -> WalkSettings:
    """Combine the top candidate's attributes with the beta and steps that scored best on the default attributes."""
    best_walk = next(
        settings
        for settings in ranked
        if settings.attributes == DEFAULT_SETTINGS.attributes
    )
    return replace(best_walk, attributes=ranked[0].attributes)


def expected_fairness(
    features_df: DataFrame, candidates: SettingsByQueue, model: LogisticModel
) -> DataFrame:
    """Return one row of fairness metrics per candidate. All run in one job, each on its own copy of the queue."""
    attribute_names = candidates.kinds
    graph = BucketGraph(
        bucketize_per_settings(features_df, candidates, keep=attribute_names),
        candidates,
    )
    spread_cols = {
        f"{name}_spread": F.abs(col(name) - col("partner")[name])
        for name in attribute_names
    }
    matches_df = with_best_partner(graph, attribute_names).withColumns(spread_cols)
    fair_probability = when(
        col("partner").isNotNull(), model.chance(spread_levels())
    ).otherwise(0.0)
    return matches_df.groupBy("queue").agg(
        count("*").alias("players"),
        count("partner").alias("with_partner"),
        avg(fair_probability).alias("expected_fair_share"),
    )
