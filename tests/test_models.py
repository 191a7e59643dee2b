"""Model tests covering held-out accuracy on the sample tables, optimality and degenerate inputs."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from lobbygraph.models import fairness, regression, styles, tuning
from lobbygraph.operators.features import select_features, to_players
from lobbygraph.plans.limits import TASK_ROWS_KEY
from lobbygraph.queries import learning, learning_sql
from lobbygraph.queries.common_sql import PLAYERS_CTE, parse_number_sql, build_walk_ctes
from lobbygraph.queries.inputs import load_rated_matches
from lobbygraph.schema import PLAYER_FIELDS
from lobbygraph.settings import DEFAULT_SETTINGS, SettingsByQueue, WalkSettings
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    make_player_fields,
    create_players_df,
    rows,
    create_sample_players_df,
    table,
)

QUALITY_SCHEMA = "same_mmr boolean, same_ping boolean, same_hrs boolean, ratings bigint, fair_ratings bigint"


@pytest.fixture(scope="module")
def numbers(data_dir) -> pd.DataFrame:
    columns = ", ".join(
        f"{parse_number_sql(f'w.{name}')} AS {name}" for name in PLAYER_FIELDS
    )
    sql = f"""SELECT priority, coalesce(w.total_hours = '"?"', true) AS hours_unknown, {columns}
              FROM waiting_players w"""
    return run_sql(sql, data_dir).to_pandas().set_index("priority").sort_index()


def to_pandas_by_priority(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("priority").sort_index()


def mae_ratio_to_median_baseline(labels: pd.Series, predictions: pd.Series) -> float:
    test_labels = labels[labels.index % 5 == 0]
    train_median = labels[labels.index % 5 != 0].median()
    return (test_labels - predictions[test_labels.index]).abs().mean() / (
        test_labels - train_median
    ).abs().mean()


def test_league_prediction_outperforms_median_baseline(spark, data_dir, numbers):
    predictions_pdf = to_pandas_by_priority(learning.predict_league(spark, data_dir))
    has_label = numbers.league_index.isin(range(1, 9))
    assert predictions_pdf.held_out.equals(
        has_label[~has_label | (numbers.index % 5 == 0)]
    )
    assert predictions_pdf.predicted_league.between(1, 8).all()
    assert (
        mae_ratio_to_median_baseline(
            numbers.league_index[has_label], predictions_pdf.predicted_league
        )
        <= 0.6
    )


def test_hours_imputation_outperforms_median_baseline(spark, data_dir, numbers):
    predictions_pdf = to_pandas_by_priority(
        learning.impute_total_hours(spark, data_dir)
    )
    has_label = numbers.total_hours >= 0
    assert predictions_pdf.held_out.equals(
        has_label[numbers.hours_unknown | has_label & (numbers.index % 5 == 0)]
    )
    assert predictions_pdf.predicted_hours.between(0, 1e15).all()
    assert (
        mae_ratio_to_median_baseline(
            np.log1p(numbers.total_hours[has_label]),
            np.log1p(predictions_pdf.predicted_hours),
        )
        <= 0.8
    )


def test_training_excludes_held_out_labels_and_saved_model_scores_new_players(
    spark, tmp_path
):
    true_leagues = {priority: 1 + priority % 8 for priority in range(160)}
    labels = {
        n: 9 - league if n % 5 == 0 else league for n, league in true_leagues.items()
    }
    mislabelled_records = {
        n: make_player_fields(n, str(labels[n]), apm=str((league - 1) ** 2))
        for n, league in true_leagues.items()
    }
    predictions_df = regression.predict_league(
        create_players_df(spark, mislabelled_records), str(tmp_path)
    )
    new_players_df = create_players_df(
        spark,
        {
            0: make_player_fields(0, None, apm="9"),
            1: make_player_fields(1, None, apm="1e9"),
            2: make_player_fields(2, apm="junk"),
        },
    )

    assert rows(predictions_df) == [
        (n, True, true_leagues[n]) for n in range(0, 160, 5)
    ]
    assert spark.read.parquet(f"{tmp_path}/report").first().error == 4
    estimates = dict(
        rows(
            regression.estimate_with_saved_model(
                new_players_df, regression.LEAGUE, str(tmp_path)
            )
        )
    )
    assert (estimates[0], estimates[1]) == (4, 8) and estimates[2] in (4, 5)


def test_predicts_league_for_every_player_when_no_labels_exist(spark, tmp_path):
    unlabelled_df = create_players_df(
        spark, {0: make_player_fields(0, '"?"'), 1: make_player_fields(1, "4.5")}
    )
    assert rows(regression.predict_league(unlabelled_df, str(tmp_path))) == [
        (0, False, 1),
        (1, False, 1),
    ]


def test_imputation_makes_records_valid_and_preserves_existing_values(
    spark, data_dir, numbers
):
    imputed_df = learning.complete_records(spark, data_dir)
    imputed_pdf = to_pandas_by_priority(imputed_df)
    original_pdf = (
        run_sql("SELECT * FROM waiting_players", data_dir)
        .to_pandas()
        .set_index("priority")
        .sort_index()
    )
    assert to_pandas_by_priority(select_features(imputed_df)).index.equals(
        numbers.action_latency.dropna().index
    )
    assert imputed_pdf.league_estimated.equals(numbers.league_index.isna())
    assert imputed_pdf.hours_estimated.equals(numbers.total_hours.isna())
    for field, is_imputed in (
        ("league_index", imputed_pdf.league_estimated),
        ("total_hours", imputed_pdf.hours_estimated),
    ):
        assert imputed_pdf[field][~is_imputed].equals(original_pdf[field][~is_imputed])
        assert imputed_pdf[field][is_imputed].str.fullmatch("[0-9]+").all()


def test_play_style_breaks_ties_between_otherwise_identical_players(spark, tmp_path):
    apm_values = ["300", "50", "junk", "50", "300"]
    queue_df = create_players_df(
        spark, {n: make_player_fields(n, apm=apm) for n, apm in enumerate(apm_values)}
    )
    queue_df.write.parquet(f"{tmp_path}/waiting_players.parquet")
    settings = WalkSettings(styles.with_style(weight=0.2))
    expected = brute_force.rank_candidates(
        {n: (4, 2, 1, apm) for n, apm in enumerate(apm_values)}, settings=settings
    )

    actual = rows(learning.matches_by_play_style(spark, str(tmp_path)))
    assert [row[1:] for row in actual] == [
        pytest.approx(candidate) for candidate in expected
    ]
    assert actual[0][1] == 4


def test_style_clusters_are_compact_and_converged(spark, data_dir, numbers):
    cluster_ids = to_pandas_by_priority(learning.cluster_play_styles(spark, data_dir))[
        "style"
    ]
    points_pdf = numbers[styles.STYLE_FIELDS].dropna()
    points_pdf = (points_pdf - points_pdf.mean()) / points_pdf.std(ddof=0)
    centroids_pdf = points_pdf.groupby(cluster_ids).mean()
    squared_distances = (
        (points_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy()) ** 2
    ).sum(axis=2)

    assert cluster_ids.index.equals(points_pdf.index) and list(
        centroids_pdf.index
    ) == list(range(8))
    assert (
        squared_distances[np.arange(len(cluster_ids)), cluster_ids].sum()
        <= 0.5 * (points_pdf.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95


@pytest.fixture
def points_per_task(monkeypatch) -> list[int]:
    """Return a list that records the row count of each partition passed to KMeans.fit."""
    partition_sizes = []
    original_fit = styles.KMeans.fit

    def record_sizes_and_fit(self, points_df):
        partition_sizes.extend(
            row["count"]
            for row in points_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(self, points_df)

    monkeypatch.setattr(styles.KMeans, "fit", record_sizes_and_fit)
    return partition_sizes


def test_style_clustering_trains_on_all_players_with_bounded_partition_size(
    spark, tmp_path, configure, points_per_task
):
    configure({TASK_ROWS_KEY: 10 * styles.ROWS_PER_POINT})
    queue_df = create_players_df(
        spark, {n: make_player_fields(n, apm=str(n % 3)) for n in range(300)}
    )
    cluster_ids = dict(rows(styles.cluster_play_styles(queue_df, f"{tmp_path}/model")))
    assert sum(points_per_task) == 300 and max(points_per_task) <= 10
    assert (
        cluster_ids == {n: cluster_ids[n % 3] for n in range(300)}
        and len(set(cluster_ids.values())) == 3
    )


def test_style_matching_trains_with_bounded_partition_size(
    spark, tmp_path, configure, points_per_task
):
    configure({TASK_ROWS_KEY: 40})
    apm_values = ["300", "50", "junk"] * 80
    queue_df = create_players_df(
        spark, {n: make_player_fields(n, apm=apm) for n, apm in enumerate(apm_values)}
    )
    queue_df.write.parquet(f"{tmp_path}/waiting_players.parquet")
    settings = WalkSettings(styles.with_style(weight=0.2))
    expected = brute_force.rank_candidates(
        {n: (4, 2, 1, apm) for n, apm in enumerate(apm_values)}, settings=settings
    )

    actual = rows(learning.matches_by_play_style(spark, str(tmp_path)))
    assert [row[1:] for row in actual] == [
        pytest.approx(candidate) for candidate in expected[:100]
    ]
    assert sum(points_per_task) == 160 and max(points_per_task) <= 10


def test_identical_players_share_one_cluster(spark, tmp_path):
    players_df = create_players_df(
        spark,
        {
            0: make_player_fields(0),
            1: make_player_fields(1),
            2: make_player_fields(2, apm="NaN"),
        },
    )
    assert rows(styles.cluster_play_styles(players_df, f"{tmp_path}/model")) == [
        (0, 0),
        (1, 0),
    ]


def test_distinct_points_get_separate_clusters_when_fewer_than_k(spark, tmp_path):
    players_df = create_players_df(
        spark, {n: make_player_fields(n, apm=str(n % 3)) for n in range(4)}
    )
    cluster_ids = dict(
        rows(styles.cluster_play_styles(players_df, f"{tmp_path}/model"))
    )
    assert cluster_ids[0] == cluster_ids[3] and len(set(cluster_ids.values())) == 3


def test_learned_weights_minimize_regularized_loss(spark, data_dir):
    weights_by_kind = {
        row.kind: row
        for row in learning.learn_attribute_weights(spark, data_dir).collect()
    }
    matches_pdf = run_sql(learning_sql.MATCH_QUALITY, data_dir).to_pandas().dropna()
    feature_matrix = matches_pdf[[f"same_{kind}" for kind in weights_by_kind]].to_numpy(
        float
    )
    coefficients = np.array([row.coefficient for row in weights_by_kind.values()])

    def compute_residuals(intercept: float) -> np.ndarray:
        return matches_pdf.ratings * (
            1 / (1 + np.exp(-intercept - feature_matrix @ coefficients))
            - matches_pdf.fair_share
        )

    low, high = -20.0, 20.0
    while high - low > 1e-13:
        middle = (low + high) / 2
        low, high = (
            (low, middle) if compute_residuals(middle).sum() > 0 else (middle, high)
        )
    assert feature_matrix.T @ compute_residuals(low) + coefficients == pytest.approx(
        0, abs=1e-8
    )
    assert sum(row.weight for row in weights_by_kind.values()) == pytest.approx(1)
    assert {row.examples for row in weights_by_kind.values()} == {
        matches_pdf.ratings.sum()
    }


def test_walk_with_learned_weights_matches_reference_sql(spark, data_dir):
    weights = {
        row.kind: repr(row.weight)
        for row in learning.learn_attribute_weights(spark, data_dir).collect()
    }
    sql = f"""WITH RECURSIVE {PLAYERS_CTE}, {build_walk_ctes("players", weights)}
              SELECT place, priority, score FROM players_ranked WHERE place <= 100"""
    assert_same_rows(
        learning.matches_by_learned_weights(spark, data_dir).toArrow(),
        run_sql(sql, data_dir),
    )


def test_attribute_with_negative_effect_gets_zero_weight(spark):
    rating_counts = [
        (True, False, True, 100, 90),
        (False, True, True, 100, 10),
        (False, False, True, 100, 50),
    ]
    weights_df = fairness.learn_attribute_weights(
        table(spark, rating_counts, QUALITY_SCHEMA)
    )
    assert rows(weights_df, "kind", "weight") == [
        ("hrs", 0.0),
        ("mmr", 1.0),
        ("ping", 0.0),
    ]
    assert [(a.name, a.weight) for a in fairness.with_learned_weights(weights_df)] == [
        ("mmr", 1.0)
    ]


def test_single_class_ratings_produce_no_weights(spark):
    assert fairness.learn_attribute_weights(
        table(spark, [(True, False, True, 9, 9)], QUALITY_SCHEMA)
    ).isEmpty()


def test_fairness_model_outperforms_base_rate_on_held_out_matches(spark, data_dir):
    rated_matches_df = load_rated_matches(spark, data_dir)
    is_held_out = col("round_no") % 3 == 0
    model = fairness.fit_ratings(
        rated_matches_df.where(~is_held_out), fairness.spread_levels()
    )
    test_pdf = (
        rated_matches_df.where(is_held_out)
        .withColumn("chance", model.chance(fairness.spread_levels()))
        .toArrow()
        .to_pandas()
    )

    def log_loss(probability) -> float:
        return -(
            test_pdf.fair_ratings * np.log(probability)
            + (test_pdf.ratings - test_pdf.fair_ratings) * np.log1p(-probability)
        ).sum()

    assert log_loss(test_pdf.chance) < 0.95 * log_loss(
        test_pdf.fair_ratings.sum() / test_pdf.ratings.sum()
    )


def test_tuning_scores_best_match_for_every_player(spark):
    skill_model = fairness.LogisticModel(
        intercept=0.0, coefficients=[-1.0, 0.0, 0.0], examples=1
    )
    queue = {
        priority: tuple(buckets)
        for priority, buckets in rows(
            to_players(create_sample_players_df(spark)).drop("queue")
        )
    }
    league_gaps = [
        abs(queue[player][0] - queue[partner][0])
        for player in queue
        for partner, _ in brute_force.rank_candidates(queue, [player])[:1]
    ]
    expected_fair_count = sum(
        1 / (1 + np.exp(round(4 * np.log1p(gap)))) for gap in league_gaps
    )
    candidates = SettingsByQueue({0: DEFAULT_SETTINGS})
    fairness_df = tuning.expected_fairness(
        select_features(create_sample_players_df(spark)), candidates, skill_model
    )
    assert rows(fairness_df) == [(0, 6, 5, pytest.approx(expected_fair_count / 6))]


def test_tuning_evaluates_entire_queue(spark):
    skill_model = fairness.LogisticModel(
        intercept=0.0, coefficients=[-1.0, 0.0, 0.0], examples=1
    )
    skill_attribute, *other_attributes = DEFAULT_SETTINGS.attributes
    candidates = SettingsByQueue(
        {
            width: WalkSettings(
                (replace(skill_attribute, width=width), *other_attributes)
            )
            for width in (2, 3)
        }
    )
    # Only bucket width 2 separates the leagues in the first 1,000 rows; only width 3 separates the rest.
    leagues = ["2", "4"] * 500 + ["7", "8"] * 3000
    features_df = select_features(
        create_players_df(
            spark,
            {n: make_player_fields(n, league) for n, league in enumerate(leagues)},
        )
    )

    def find_best_width(players_df) -> int:
        return max(
            rows(
                tuning.expected_fairness(players_df, candidates, skill_model),
                "expected_fair_share",
                "queue",
            )
        )[1]

    assert (
        find_best_width(features_df.where("priority < 1000")),
        find_best_width(features_df),
    ) == (2, 3)


@pytest.mark.parametrize(
    ("query", "learner"),
    [
        (learning.matches_by_learned_weights, "learn_attribute_weights"),
        (learning.matches_by_play_style, "cluster_play_styles"),
    ],
)
def test_saved_model_is_reused_without_retraining(
    spark, data_dir, tmp_path, monkeypatch, query, learner
):
    first_result = rows(
        query(spark, data_dir, f"{tmp_path}/model"), "place", "priority"
    )
    monkeypatch.delattr(learning, learner)
    assert (
        rows(query(spark, data_dir, f"{tmp_path}/model"), "place", "priority")
        == first_result
    )


def test_tuning_includes_all_valid_profiles_and_ranks_coarse_buckets_lower(
    spark, data_dir
):
    report_pdf = (
        learning.tune_walk_settings(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("candidate")
    )
    assert {f"profile {n}" for n in range(1, 9)} == {
        name for name in report_pdf.index if name.startswith("profile")
    }
    assert (
        report_pdf.sort_values("place")
        .expected_fair_share.round(9)
        .is_monotonic_decreasing
    )
    assert report_pdf.place["profile 8"] > report_pdf.place["profile 1"]
