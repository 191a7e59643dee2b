"""Tests for toxicity scoring. The insults are nonsense words made up for these tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lobbygraph.llm import queries
from lobbygraph.llm.calibration import fit_calibration
from lobbygraph.llm.shards import split_texts
from lobbygraph.llm.tables import load_table
from lobbygraph.llm.text_cnn import (
    CnnTrainer,
    Network,
    ForwardPass,
    Words,
    hash_words,
    sigmoid,
)
from lobbygraph.llm.toxicity import (
    CALIBRATE_EVERY,
    load_toxicity_model,
    save_toxicity_model,
    score_toxicity,
    train_toxicity_model,
    with_labels,
)
from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)

INSULTS = {"en": ["zorkling", "vuxhead"], "ru": ["жмурдяй", "фыгрыз"]}
SCHEMA = "text string, lang string, toxic int"


def with_phrase(text: str, phrase: str, seed: int) -> str:
    words = text.split()
    words.insert(random.Random(seed).randrange(len(words)), phrase)
    return " ".join(words)


def random_network_and_words() -> tuple[Network, Words]:
    rng = np.random.default_rng(0)
    embeddings = np.vstack((np.zeros(4), rng.normal(size=(9, 4))))
    network = Network(
        np.arange(9),
        embeddings,
        rng.normal(size=(3, 5, 4)),
        rng.normal(size=5),
        rng.normal(size=6),
    )
    return network, Words(rng.integers(10, size=(11, 2)), np.array([4, 0, 1, 6]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(None, None, 0), ("", "en", None), ("zorkling", "en", 7)]
    for seed in range(400):
        language = ("en", "ru")[seed % 2]
        is_toxic = seed % 5 == 0
        text = generate_prose(seed, 10 + seed % 40, language)
        rows.append(
            (
                (
                    with_phrase(text, INSULTS[language][seed % 3 % 2], seed)
                    if is_toxic
                    else text
                ),
                language,
                int(is_toxic),
            )
        )
    return train_toxicity_model(
        with_clashing_columns(spark.createDataFrame(rows * 2, SCHEMA))
    )


def test_forward_pass_matches_naive_convolution():
    network, words = random_network_and_words()
    expected = []
    for ids in np.split(words.ids, np.cumsum(words.lengths)[:-1]):
        vectors = np.vstack((network.embeddings[ids].sum(axis=1), np.zeros((3, 4))))
        feature_maps = [
            [
                (vectors[start : start + 3] * weights).sum() + bias
                for start in range(len(ids) + 1)
            ]
            for weights, bias in zip(network.filters.swapaxes(0, 1), network.biases)
        ]
        expected.append(
            np.dot(
                [*(max(0, *feature_map) for feature_map in feature_maps), 1],
                network.output,
            )
        )
    np.testing.assert_allclose(ForwardPass(network, words).logits, expected)


def test_gradients_match_finite_differences():
    (network, words), errors = random_network_and_words(), np.array(
        [0.5, -1.0, 2.0, -0.25]
    )
    rows, *gradients = ForwardPass(network, words).gradients(errors)
    gradients[0] = np.eye(10)[rows].T @ gradients[0]
    baseline = errors @ ForwardPass(network, words).logits
    for weights, gradient in zip(network[1:], gradients):
        for index in list(np.ndindex(weights.shape))[
            4 * (weights is network.embeddings) :
        ]:
            weights[index] += 1e-6
            assert (
                errors @ ForwardPass(network, words).logits - baseline
            ) / 1e-6 == pytest.approx(gradient[index], abs=1e-5)
            weights[index] -= 1e-6


def test_only_multi_word_filters_learn_word_order():
    labels = np.arange(600) % 2
    texts = [
        with_phrase(generate_prose(seed, 6), ("vux you", "you vux")[label], seed)
        for seed, label in enumerate(labels)
    ]

    def evaluate_accuracy(widths: tuple[int, ...]) -> float:
        network = CnnTrainer(widths).fit(hash_words(texts[:400]), labels[:400])
        ids, lengths = hash_words(texts[400:])
        return np.mean(
            (
                ForwardPass(
                    network, Words(network.row_of_bucket()[ids], lengths)
                ).logits
                > 0
            )
            == labels[400:]
        )

    assert evaluate_accuracy((1,)) < 0.7 and evaluate_accuracy((1, 2, 3)) > 0.95


def test_per_language_thresholds_match_target_probability():
    rng = np.random.default_rng(0)
    intercepts = {"harsh": -2.0, "mild": 1.0}
    logits = 6 * rng.normal(size=8000)
    languages = rng.choice(list(intercepts), 8000)
    labels = rng.random(8000) < sigmoid(
        logits / 2 + [intercepts[language] for language in languages]
    )
    calibration = fit_calibration(logits, labels, languages, np.ones(8000))
    thresholds = [
        calibration.threshold(language, 0.5)
        for language in ("harsh", "unknown", "mild")
    ]
    assert thresholds == pytest.approx([4, 1, -2], abs=0.4)
    np.testing.assert_allclose(
        calibration.chances(np.array(thresholds), ["harsh", "unknown", "mild"]), 0.5
    )


def test_detects_single_insult_in_variant_forms_and_at_end_of_long_text(spark, model):
    texts = [
        generate_prose(500, 30),
        f"{generate_prose(500, 30)} ZORKLINGS!",
        f"{generate_prose(501, 30_000)} vuxhead",
        generate_prose(502, 30, "ru"),
    ]
    texts.append(f"Жмурдяй, {texts[-1]}")
    documents = spark.createDataFrame(
        list(zip(texts, ["en", "en", None, "ru", "ru"])), "text string, lang string"
    )
    assert [row.predicted for row in score_toxicity(documents, model).collect()] == [
        0,
        1,
        1,
        0,
        1,
    ]


def test_learns_rare_insults_and_calibrates_on_large_dataset(spark):
    insults = [f"{i:03d}vux" for i in range(500)]
    rows = [
        (with_phrase(generate_prose(seed, 5), insults[seed % 500], seed), "en", 1)
        for seed in range(6000)
    ]
    rows += [(generate_prose(seed, 6), "en", 0) for seed in range(6000, 20_000)]
    train_df = spark.createDataFrame(rows, SCHEMA)
    network, calibration = trained_model = train_toxicity_model(train_df)
    test_rows = [
        (with_phrase(generate_prose(30_000 + seed, 5), insult, seed), "en", 1)
        for seed, insult in enumerate(insults)
    ]
    predictions = [
        row.predicted
        for row in score_toxicity(
            spark.createDataFrame(test_rows, SCHEMA), trained_model
        ).collect()
    ]
    assert (
        np.isin(hash_words(insults).ids, network.buckets).all()
        and np.mean(predictions) > 0.99
    )

    languages, labels, texts = zip(
        *split_texts(train_df, ["lang", "toxic"], CALIBRATE_EVERY).calibrating.collect()
    )
    ids, lengths = hash_words(list(texts))
    logits = ForwardPass(network, Words(network.row_of_bucket()[ids], lengths)).logits
    expected = fit_calibration(
        logits, np.array(labels), np.array(languages), np.ones(4000)
    )
    np.testing.assert_allclose(
        calibration.chances(logits, languages),
        expected.chances(logits, languages),
        atol=1e-3,
    )


def test_sharded_training_is_accurate_and_independent_of_partitioning(spark):
    rows = [
        (
            generate_prose(seed, 12) + " zorkling" * (seed % 4 == 0),
            "en",
            int(seed % 4 == 0),
        )
        for seed in range(700)
    ]
    train_df = spark.createDataFrame(rows[:600], SCHEMA)
    test_df = spark.createDataFrame(rows[600:], SCHEMA)
    first, second = (
        train_toxicity_model(df, shard_bytes=7000)
        for df in (train_df, train_df.repartition(3))
    )
    np.testing.assert_equal(first, second)
    assert all(
        row.predicted == row.toxic for row in score_toxicity(test_df, first).collect()
    )


def test_model_round_trips_and_scores_edge_cases(spark, model, tmp_path):
    save_toxicity_model(spark, model, f"{tmp_path}/model")
    np.testing.assert_equal(load_toxicity_model(spark, f"{tmp_path}/model"), model)
    documents = with_clashing_columns(
        create_documents_df(spark, edge_case_rows())
    ).withColumn("lang", lit(None))
    scored = score_toxicity(documents, model)
    scores = [row.score for row in scored.collect()]
    assert (
        0 < scores[0] == scores[1] == scores[2] < 0.3
        and scores[6] == scores[7]
        and max(scores) <= 1
    )
    assert_columns_preserved(scored, documents, {"score", "predicted"})
    assert score_toxicity(documents.limit(0), model).collect() == []


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_model = train_toxicity_model(spark.createDataFrame([], SCHEMA))
    row = score_toxicity(
        spark.createDataFrame([("zorkling", "en", 1)], SCHEMA), empty_model
    ).first()
    assert (row.score, row.predicted) == (pytest.approx(0.1), 0)


def test_conflicting_labels_resolve_to_toxic(spark, any_limits):
    documents = create_documents_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")]
    ).withColumn("lang", lit("en"))
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (2, None), (3, None), (None, 1)],
        "doc_id long, toxic int",
    )
    assert sorted(
        with_labels(documents, labels).select("doc_id", "toxic").collect()
    ) == [(1, 1), (2, 0)]


def test_held_out_scores_are_accurate_without_label_or_language_leakage(
    spark, data_dir, tmp_path
):
    labels = load_table(spark, data_dir, "labels")
    documents = load_table(spark, data_dir, "documents")
    true_labels = dict(labels.collect())
    scored = sorted(queries.toxicity_scores(spark, data_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    assert len(scored) == documents.count() and all(
        row.predicted == (row.score >= 0.3) for row in scored
    )
    held_out = [row for row in scored if row.held_out]
    clean_scores, toxic_scores = (
        np.array(
            [row.score for row in held_out if true_labels.get(row.doc_id) == label]
        )
        for label in (0, 1)
    )
    assert (
        np.mean(toxic_scores[:, None] > clean_scores) > 0.8
        and np.mean(toxic_scores >= 0.3) > 0.6
        and np.mean(clean_scores < 0.3) > 0.95
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    labels.withColumn(
        "toxic", F.abs(col("toxic") - is_held_out.cast("int"))
    ).write.parquet(f"{tmp_path}/labels.parquet")
    relabelled = documents.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == scored
