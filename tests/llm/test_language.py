"""Tests for language identification."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from lobbygraph.llm import queries
from lobbygraph.llm.language import (
    CALIBRATE_EVERY,
    identify_language,
    keep_identified,
    load_language_model,
    save_language_model,
    train_language_model,
)
from lobbygraph.llm.ngram_features import NUM_FEATURES, ngram_counts, tf_idf
from lobbygraph.llm.sampling import SampleSize
from lobbygraph.llm.shards import split_texts
from lobbygraph.llm.softmax_regression import Ftrl, fit_temperature, softmax
from lobbygraph.llm.tables import load_table
from tests.llm.brute_force import ftrl_logits, tf_idf_vectors
from tests.llm.samples import (
    SYLLABLES,
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)

SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_prose(seed, 3 + seed, language), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    invalid_examples = [
        (None, "xx"),
        ("", "xx"),
        ("12 34", "xx"),
        (generate_prose(0, 9), None),
    ]
    return train_language_model(
        with_clashing_columns(
            spark.createDataFrame(examples * 2 + invalid_examples, SCHEMA)
        )
    )


def test_ngrams_are_counted_per_text():
    counts = ngram_counts(["Ab, ab!", "", "Ёж"])
    for index, text in enumerate([" ab ab ", " ", " ёж "]):
        expected = Counter(
            text[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(text) - size + 1)
        )
        assert sorted(counts.row(index)[1]) == sorted(expected.values())


def test_l1_penalty_zeroes_weights_and_l2_penalty_shrinks_them():
    texts = [
        generate_prose(seed, 30, language)
        for seed in range(20)
        for language in ("en", "de")
    ]
    features = tf_idf(texts, np.ones(NUM_FEATURES, np.float32))
    labels = np.arange(40) % 2
    baseline_weights, l1_weights, l2_weights = (
        Ftrl(l1=l1, l2=l2).fit(features, labels, np.arange(40), (NUM_FEATURES, 2))
        for l1, l2 in ((0, 0), (0.2, 0), (0, 5))
    )
    assert 0 < np.count_nonzero(l1_weights) < np.count_nonzero(baseline_weights) / 4
    assert np.abs(l2_weights).max() < np.abs(baseline_weights).max() / 2
    assert (features.times(l1_weights).argmax(axis=1) == labels).all()


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(0)
    logits = 6 * rng.normal(size=(5000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits / 3)]
    )
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.1)


def test_features_and_weights_match_reference_implementation(spark):
    texts = [generate_prose(seed, 6, ("en", "ru")[seed % 2]) for seed in range(8)]
    labels = [0, 1] * 4
    model = train_language_model(
        spark.createDataFrame([(text, "any") for text in texts], SCHEMA)
    )
    features = tf_idf(texts, model.idf)
    optimizer = Ftrl()
    rng = np.random.default_rng(0)
    weights = optimizer.fit(features, np.array(labels), np.arange(8), (NUM_FEATURES, 2))
    order = [index for _ in range(optimizer.epochs) for index in rng.permutation(8)]
    expected = ftrl_logits(tf_idf_vectors(texts), labels, order, optimizer)
    np.testing.assert_allclose(features.times(weights), expected, rtol=1e-4)


def test_ties_resolve_to_first_language(spark, model):
    tied_model = model._replace(weights=model.weights[:, [0, 2, 2]])
    assert (
        identify_language(
            create_documents_df(spark, [(1, generate_prose(70, 20, "ru"))]), tied_model
        )
        .first()
        .lang_pred
        == "en"
    )


def test_learns_two_thousand_labels_within_sample_limit(spark):
    def generate_text(label: int, seed: int) -> str:
        letters = [
            chr(0x4E00 + offset)
            for offset in random.Random(label).sample(range(3000), 3)
        ]
        return "".join(random.Random(seed).sample(letters * 3, 9))

    rows = [
        (generate_text(label, seed), f"{label:04d}")
        for label in range(2010)
        for seed in range(1 + (label < 2000))
    ]
    model = train_language_model(
        spark.createDataFrame(rows, SCHEMA), SampleSize(rows=2000, rows_per_stratum=900)
    )
    assert (
        model.languages == [f"{label:04d}" for label in range(2000)]
        and model.weights.nbytes <= 32 << 20
    )
    probabilities = np.concatenate(
        list(
            model.probabilities(
                pa.array([generate_text(label, 9) for label in range(2000)])
            )
        )
    )
    assert np.mean(probabilities.argmax(axis=1) == np.arange(2000)) > 0.95


def test_disabling_sampling_uses_all_texts_for_training_or_calibration(spark):
    labeled_letters = [
        (chr(0x4E00 + offset), "ab"[offset % 2]) for offset in range(1500)
    ]
    rows = [
        (letter * size, lang)
        for letter, lang in labeled_letters
        for size in range(3, 11)
    ]
    examples_df = spark.createDataFrame(rows, SCHEMA)
    model = train_language_model(examples_df, sample_size=None)
    probabilities = np.concatenate(
        list(
            model.probabilities(
                pa.array([letter * 12 for letter, _ in labeled_letters])
            )
        )
    )
    assert [model.languages[index] for index in probabilities.argmax(axis=1)] == [
        lang for _, lang in labeled_letters
    ]

    languages, texts = zip(
        *split_texts(examples_df, ["lang"], CALIBRATE_EVERY).calibrating.collect()
    )
    logits = np.concatenate(list(model.logits(pa.array(texts))))
    assert model.temperature == fit_temperature(
        logits, np.searchsorted(model.languages, languages)
    )
    assert train_language_model(examples_df.limit(0), sample_size=None).languages == [
        "und"
    ]


def test_prediction_uses_full_text_and_unknown_scripts_get_low_confidence(spark, model):
    mostly_english = (
        f"{generate_prose(71, 300, 'de')} {generate_prose(72, 30_000, 'en')}"
    )
    rows = [
        (1, generate_prose(70, 5, "de")),
        (2, mostly_english),
        (3, "日本語の文章"),
        (4, "1 + 2"),
    ]
    short, mixed, unknown_script, digits = (
        identify_language(create_documents_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ["de", "en", "ru"]
    assert (short.lang_pred, mixed.lang_pred, digits.lang_pred) == ("de", "en", "und")
    assert digits.score == 0 < unknown_script.score < 0.5 < short.score <= 1


def test_edge_case_rows_are_identified_or_marked_undetermined(spark, model):
    documents_df = with_clashing_columns(create_documents_df(spark, edge_case_rows()))
    identified_df = identify_language(documents_df, model)
    assert [
        row.lang_pred for row in identified_df.collect()
    ] == "und und und en und en en en en ru".split()
    assert_columns_preserved(identified_df, documents_df, {"lang_pred", "score"})
    filtered_df = keep_identified(documents_df, model)
    assert [row.lang for row in filtered_df.collect()] == "en en en en en ru".split()
    assert_columns_preserved(filtered_df, documents_df, {"lang"})


def test_training_and_prediction_handle_empty_input(spark, model):
    empty_model = train_language_model(spark.createDataFrame([], SCHEMA))
    assert identify_language(
        create_documents_df(spark, [(1, "words")]), empty_model
    ).first()[2:] == ("und", 0.0)
    assert identify_language(create_documents_df(spark, []), model).collect() == []


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_language_model(spark, model, f"{tmp_path}/model")
    np.testing.assert_equal(
        tuple(load_language_model(spark, f"{tmp_path}/model")), tuple(model)
    )


def test_held_out_documents_are_predicted_accurately_and_excluded_from_training(
    spark, data_dir
):
    documents_df = load_table(spark, data_dir, "documents")
    true_labels = {row.doc_id: row.lang for row in documents_df.collect()}
    predictions = queries.predicted_languages(spark, data_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.99
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    corrupted_df = documents_df.withColumns(
        {
            name: when(is_held_out, "xx").otherwise(col(name))
            for name in ("text", "lang")
        }
    )
    np.testing.assert_equal(
        tuple(queries.language_model(corrupted_df)),
        tuple(queries.language_model(documents_df)),
    )
