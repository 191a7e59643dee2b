"""Tests for the corpus pipeline, end to end and per stage. The email address is fictitious."""

import pytest

import corpus_pipeline
from tests.llm.samples import (
    assert_columns_preserved,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
    replace_random_words,
)
from tests.llm.token_ids import ids_of, restore_token_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_ROWS = [
    (doc_id, generate_prose(doc_id, 150, language), language)
    for doc_id, language in enumerate(["en", "de", "ru"] * 10)
]
QUESTION = generate_prose(100, 30)
DIRTY_ROWS = [
    (40, "12 34 !!", "en"),
    (41, CLEAN_ROWS[0][1], "en"),
    (42, replace_random_words(CLEAN_ROWS[3][1], 1, 0), "en"),
    (43, f"{generate_prose(101, 50)} {QUESTION}", "en"),
    (44, f"{generate_prose(102, 50, 'de')} someone@example.org 192.0.2.1", None),
]


def create_documents_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "web", row[1] and len(row[1]) or None) for row in rows], SCHEMA
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, CLEAN_ROWS + DIRTY_ROWS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, corpus, tmp_path):
    original_conf = spark.conf.getAll
    sequences = corpus_pipeline.run(spark, corpus, str(tmp_path))
    assert spark.conf.getAll == original_conf
    remaining_ids = {row[0] for row in CLEAN_ROWS + DIRTY_ROWS}
    for name, dropped_ids in {
        "language_id": {40},
        "near_dedup": {41, 42},
        "decontamination": {43},
        "pii": set(),
    }.items():
        stage_df = spark.read.parquet(f"{tmp_path}/{name}")
        remaining_ids -= dropped_ids
        assert stage_df.dtypes == create_documents_df(spark, []).dtypes
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(remaining_ids)

    *clean_rows, pii_row = stage_df.orderBy("doc_id").collect()
    assert [row[:3] for row in clean_rows] == CLEAN_ROWS
    assert "someone" not in pii_row.text and (pii_row.lang, pii_row.n_chars) == (
        "de",
        len(pii_row.text),
    )
    assert spark.read.parquet(f"{tmp_path}/benchmark_hits").collect() == [(1, 1)]

    expected = dict(
        zip(sorted(remaining_ids), ids_of([row.text for row in (*clean_rows, pii_row)]))
    )
    for df in (sequences, spark.read.parquet(f"{tmp_path}/packing")):
        assert restore_token_ids(df.collect()) == expected


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [("language_id", 6), ("near_dedup", 9), ("decontamination", 10), ("pii", 10)],
)
def test_cleaning_stage_handles_edge_cases_and_empty_input(
    spark, corpus, name, rows_left
):
    stage = dict(corpus_pipeline.STAGES)[name]
    documents = with_clashing_columns(
        create_documents_df(spark, [(*row, None) for row in edge_case_rows()])
    )
    result = stage(spark, documents, corpus)
    assert result.count() == rows_left
    assert_columns_preserved(result, documents, set())
    assert stage(spark, documents.limit(0), corpus).collect() == []


def test_packing_handles_edge_cases_and_empty_input(spark, corpus):
    documents = with_clashing_columns(
        create_documents_df(spark, [(*row, None) for row in edge_case_rows()])
    )
    pieces = corpus_pipeline.pack(spark, documents, corpus).selectExpr("inline(pieces)")
    assert pieces.filter("start = 0").count() == len(edge_case_rows())
    assert corpus_pipeline.pack(spark, documents.limit(0), corpus).collect() == []
