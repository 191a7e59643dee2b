"""Tests for sharded frequent phrase mining and collocation extraction."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from lobbygraph.llm import collocations, queries, queries_sql
from lobbygraph.llm.collocations import (
    CollocationRule,
    find_collocations,
    top_collocations,
)
from lobbygraph.llm.frequent_phrases import (
    COUNT_SCHEMA,
    frequent_phrases,
    find_locally_frequent_keys,
    plan_shards,
)
from lobbygraph.llm.key_filter import build_bloom_filter
from tests.comparison import assert_same_rows, run_sql
from tests.llm.brute_force import collocation_rows
from tests.llm.samples import edge_case_rows, canonicalize_rows, with_clashing_columns

FRAGMENTS = [
    "New York ",
    "new\tyork CITY ",
    "É é ",
    "a ",
    "a a ",
    "b\N{NO-BREAK SPACE}c ",
    "it's ",
    " ",
    *".,;:!?\n\x0b\r",
]
CORPUS = [
    (
        seed % 50,
        "".join(random.Random(seed).choices(FRAGMENTS, [4] * 8 + [1] * 9, k=seed % 30)),
        lang,
    )
    for seed in range(150)
    for lang in [("en", "en", "de", None, "und")[seed % 5]]
]


def create_documents_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(3)
    )


def test_collocations_match_brute_force(spark, any_limits):
    rows = (
        CORPUS
        + [(*row, "xx") for row in edge_case_rows()]
        + [(7, "only ever just so", "en")] * 25
    )
    actual = find_collocations(
        create_documents_df(spark, rows), CollocationRule(25, 4, 80)
    ).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        collocation_rows(rows, 25, 4, 80)
    )
    assert {row.phrase for row in actual if "ever" in row.phrase} == {
        "only ever just so"
    }


def test_counts_are_independent_of_cell_size_and_bloom_filter_saturation(spark):
    documents = create_documents_df(spark, CORPUS)
    low_memory_counts = frequent_phrases(
        documents, 36, 5, cell_bytes=100, filter_bytes=8
    )
    assert (
        canonicalize_rows(low_memory_counts.collect())
        == canonicalize_rows(frequent_phrases(documents, 36, 5).collect())
        != []
    )


def test_shards_are_mined_with_proportional_min_support(spark):
    rows = (
        [(0, "aa")] * 30
        + [(0, "bb")] * 29
        + [(0, "cc")] * 16
        + [(1, "aa")] * 6
        + [(1, "bb")] * 9
        + [(1, "dd")] * 10
    )
    texts = spark.createDataFrame(rows, "shard long, text string").withColumn(
        "seed", lit(0).cast("long")
    )
    shard_plan = plan_shards(texts, min_count=40, longest=2, cell_bytes=100)
    assert (
        shard_plan.supports == (30, 10)
        and find_locally_frequent_keys(texts, shard_plan).distinct().count() == 2
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(4000).select(xxhash64("id").alias("key"))
    all_keys = keys_df.toArrow()["key"].to_numpy()
    might_contain = build_bloom_filter(keys_df.filter("key % 3 = 0")).may_hold(
        all_keys.view(np.uint64)
    )
    assert (
        might_contain[all_keys % 3 == 0].all()
        and might_contain[all_keys % 3 != 0].mean() < 0.02
    )


def test_scores_are_exact_beyond_64_bits_and_ties_break_deterministically(
    spark, monkeypatch
):
    total_words, large_count = 3 * 10**15, 10**15 + 1
    counts = {
        "": total_words,
        "x": large_count,
        "é": large_count,
        "z": large_count,
        "x é": large_count - 1,
        "x z": large_count - 1,
        "é z": large_count - 2,
        "x é z": 10**15 - 9,
    }
    counts_df = spark.createDataFrame(
        [
            ("en", len(phrase.split()), phrase, count)
            for phrase, count in counts.items()
        ],
        COUNT_SCHEMA,
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    ranked = top_collocations(find_collocations(counts_df), 4).orderBy("rank").collect()
    assert [(row.phrase, row.score) for row in ranked] == [
        (phrase, 2999) for phrase in ("x z", "x é", "é z", "x é z")
    ]
    assert (ranked[-1].left_count, ranked[-1].right_count) == (
        large_count,
        large_count - 2,
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, " .", "en")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        top_collocations(
            find_collocations(create_documents_df(spark, rows)), 2000
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, any_data_dir):
    actual = queries.collocations(spark, any_data_dir).toArrow()
    assert actual.num_rows > 0
    assert_same_rows(actual, run_sql(queries_sql.COLLOCATIONS, any_data_dir))
