"""Tests for near-duplicate detection: circulant MinHash, exact verification and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lobbygraph.llm import queries, queries_sql, verification
from lobbygraph.llm.components import connected_components
from lobbygraph.llm.minhash import CirculantMinHash, SimilarityRule, shingle_sets
from lobbygraph.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from lobbygraph.llm.overlaps import SetOverlapIndex
from tests.comparison import assert_same_rows, run_sql
from tests.llm.brute_force import near_duplicate_rows, shingles
from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_prose,
    canonicalize_rows,
    with_clashing_columns,
    replace_random_words,
)


def generate_near_duplicates(count: int) -> list[str]:
    """Generate texts by mutating earlier ones, so that only some pairs meet the similarity threshold."""
    rng = random.Random(0)
    texts = [generate_prose(0, 150)]
    while len(texts) < count:
        texts.append(
            replace_random_words(rng.choice(texts), rng.randrange(4), len(texts))
        )
    return texts


def test_hashing_shingles_preserves_intersection_sizes():
    long_word = "abcdefgh" * 40
    texts = [
        "",
        " \n",
        "a",
        "A\x0b",
        "a\0",
        "É b",
        "é b",
        "a b",
        "a b",
        "b a",
        "a b c d e f",
        "A\tB\nC\rD  E",
    ]
    texts += [
        "x " * 50,
        f"{long_word}x",
        f"{long_word}y",
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    hashed_sets = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts), 5)]
    reference_sets = [shingles(text) for text in texts]
    assert [[len(a & b) for a in hashed_sets] for b in hashed_sets] == [
        [len(a & b) for a in reference_sets] for b in reference_sets
    ]


def test_signature_agreement_approximates_jaccard_similarity():
    hasher = CirculantMinHash(SimilarityRule(bands=400))
    members = np.random.default_rng(0).integers(0, 2**64, 4000, np.uint64)
    agreement = np.mean(
        hasher.signature(members[:3000]) == hasher.signature(members[1000:])
    )
    assert agreement == pytest.approx(0.5, abs=0.04)
    assert SimilarityRule(percent=85).miss_chance < 1e-7


def test_overlap_index_returns_exact_intersection_sizes():
    rng = random.Random(0)
    sets = [
        {member for member in range(60) if rng.random() < member / 60}
        for _ in range(25)
    ]
    overlap_index = SetOverlapIndex([np.array(sorted(members)) for members in sets])
    assert [overlap_index.with_set(index).tolist() for index in range(25)] == [
        [len(a & b) for a in sets] for b in sets
    ]


def test_connected_components_on_shuffled_path_and_star_graphs(spark, any_limits):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path_nodes, path_nodes[1:])] + [
        (99, leaf) for leaf in range(50, 70)
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "node long, lower long")
    ).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 40)] + [
        (node, 50) for node in [*range(51, 70), 99]
    ]


@pytest.mark.parametrize("block_bytes", [10**7, 20_000])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_bytes):
    words = [f"w{index}" for index in range(104)]
    boundary_texts = [
        " ".join(words),
        " ".join(words[:89]),
        " ".join(words[16:]),
        "a b",
        "A  B",
        "a b c",
    ]
    rows = [
        *enumerate(generate_near_duplicates(120) + boundary_texts),
        *edge_case_rows(),
        (None, "a b"),
    ]
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    actual = near_duplicate_groups(
        documents_df, SimilarityRule(percent=85), block_bytes
    ).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(near_duplicate_rows(rows, 85))


@pytest.mark.parametrize("with_template", [True, False])
def test_row_replication_is_bounded_for_templated_pages(
    spark, monkeypatch, with_template
):
    template = generate_prose(0, 200)
    rows = list(
        enumerate(
            [replace_random_words(template, 4, seed) for seed in range(400)]
            + [template] * with_template
        )
    )
    original_spanning_links = verification.spanning_links
    row_counts = []

    def spy_spanning_links(tiled_df, rule):
        row_counts.append(tiled_df.count())
        return original_spanning_links(tiled_df, rule)

    monkeypatch.setattr(verification, "spanning_links", spy_spanning_links)
    rule = SimilarityRule(percent=80 if with_template else 89)
    actual = near_duplicate_groups(
        create_documents_df(spark, rows), rule, block_bytes=20_000
    ).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        near_duplicate_rows(rows, rule.percent)
    )
    assert sum(row_counts) < 8 * len(rows)


def test_deduplication_keeps_one_row_per_group(spark, any_limits):
    rows = [
        *enumerate(generate_near_duplicates(20) + [generate_prose(1, 50)] * 10),
        *edge_case_rows(),
    ]
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    expected = {
        row for row, result in zip(rows, near_duplicate_rows(rows, 80)) if result[-1]
    }
    assert canonicalize_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == canonicalize_rows(expected)
    assert_columns_preserved(deduplicated_df, documents_df, set())


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, any_data_dir):
    actual = queries.near_duplicates(spark, any_data_dir).toArrow()
    assert_same_rows(actual, run_sql(queries_sql.NEAR_DUPLICATES, any_data_dir))
