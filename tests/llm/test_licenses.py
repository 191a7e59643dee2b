"""Tests for license detection."""

import random
import re

import pytest

from lobbygraph.llm import queries
from lobbygraph.llm.license_templates import NOTICES, Template
from lobbygraph.llm.licenses import build_rare_word_postings, scan_licenses
from lobbygraph.llm.tables import load_table
from tests.llm.brute_force import base_license_row, find_license_notices
from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_prose,
    canonicalize_rows,
    with_clashing_columns,
)

LABELS = {
    "MIT license": "mit",
    "mit-LICENSE; apache_license\nmit mit license license": "apache,mit",
    "admit license, mit licenses, mit élicense, mit license, MİT license, general license": "",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "the GNU General Public License as published by the Free Software Foundation, either version 3": "gpl,gpl-3.0",
    f"GNU General Public License {generate_prose(1, 40)} version 2": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are forbidden": "",
    f"{generate_prose(2, 20_000)} Licensed under CC BY-NC 4.0. All rights reserved": "all-rights-reserved,cc-by-nc",
    "MIT license " * 50_000: "mit",
}


def test_labels_require_all_key_phrases_near_expected_positions(spark, tmp_path):
    rows = [*enumerate(LABELS), *edge_case_rows()]
    with_clashing_columns(create_documents_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.license_labels(spark, str(tmp_path)).collect()
    assert canonicalize_rows(row[:6] for row in actual) == canonicalize_rows(
        base_license_row(*row) for row in rows
    )
    expected = dict(enumerate(LABELS.values()))
    assert all(
        row.labels == expected.get(row.doc_id, "")
        and (0 < row.score <= 1) == bool(row.labels)
        for row in actual
    )


def test_labels_for_mutated_notices_match_brute_force(spark):
    rows = []
    for seed in range(300):
        rng = random.Random(seed)
        words = [
            word
            for notice in rng.sample(NOTICES, 2)
            for word in [*notice.words, *["filler"] * 60]
        ]
        for _ in range(seed % 12):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["other"] * rng.randrange(2)
        rows.append((seed, " ".join(words)))
    actual = (
        scan_licenses(create_documents_df(spark, rows), NOTICES)
        .orderBy("doc_id")
        .collect()
    )
    expected = [find_license_notices(text.split(), NOTICES) for _, text in rows]
    assert [{match.label for match in row.licenses} for row in actual] == expected
    assert {0, 1, 2} <= set(map(len, expected))


def test_each_notice_matches_its_own_text_with_maximum_score(spark):
    rows = [
        (doc_id, f"one two {notice.wording} three")
        for doc_id, notice in enumerate(NOTICES)
    ]
    for row in scan_licenses(create_documents_df(spark, rows), NOTICES).collect():
        notice = NOTICES[row.doc_id]
        expected = (
            2 + notice.key_phrases[0][0],
            row.doc_id,
            notice.label,
            min(1, len(notice.words) / 5),
        )
        assert expected in row.licenses


def test_indexes_only_rarest_key_phrase_words():
    templates = [
        Template("a", "unusual {{the red fox law}}"),
        Template("b", "{{the blue owl law}}"),
    ]
    assert build_rare_word_postings(templates) == {
        "red": [(0, 2)],
        "fox": [(0, 3)],
        "blue": [(1, 1)],
        "owl": [(1, 2)],
    }


def test_missing_optional_words_lower_the_score(spark):
    documents_df = with_clashing_columns(
        create_documents_df(spark, [(1, "use freely, worK"), (2, "use freely, worK")])
    )
    scanned_df = scan_licenses(
        documents_df,
        [Template("own", "you may {{use freely}} this {{work}} at will", slack=1)],
    )
    assert [row.licenses for row in scanned_df.collect()] == [
        [(0, 0, "own", 3 / 8)],
        [],
    ]
    assert_columns_preserved(scanned_df, documents_df, {"n_words", "licenses"})


def test_accepts_empty_input_and_rejects_empty_key_phrase(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no words"):
        Template("blank", "some {{...}} words")


def test_scans_sample_corpus_without_python_udfs_or_shuffles(spark, data_dir):
    result_df = queries.license_labels(spark, data_dir)
    expected = [
        base_license_row(row.doc_id, row.text)
        for row in load_table(spark, data_dir, "documents").collect()
    ]
    assert canonicalize_rows(
        row[:6] for row in result_df.collect()
    ) == canonicalize_rows(expected)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
