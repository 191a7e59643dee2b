"""Tests for benchmark contamination detection. The benchmark items and the typos in their copies are synthetic."""

import random

import pytest

from lobbygraph.llm import qgrams, queries
from lobbygraph.llm.decontamination import drop_contaminated, find_leaks
from lobbygraph.llm.qgrams import MatchRule, QGramIndex
from lobbygraph.llm.tables import load_table
from tests.llm.brute_force import min_substring_edit_distance, folded
from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_prose,
    canonicalize_rows,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    (1, generate_prose(1, 30)),
    (2, generate_prose(2, 30, "ru")),
    (3, "Yes."),
    (4, None),
    (1, generate_prose(1, 30)),
    (None, generate_prose(5, 30)),
]


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "b", "c"])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [qgrams.HITS_AT_ONCE, 1])
@pytest.mark.parametrize("seed", range(3))
def test_qgram_filter_and_alignment_match_brute_force(seed, hits_at_once, monkeypatch):
    monkeypatch.setattr(qgrams, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(seed)
    rule = MatchRule(window=20, error_rate=0.15, q=4, shortest_item=10)

    def generate_text(length: int) -> str:
        return "".join(rng.choices("abcd ", k=length))

    items = [generate_text(length) for length in (5, 14, 24, 30)]
    texts = [
        generate_text(rng.randrange(9))
        + add_typos(rng.choice(items[1:]), rng.randrange(9), rng)
        for _ in range(60)
    ]
    expected = {}
    for item_index, pattern in enumerate(map(folded, items)):
        length = min(len(pattern), rule.window)
        windows = [
            pattern[start : start + length]
            for start in range(len(pattern) - length + 1)
        ]
        for text_index, text in enumerate(texts):
            edits = min(
                min_substring_edit_distance(window, f" {folded(text)} ")
                for window in windows
            )
            if length >= rule.shortest_item and edits <= min(
                int(0.15 * length), length // 4 - 1
            ):
                expected[text_index, item_index] = edits
    passages = sorted(
        QGramIndex(items, rule).passages(texts), key=lambda passage: -passage[-1]
    )
    assert {
        (text_index, item_index): edits
        for text_index, item_index, _, _, edits in passages
    } == expected
    assert 10 < len(expected) < 55


def test_matches_do_not_cross_text_boundaries():
    item = generate_prose(1, 30)[:90]
    assert list(QGramIndex([item], MatchRule()).passages([item[:45], item[45:]])) == []


def test_rejects_rule_that_allows_filter_false_negatives():
    with pytest.raises(ValueError, match="spoil every q-gram"):
        MatchRule(error_rate=0.2)


@pytest.mark.parametrize("block_characters", [10**6, 200])
def test_finds_leaks_despite_case_spacing_and_typos(spark, block_characters):
    prefix = f"{generate_prose(10, 20)}\n\n"
    first_item = BENCHMARK_ITEMS[0][1]
    second_item = BENCHMARK_ITEMS[1][1]
    rows = [
        (1, f"{prefix}{first_item} {generate_prose(11, 20)}"),
        (2, second_item.upper().replace(" ", "!!  ")),
        (3, add_typos(first_item, 12, random.Random(0))),
        (
            4,
            f"{generate_prose(12, 20)} {first_item[60:160]} {generate_prose(13, 20_000)} {second_item}",
        ),
        (5, f"{generate_prose(14, 20)} {first_item[:50]} Yes."),
        (6, BENCHMARK_ITEMS[-1][1]),
        *edge_case_rows(),
    ]
    actual = find_leaks(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
        MatchRule(),
        block_characters,
    ).collect()
    leaks = {row.doc_id: row.leaks for row in actual if row.leaks}
    assert len(actual) == len(rows)
    item_ids_by_doc = {
        doc_id: [leak.item_id for leak in doc_leaks]
        for doc_id, doc_leaks in leaks.items()
    }
    assert item_ids_by_doc == {1: [1], 2: [2], 3: [1], 4: [1, 2], 5: [3], 6: [None]}
    assert (leaks[1][0].start, leaks[1][0].end, leaks[1][0].edits) == (
        len(prefix),
        len(prefix + first_item) - 1,
        0,
    )


def test_short_items_and_short_13_grams_match_on_word_boundaries(spark):
    excerpt = "if a cat is on a mat and a dog is in bed"
    items = [
        (1, "Who wrote Emma?"),
        (2, f"{generate_prose(1, 20)} {excerpt} {generate_prose(2, 20)}"),
        (3, "?"),
    ]
    texts = [
        "So: WHO wrote  Emma?",
        f"Now {excerpt}.",
        "Who wrote Emmanuel?",
        excerpt[3:],
        "Who wrote",
        "Emma",
        "?",
    ]
    actual = find_leaks(
        create_documents_df(spark, list(enumerate(texts))).coalesce(1),
        create_benchmark_df(spark, items),
    ).collect()
    leaks = {row.doc_id: list(map(tuple, row.leaks)) for row in actual if row.leaks}
    assert leaks == {0: [(1, 4, 19, 0)], 1: [(2, 4, 4 + len(excerpt), 0)]}


def test_only_contaminated_rows_are_dropped(spark, any_limits):
    documents = with_clashing_columns(
        create_documents_df(
            spark,
            [(doc_id, BENCHMARK_ITEMS[0][1]) for doc_id in range(9)] + edge_case_rows(),
        )
    )
    clean_df = drop_contaminated(
        documents, with_clashing_columns(create_benchmark_df(spark, BENCHMARK_ITEMS))
    )
    assert canonicalize_rows(
        clean_df.select("doc_id", "text").collect()
    ) == canonicalize_rows(edge_case_rows())
    assert_columns_preserved(clean_df, documents, set())


def test_empty_tables_return_no_leaks(spark):
    assert (
        find_leaks(
            create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            create_documents_df(spark, BENCHMARK_ITEMS[:1]),
            create_benchmark_df(spark, []),
        )
        .first()
        .leaks
        == []
    )
    assert (
        find_leaks(
            create_documents_df(spark, BENCHMARK_ITEMS[:1]),
            create_benchmark_df(spark, BENCHMARK_ITEMS[2:4]),
        )
        .first()
        .leaks
        == []
    )


def test_flags_sample_documents_that_quote_benchmark(spark, data_dir):
    items = [
        folded(row.text) for row in load_table(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: folded(row.text)
        for row in load_table(spark, data_dir, "documents").collect()
    }
    excerpts = [excerpt for item in items for excerpt in (item[:80], item[-80:])]
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(excerpt in text for excerpt in excerpts)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, data_dir).collect()
        if row.contaminated
    }
    assert flagged_ids == expected_ids != set()
