"""Tests for deduplicating lines, paragraphs and passages."""

import textwrap
import unicodedata

from pyspark.sql.functions import col

from lobbygraph.llm import queries
from lobbygraph.llm.repeated_lines import remove_repeated_lines
from lobbygraph.llm.tables import load_table
from lobbygraph.llm.text_units import KINDS, UnitExtractor
from tests.llm.brute_force import (
    folded,
    lines_and_sentence_runs,
    remove_spans,
    normalize_tokens,
    word_windows,
)
from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_prose,
    canonicalize_rows,
    with_clashing_columns,
)

EVERY_LINE = UnitExtractor(min_chars=1, inner_passages=False)


def deduplicate_texts(spark, texts, *args):
    result = remove_repeated_lines(
        create_documents_df(spark, list(enumerate(texts))), *args
    )
    return [row.text for row in result.orderBy("doc_id").collect()]


def test_keeps_first_occurrence_of_duplicate_lines(spark):
    texts = [
        "Größe zählt.\nalone\ngrösse,  ZÄHLT\r\n\n---",
        "---\nﬁrst\nGröße zählt",
        "first\nlast",
    ]
    assert deduplicate_texts(spark, texts, EVERY_LINE) == [
        "Größe zählt.\nalone\n\n---",
        "---\nﬁrst\n",
        "last",
    ]
    latest_first = deduplicate_texts(spark, texts, EVERY_LINE, -col("doc_id"))
    assert latest_first == ["alone\n\n---", "---\nGröße zählt", "first\nlast"]


def test_lines_with_different_symbols_or_operators_are_distinct(spark):
    lines = [
        "balance = -100",
        "balance = +100",
        "balance = 100",
        "x < y",
        "x > y",
        "x != y",
        "x = y",
        "5 €",
        "5 £",
    ]
    assert deduplicate_texts(spark, [*lines, "Balance=-100!", "(x<y)"], EVERY_LINE) == [
        *lines,
        "",
        "",
    ]


def test_removed_spans_report_unit_kind(spark):
    line = "All rights reserved"
    sentences = generate_prose(0, 24)
    passage = folded(generate_prose(1, 50))
    texts = [
        f"{line}\n{generate_prose(seed, 8)} {sentences} {generate_prose(-seed - 5, 8)}\n{passage}"
        for seed in (2, 3)
    ]
    first, second = (
        remove_repeated_lines(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert first.removed == [] and tuple(span.kind for span in second.removed) == KINDS


def test_paragraph_mode_compares_whole_paragraphs(spark):
    texts = ["one\ntwo\n\nthree", "one\nthree\n \none two\n\nfour"]
    assert deduplicate_texts(spark, texts, UnitExtractor("paragraph", 1, False)) == [
        texts[0],
        "one\nthree\n \nfour",
    ]


def test_removes_inline_duplicate_passage_and_keeps_short_lines(spark):
    passage = generate_prose(0, 56)
    texts = [
        f"Read more\n{generate_prose(seed, 20)[:-1]} {passage} {generate_prose(seed + 2, 3)}"
        for seed in (1, 2)
    ]
    assert deduplicate_texts(spark, texts) == [
        texts[0],
        texts[1].replace(f"{passage} ", ""),
    ]


def test_removes_fifty_word_duplicates_across_sentence_and_line_boundaries(
    spark, any_limits
):
    words = folded(generate_prose(0, 900, "de")).split()
    texts = [" ".join(words)]
    expected = [" ".join(words)]
    for i, length in enumerate([49, 50, 51, 54, 64, 76, 99], 1):
        passage = " ".join(words[100 * i :][:length])
        if i % 2:
            passage = unicodedata.normalize("NFD", textwrap.fill(passage.upper(), 40))
        prefix = generate_prose(i, 11, "ru")[:-1]
        suffix = generate_prose(i + 10, 13)
        texts.append(f"{prefix} {passage} {suffix}")
        expected.append(f"{prefix} {suffix}" if length >= 50 else texts[-1])
    assert deduplicate_texts(spark, [*texts, "tick tock " * 40]) == [
        *expected,
        "tick tock ",
    ]


def test_deduplicates_three_word_lines_individually_and_shorter_lines_in_blocks(spark):
    listing = "\n".join(f"item {i}" for i in range(10, 30))
    texts = [
        f"All rights reserved\n{listing}",
        f"Stock\n{listing}\nEnd\nAll rights reserved.",
    ]
    assert deduplicate_texts(spark, texts) == [texts[0], "Stock\n\nEnd\n"]


def test_query_removes_all_duplicate_lines(spark, data_dir):
    removed_spans = {
        row.doc_id: row.removed
        for row in queries.repeated_lines(spark, data_dir).collect()
    }
    seen, duplicate_count, removed_count = set(), 0, 0
    for row in load_table(spark, data_dir, "documents").orderBy("doc_id").collect():
        offset = 0
        for line in row.text.encode().splitlines(keepends=True):
            tokens = normalize_tokens(line.decode())
            if tokens and tokens in seen:
                duplicate_count += 1
                removed_count += any(
                    start <= offset and offset + len(line) <= end
                    for start, end, _ in removed_spans[row.doc_id]
                )
            seen.add(tokens)
            offset += len(line)
    assert removed_count == duplicate_count > 0


def test_handles_edge_cases_and_many_duplicates(spark, any_limits):
    duplicates = [(doc_id, generate_prose(1, 40)) for doc_id in [*range(10), None]]
    documents = with_clashing_columns(
        create_documents_df(spark, duplicates + edge_case_rows())
    )
    result = remove_repeated_lines(documents)
    expected = [
        duplicates[0],
        *[(doc_id, "") for doc_id, _ in duplicates[1:]],
        *edge_case_rows(),
    ]
    assert canonicalize_rows(
        result.select("doc_id", "text").collect()
    ) == canonicalize_rows(expected)
    assert_columns_preserved(result, documents, {"removed"})


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_texts(spark, []) == []


def test_line_deduplication_matches_brute_force_on_sample_corpus(spark, data_dir):
    documents = load_table(spark, data_dir, "documents")
    seen, expected = set(), []
    for row in documents.orderBy("doc_id").collect():
        deduplicated_text = ""
        for line in row.text.splitlines(keepends=True):
            tokens = normalize_tokens(line)
            deduplicated_text += "" if tokens and tokens in seen else line
            seen.add(tokens)
        expected.append((row.doc_id, deduplicated_text))
    actual = remove_repeated_lines(documents, EVERY_LINE).select("doc_id", "text")
    assert canonicalize_rows(actual.collect()) == canonicalize_rows(expected)


def test_query_removes_duplicate_units_and_reports_spans(spark, any_data_dir):
    results_by_id = {
        row.doc_id: row for row in queries.repeated_lines(spark, any_data_dir).collect()
    }
    seen, ids_with_duplicate_passages = set(), set()
    for row in load_table(spark, any_data_dir, "documents").orderBy("doc_id").collect():
        original, result, duplicate_offsets = (
            (row.text or "").encode(),
            results_by_id[row.doc_id],
            set(),
        )
        units = [*lines_and_sentence_runs(original, 100), *word_windows(original, 50)]
        for tokens, start, end in sorted(units, key=lambda unit: unit[1]):
            duplicate_offsets.update(range(start, end) if tokens in seen else ())
            if tokens in seen and (isinstance(tokens, tuple) or len(tokens) >= 100):
                ids_with_duplicate_passages.add(row.doc_id)
            seen.add(tokens)
        spans = [(span.start, span.end) for span in result.removed]
        assert {
            offset for start, end in spans for offset in range(start, end)
        } == duplicate_offsets
        assert (result.n_removed, (result.text or "").encode()) == (
            len(duplicate_offsets),
            remove_spans(original, spans),
        )
    assert 0 < len(ids_with_duplicate_passages) < len(results_by_id) / 3
    assert (
        set()
        < {doc_id for doc_id, row in results_by_id.items() if row.n_passage_bytes}
        <= ids_with_duplicate_passages
    )
