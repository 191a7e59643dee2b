"""Tests for the column-wise Burrows-Wheeler transform, minimizer-based window routing and substring deduplication."""

import hashlib
import random
import re
import textwrap
from collections import Counter, defaultdict
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from lobbygraph.llm import bwt, minimizers, queries, repeated_strings
from lobbygraph.llm.arrays import get_bytes_and_offsets
from lobbygraph.llm.repeated_strings import remove_repeated_strings
from lobbygraph.llm.tables import load_table
from tests.llm.brute_force import remove_spans, repeated_spans
from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_prose,
    canonicalize_rows,
    with_clashing_columns,
)


def assert_equals_brute_force(result, rows, length):
    texts = [(text or "").encode() for _, text in rows]
    spans = repeated_spans(texts, length)
    expected = [
        (doc_id, doc_spans, remove_spans(text, doc_spans))
        for (doc_id, _), text, doc_spans in zip(rows, texts, spans)
    ]
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result.collect()
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(expected)


@pytest.mark.parametrize("columns_per_pass", [1, 5, 100])
@pytest.mark.parametrize("alphabet", ["a", "ab", "abcdé\0"])
def test_bwt_matches_naive_suffix_sort(alphabet, columns_per_pass, monkeypatch):
    monkeypatch.setattr(bwt, "COLUMNS_PER_PASS", columns_per_pass)
    rng = random.Random(alphabet)
    strings = [
        "".join(rng.choices(alphabet, k=rng.randrange(25))).encode() for _ in range(30)
    ] + [b""]
    suffixes = sorted(
        (text[offset:], i, offset)
        for i, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    data, offsets = get_bytes_and_offsets(pa.array(strings))
    actual = bwt.build_transform(data, offsets)

    assert actual.bwt.tolist() == [
        strings[i][offset - 1] + 1 if offset else 0 for _, i, offset in suffixes
    ]
    assert actual.lcp.tolist() == [0] + [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    by_position = sorted(
        (i, offset, rank) for rank, (suffix, i, offset) in enumerate(suffixes) if suffix
    )
    assert bwt.inverse_suffix_array(actual.bwt, offsets).tolist() == [
        rank for _, _, rank in by_position
    ]


@pytest.mark.parametrize("anchor", [8, 13, 20])
def test_each_window_is_in_one_segment_and_duplicates_share_a_route(
    anchor, monkeypatch
):
    monkeypatch.setattr(minimizers, "WINDOWS_AT_ONCE", 100)
    texts = [
        text.encode()
        for text in (
            generate_prose(0, 40) + "ab" * 60,
            "ab" * 10,
            generate_prose(1, 9) + generate_prose(0, 40),
            "c" * 21,
        )
    ]
    text_indices, segments = minimizers.split_into_segments(
        *get_bytes_and_offsets(pa.array(texts)), 20, anchor
    )
    routes, starts = defaultdict(set), []
    for text_index, route, start, end, may_repeat in zip(text_indices, *segments):
        windows = [
            texts[text_index][offset : offset + 20] for offset in range(start, end - 19)
        ]
        assert end - start < 40 and (may_repeat or len(set(windows)) == len(windows))
        starts += [(text_index, offset) for offset in range(start, end - 19)]
        for window in windows:
            routes[window].add(route)
    assert starts == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 19)
    ]
    assert {len(window_routes) for window_routes in routes.values()} == {1}


def assert_one_collection_equals_brute_force(texts, window, anchor):
    text_indices, segments = minimizers.split_into_segments(
        *get_bytes_and_offsets(pa.array(texts)), window, anchor
    )
    segment_texts = pa.array(
        [
            texts[i][start:end]
            for i, start, end in zip(text_indices, segments.start, segments.end)
        ]
    )
    actual = [
        (text_indices[segment_index], offset)
        for segment_index, start, end in zip(
            *repeated_strings._find_repeated_spans(
                segment_texts, segments.route, window, anchor
            )
        )
        for offset in segments.start[segment_index] + np.arange(start, end - window + 1)
    ]
    windows = {
        (i, offset): text[offset : offset + window]
        for i, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    }
    counts = Counter(windows.values())
    assert actual == [
        position for position, text in windows.items() if counts[text] > 1
    ]


@pytest.mark.parametrize(
    ("window", "anchor"), [(8, 8), (16, 8), (40, 20), (40, 38), (102, 51)]
)
@pytest.mark.parametrize("alphabet", ["ab", "01abé\0"])
def test_repeated_windows_in_collection_match_brute_force(alphabet, window, anchor):
    rng = random.Random(f"{alphabet}{window}")
    blocks = [
        "".join(rng.choices(alphabet, k=rng.randint(1, window))) for _ in range(25)
    ]
    texts = [
        "".join(block * rng.choice([1, 1, 1, 5]) for block in rng.choices(blocks, k=9))
        for _ in range(60)
    ]
    assert_one_collection_equals_brute_force(
        [text.ljust(window).encode() for text in texts], window, anchor
    )


@pytest.mark.parametrize(("shared_bytes", "most_sorted"), [(300, 0), (420, 200)])
def test_sorts_only_symbols_needed_to_detect_duplicates(
    shared_bytes, most_sorted, monkeypatch
):
    input_sizes = []

    def build_transform_spy(data, offsets):
        input_sizes.append(len(data))
        return bwt.build_transform(data, offsets)

    monkeypatch.setattr(repeated_strings, "build_transform", build_transform_spy)
    # A segment split at a batch boundary would look like two segments that share a minimizer.
    monkeypatch.setattr(minimizers, "WINDOWS_AT_ONCE", 1 << 19)
    texts = [
        f"{generate_prose(n, 90)}{generate_prose(100 + n // 2, 90)[:shared_bytes]}{generate_prose(200 + n, 90)}".encode()
        for n in range(40)
    ]
    assert_one_collection_equals_brute_force(texts, 400, 200)
    assert sum(input_sizes) <= most_sorted * len(texts)


def test_keeps_shared_substrings_shorter_than_window(spark):
    rows = [
        (
            n,
            f"{generate_prose(n, 90)}{generate_prose(100 + n // 2, 90)[:350]}{generate_prose(200 + n, 90)}",
        )
        for n in range(20)
    ]
    assert_equals_brute_force(
        remove_repeated_strings(create_documents_df(spark, rows)), rows, 400
    )


def test_removes_exactly_the_repeated_bytes(spark, any_limits):
    shared = generate_prose(1, 200)
    texts = [
        f"<{shared[:400]}>",
        f"[{shared[:400]}]",
        f"({shared[500:899]})",
        f"|{shared[500:899]}|",
        "a" * 400,
        "b" * 401,
        f"{generate_prose(2, 70)} between {generate_prose(2, 70)}",
        f"é{generate_prose(3, 60, 'ru')}é",
        f"©{generate_prose(3, 60, 'ru')}è",
        generate_prose(4, 80),
        generate_prose(4, 80)[:300],
        generate_prose(4, 80)[300:],
        "so on, " * 3000,
        "short",
        "short",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    documents = with_clashing_columns(create_documents_df(spark, rows))
    result = remove_repeated_strings(documents)
    assert_equals_brute_force(result, rows, 400)
    assert_columns_preserved(result, documents, {"removed", "kept"})


def test_splitting_skewed_routes_preserves_results(spark):
    shared = generate_prose(0, 20)
    rows = [
        (
            seed,
            generate_prose(seed, 9)
            + shared[seed % 7 : 55 + seed % 30]
            + generate_prose(-seed, 9),
        )
        for seed in range(1, 90)
    ]
    result = remove_repeated_strings(
        create_documents_df(spark, rows), length=60, strings_per_collection=1
    )
    assert_equals_brute_force(result, rows, 60)


def test_repeated_passage_below_byte_threshold_is_reported_but_not_removed(
    spark, any_limits
):
    passage = " ".join(f"é{i}" for i in range(51))
    short_passage = " ".join(f"b{i}" for i in range(50))
    rows = [
        (1, f"One {passage} {short_passage}"),
        (2, f"Two, {textwrap.fill(passage)} so {short_passage}"),
        *edge_case_rows()[:6],
    ]
    documents = with_clashing_columns(create_documents_df(spark, rows))
    result = remove_repeated_strings(documents, passage_words=51)
    actual = {
        row.doc_id: list(map(tuple, row.passages))
        for row in result.collect()
        if row.passages or row.removed
    }
    assert actual == {
        doc_id: [(start, start + len(passage.encode()))]
        for doc_id, start in ((1, 4), (2, 5))
    }
    assert_columns_preserved(result, documents, {"removed", "kept", "passages"})


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_strings(
            create_documents_df(spark, []), passage_words=51
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, any_data_dir):
    texts = {
        row.doc_id: (row.text or "").encode()
        for row in load_table(spark, any_data_dir, "documents").collect()
    }
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for (doc_id, text), spans in zip(
            texts.items(), repeated_spans(list(texts.values()), 400)
        )
        for deduplicated in [remove_spans(text, spans)]
    ]
    actual = queries.repeated_strings(spark, any_data_dir).collect()
    assert canonicalize_rows(row[:5] for row in actual) == canonicalize_rows(expected)

    words = {doc_id: tuple(text.split()) for doc_id, text in texts.items()}
    windows = {
        doc_id: [hash(doc_words[i : i + 51]) for i in range(len(doc_words) - 50)]
        for doc_id, doc_words in words.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    for row in actual:
        word_offsets = (
            word.start() for word in re.finditer(rb"\S+", texts[row.doc_id])
        )
        starts = [
            start
            for window, start in zip(windows[row.doc_id], word_offsets)
            if counts[window] > 1
        ]
        assert row.has_repeated_passage == bool(starts) and {
            passage.start for passage in row.passages
        } <= set(starts)
        assert all(
            any(span_start <= start < span_end for span_start, span_end in row.passages)
            for start in starts
        )
