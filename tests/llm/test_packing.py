"""Tests for tokenisation, chunking and best-fit sequence packing."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lobbygraph.llm import queries
from lobbygraph.llm.packing import OpenSequences, pack_documents, place_pieces
from lobbygraph.llm.tables import load_table
from lobbygraph.llm.tokens import tokenize_and_chunk
from tests.llm.brute_force import best_fit_loads
from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_prose,
    canonicalize_rows,
    with_clashing_columns,
)
from tests.llm.token_ids import ids_of, restore_token_ids, tokenizer_file

EDGE_CASE_TEXT = (
    "It's  İstanbul ΟΔΟΣ é ́x a b\x1cc\x85d 12.5% <|endoftext|>x 日本語\r\n\x0bend "
)


def get_validated_loads(chunks) -> list[int]:
    loads = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == loads[chunk.sequence_id]
        loads[chunk.sequence_id] += chunk.length
    return sorted(loads.values())


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_segment_tree_finds_best_fit_sequence(window):
    lengths = random.Random(window).choices(range(1, window + 1), k=400)
    sequences = OpenSequences(window)
    loads = Counter()
    for length in sorted(lengths, reverse=True):
        sequence_id, offset = sequences.place(length)
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert sorted(loads.values()) == best_fit_loads(lengths, window)


def test_rejects_chunk_longer_than_window():
    with pytest.raises(ValueError, match="does not go into"):
        OpenSequences(8).place(9)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_tokenizer(spark, name):
    rows = [(1, EDGE_CASE_TEXT), *edge_case_rows()]
    chunks_df = tokenize_and_chunk(
        with_clashing_columns(create_documents_df(spark, rows)),
        tokenizer_file(name),
        2,
        256,
    )
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 256]),
            len(ids),
            ids[start : start + 256],
        )
        for (doc_id, _), ids in zip(rows, ids_of([text for _, text in rows], name))
        for start in range(0, len(ids), 256)
    ]
    actual = [
        (*chunk[:4], np.frombuffer(chunk.ids, "<u4").tolist())
        for chunk in chunks_df.collect()
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(expected)


@pytest.mark.parametrize("tokens_per_shard", [10**6, 500])
def test_packing_preserves_all_document_tokens(spark, tokens_per_shard):
    rows = [(doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(60)]
    sequences = pack_documents(
        create_documents_df(spark, rows), tokenizer_file(), 2, 100, 7, tokens_per_shard
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        assert len(sequence.input_ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 100
        )
        assert set(sequence.input_ids[sequence.n_tokens :]) <= {7}
    assert restore_token_ids(sequences) == dict(
        enumerate(ids_of([text for _, text in rows]))
    )


def test_single_shard_packing_matches_best_fit_reference(spark):
    documents_df = create_documents_df(
        spark, [(doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(60)]
    ).coalesce(1)
    sequences = pack_documents(documents_df, tokenizer_file(), 2, window=100).collect()
    lengths = [chunk.length for sequence in sequences for chunk in sequence.pieces]
    assert sorted(sequence.n_tokens for sequence in sequences) == best_fit_loads(
        lengths, 100
    )


def test_identical_chunks_are_distributed_across_shards(spark):
    chunks_df = with_clashing_columns(
        spark.range(900).selectExpr("7L AS doc_id")
    ).withColumn("length", lit(3))
    placed_df = place_pieces(chunks_df, window=9, pieces_per_shard=300)
    assert_columns_preserved(placed_df, chunks_df, {"length", "sequence_id", "offset"})
    actual = placed_df.collect()
    assert max(Counter(chunk.sequence_id % 3 for chunk in actual).values()) < 400
    assert len(actual) == 900 and len(get_validated_loads(actual)) <= 302


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            create_documents_df(spark, []), tokenizer_file(), 2, window=16
        ).collect()
        == []
    )


def test_packs_sample_corpus_with_low_padding_overhead(spark, data_dir):
    documents = load_table(spark, data_dir, "documents").collect()
    token_ids_by_doc = dict(
        zip([row.doc_id for row in documents], ids_of([row.text for row in documents]))
    )
    chunks = queries.packed_pieces(spark, data_dir).collect()
    for chunk in chunks:
        expected_ids = np.array(
            token_ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length],
            "<u4",
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(expected_ids.tobytes()),
            len(token_ids_by_doc[chunk.doc_id]),
        )
    loads = get_validated_loads(chunks)
    assert loads == best_fit_loads([chunk.length for chunk in chunks], queries.WINDOW)
    assert (
        sum(loads)
        == sum(map(len, token_ids_by_doc.values()))
        > 0.99 * queries.WINDOW * len(loads)
    )
