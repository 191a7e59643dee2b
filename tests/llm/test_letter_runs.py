"""Tests that the letter-run fast path produces the same IDs as the tokenizer while encoding fewer words."""

import json
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from lobbygraph.llm import tokens
from lobbygraph.llm.letter_runs import splits_into_letter_runs
from lobbygraph.llm.word_cache import WordCache
from tests.llm.token_ids import tokenizer_file

# Includes letters with special lowercase mappings, plus combining marks and jamo that compose with the preceding character during normalisation.
CHARACTERS = "aEsßẞİıΣςяЙǅʼ日각̸́;K\xa0\x1c\x85\0 \n.'<=_7"
FRAGMENTS = [*CHARACTERS, "'re", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def definition():
    return Path(tokenizer_file()).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def assert_same_ids(definition):
    encoder = tokens.TextEncoder(definition, by_letter_runs=True)
    tokenizer = Tokenizer.from_str(definition)

    def assert_matches_tokenizer(texts, string_type):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts, string_type))
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    return assert_matches_tokenizer


@pytest.mark.parametrize("string_type", [pa.string(), pa.large_string()])
@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join),
        min_size=1,
        max_size=12,
    )
)
def test_ids_match_tokenizer_for_edge_case_words(assert_same_ids, string_type, texts):
    assert_same_ids(texts, string_type)


def test_ids_match_tokenizer_for_each_character_in_any_position(assert_same_ids):
    assert_same_ids(
        [f"{c} {c}{c}. {c}ab Ab{c} a{c}B a.{c} {c}'s" for c in map(chr, range(0x600))],
        pa.string(),
    )


def test_word_is_encoded_once_regardless_of_case_and_punctuation(spark, monkeypatch):
    encoded_words = []

    def create_spy_cache(compute):
        return WordCache(
            lambda words: encoded_words.extend(words.to_pylist()) or compute(words)
        )

    chunker = tokens.DocumentChunker(spark, tokenizer_file(), end_id=2, window=4096)
    monkeypatch.setattr(tokens, "WordCache", create_spy_cache)
    text = " ".join(
        word + suffix
        for word in ("über", "Über", "ÜBER")
        for suffix in ("", *string.punctuation)
    )
    list(chunker.cut([pa.record_batch({"doc_id": [1], "text": [text]})]))
    assert sorted(encoded_words) == sorted(["", "über", *string.punctuation])


def test_fast_path_is_disabled_for_unsupported_tokenizers(definition):
    assert splits_into_letter_runs(definition)
    assert not splits_into_letter_runs(
        Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    assert not splits_into_letter_runs(
        json.dumps(json.loads(definition) | {"normalizer": {"type": "NFC"}})
    )
    for token in (AddedToken("e.g."), AddedToken("<br>", single_word=True)):
        extended_tokenizer = Tokenizer.from_str(definition)
        extended_tokenizer.add_tokens([token])
        assert not splits_into_letter_runs(extended_tokenizer.to_str())
