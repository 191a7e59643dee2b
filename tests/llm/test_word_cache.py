"""Tests that WordCache returns the same values as the function it wraps, regardless of cache size."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lobbygraph.llm.word_cache import WordCache


class ReversingEncoderSpy:
    """Encoder that reverses each word's bytes and records the requested words in ``asked``."""

    def __init__(self):
        self.asked = []

    def __call__(self, words):
        self.asked += words.to_pylist()
        return pa.array(
            [word.encode()[::-1] for word in words.to_pylist()], pa.binary()
        )


@pytest.mark.parametrize("string_type", [pa.string(), pa.large_string()])
@pytest.mark.parametrize(
    ("slots", "entry_bytes"),
    [(1, 1000), (3, 1000), (1024, 0), (1024, 60), (1024, 100_000)],
)
@settings(max_examples=30, deadline=None, database=None)
@given(
    calls=st.lists(st.lists(st.text("ab\0é語", max_size=10), max_size=12), max_size=6)
)
def test_values_are_independent_of_collisions_and_capacity(
    string_type, slots, entry_bytes, calls
):
    cache = WordCache(ReversingEncoderSpy(), slots, entry_bytes)
    for words in calls * 2:
        assert cache.values_of(pa.array(words, string_type)).to_pylist() == [
            word.encode()[::-1] for word in words
        ]


def test_cached_word_is_not_recomputed():
    encoder = ReversingEncoderSpy()
    cache = WordCache(encoder)
    cache.values_of(pa.array(["one", "two"]))
    cache.values_of(pa.array(["two", "", "three", "one"]))

    assert encoder.asked == ["", "one", "two", "three"]


def test_oversized_word_is_not_cached_and_does_not_block_other_entries():
    encoder = ReversingEncoderSpy()
    long_word = "x" * 10_000
    cache = WordCache(encoder, entry_bytes=1000)
    for word in (long_word, "short") * 2:
        cache.values_of(pa.array([word]))

    assert encoder.asked == ["", long_word, "short", long_word]
