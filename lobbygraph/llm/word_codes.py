"""Encode each word as a fixed-width code so that length-based searches count words instead of bytes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, size, when

from lobbygraph.llm.arrays import (
    get_bytes_and_offsets,
    is_whitespace,
    to_list_array,
    iter_batch_slices,
    iter_text_slices,
    span_hashes,
    to_struct_array,
    find_true_runs,
)
from lobbygraph.llm.documents import nondeterministic_udf
from lobbygraph.llm.spans import SPANS

# Two distinct words collide about 1 in 64,000 times, which makes a matched passage appear one word longer.
SYMBOLS_PER_WORD = 2
MAX_SYMBOL = 0xFD


def encode_words(text_col: str = "text") -> Column:
    """Encode each word in a binary text column as the leading bytes of its hash."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoded = []
        for words in map(_Words, iter_text_slices(texts)):
            hashes = (
                span_hashes(words.data, words.starts, words.ends)
                .view(np.uint8)
                .reshape(-1, 8)
            )
            symbols = np.minimum(hashes[:, :SYMBOLS_PER_WORD], MAX_SYMBOL).tobytes()
            encoded += [
                symbols[start:end]
                for start, end in pairwise((words.firsts * SYMBOLS_PER_WORD).tolist())
            ]
        return pa.array(encoded, pa.binary())

    return nondeterministic_udf(encode_batch, "binary")(text_col)


def to_byte_spans(text_bytes: Column, spans: Column) -> Column:
    """Map spans of encoded text to the original byte ranges of the words they fully cover.

    Only texts with at least one span are sent to the Python worker.
    """

    def convert_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts.fill_null(b""), "spans": span_lists})
        return pa.concat_arrays(
            [
                _Words(chunk["text"]).located(chunk["spans"])
                for chunk in iter_batch_slices([batch])
            ]
        )

    return arrow_udf(convert_spans, SPANS)(when(size(spans) > 0, text_bytes), spans)


class _Words:
    """Word offsets for a batch of texts, concatenated with a space after each.

    ``firsts`` holds the index of each text's first word.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(texts)
        self.data = np.insert(data, offsets[1:], ord(" "))
        self._bounds = offsets + np.arange(len(offsets))
        self.starts, self.ends = find_true_runs(~is_whitespace(self.data))
        self.firsts = np.searchsorted(self.starts, self._bounds)

    def located(self, span_lists: pa.Array) -> pa.Array:
        counts, (starts, ends) = span_lists.value_lengths().to_numpy(), map(
            np.asarray, span_lists.flatten().flatten()
        )
        word_offsets = np.repeat(self.firsts[:-1], counts)
        byte_offsets = np.repeat(self._bounds[:-1], counts)
        start = self.starts[word_offsets - (-starts // SYMBOLS_PER_WORD)] - byte_offsets
        end = self.ends[word_offsets + ends // SYMBOLS_PER_WORD - 1] - byte_offsets
        return to_list_array(
            to_struct_array(start=start.astype(np.int32), end=end.astype(np.int32)),
            counts,
        )
