"""Tokenize documents and split them into chunks that fit a context window."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lobbygraph.llm.arrays import (
    WorkerCache,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    release_free_memory,
    iter_batch_slices,
)
from lobbygraph.llm.documents import sanitize_text
from lobbygraph.llm.letter_runs import LetterRunTokenizer, splits_into_letter_runs
from lobbygraph.llm.word_cache import WordCache

CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
ID_TYPE = np.dtype("<u4")

TEXT_BYTES_PER_BATCH = 1 << 19
WORDS_PER_BATCH = 256


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_file: str, end_id: int, window: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into chunks of ``window`` tokens.

    A document's last chunk may be shorter. Each output row has the ``doc_id``, the chunk's ``start``
    offset and ``length``, the document's token count ``doc_tokens``, and the token ``ids`` as
    little-endian unsigned 32-bit integers. Null or empty text yields only ``end_id``. Rows are processed
    independently, regardless of ID, in time and memory linear in their length. No other columns are
    read or returned, and empty input produces empty output.

    ``tokenizer_file`` must be in the ``tokenizers`` library format. It is read on the driver and
    sent to the executors.
    """
    chunker = DocumentChunker(documents.sparkSession, tokenizer_file, end_id, window)
    return documents.select(*chunker.inputs()).mapInArrow(chunker.cut, CHUNK_SCHEMA)


class DocumentChunker:
    """Executor-side implementation of ``tokenize_and_chunk``."""

    def __init__(
        self, spark: SparkSession, tokenizer_file: str, end_id: int, window: int
    ) -> None:
        if window < 1:
            raise ValueError("the window must hold at least one token")
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self._encoder = WorkerCache(
            spark, TextEncoder, tokenizer_json, splits_into_letter_runs(tokenizer_json)
        )
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._window = window

    @staticmethod
    def inputs() -> list[Column]:
        return [col("doc_id").cast("long"), sanitize_text().alias("text")]

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, TEXT_BYTES_PER_BATCH):
            encoded_docs = [
                ids + self._end for ids in self._encoder.get().encode(batch["text"])
            ]
            release_free_memory()
            yield _build_chunk_batch(batch["doc_id"], encoded_docs, self._window)


def _build_chunk_batch(
    doc_ids: pa.Array, encoded_docs: list[bytes], window: int
) -> pa.RecordBatch:
    itemsize = ID_TYPE.itemsize
    token_counts = np.array([len(ids) // itemsize for ids in encoded_docs])
    chunk_counts = -(-token_counts // window)
    doc_indices = np.repeat(np.arange(len(encoded_docs)), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
    ids = [
        encoded_docs[i][start * itemsize : (start + window) * itemsize]
        for i, start in zip(doc_indices, starts)
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": np.minimum(token_counts[doc_indices] - starts, window),
            "doc_tokens": token_counts[doc_indices],
            "ids": pa.array(ids, pa.binary()),
        }
    )


class TextEncoder:
    """Tokenizer wrapper that caches token IDs per word when the tokenizer discards whitespace.

    Such tokenizers (word-level ones, for example) never emit a token that spans whitespace, so a text
    can be encoded word by word. Most words in a corpus repeat, which makes this several times faster.
    Other tokenizers encode full texts. Set ``by_letter_runs`` for a tokenizer that satisfies
    ``splits_into_letter_runs`` to also get cache hits regardless of case and trailing punctuation.
    """

    def __init__(self, tokenizer_json: str, by_letter_runs: bool = False) -> None:
        # Disable tokenizer parallelism because each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._runs = LetterRunTokenizer(self._tokenizer) if by_letter_runs else None
        self._cache = WordCache(self._of_new_words)
        probe = " One two,  three\n\nfour\t(5)\x0b\x0c\r\n"
        self._drops_white_space = self._whole([probe]) == [
            b"".join(self._whole(probe.split()))
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token IDs as packed bytes."""
        if not self._drops_white_space:
            return self._whole(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        vocab_token_ids = self._of_words(dict_encoded.dictionary).cast(
            pa.large_binary()
        )
        data, word_offsets = get_bytes_and_offsets(
            vocab_token_ids.take(dict_encoded.indices)
        )
        text_offsets = word_offsets[
            lengths_to_offsets(words.value_lengths().to_numpy())
        ]
        return [
            data[start:end].tobytes()
            for start, end in zip(text_offsets, text_offsets[1:])
        ]

    def _whole(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _of_words(self, words: pa.Array) -> pa.Array:
        if self._runs is None:
            return self._cache.values_of(words)
        parts = pa.concat_arrays(self._runs.parted(words)).dictionary_encode()
        ids = self._cache.values_of(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _of_new_words(self, words: pa.Array) -> pa.Array:
        if self._runs is None:
            return _encode_in_batches(self._as_one_text, words)
        is_run = self._runs.is_run(words)
        is_other = pc.invert(is_run)
        ids = pa.nulls(len(words), pa.binary())
        ids = pc.replace_with_mask(
            ids, is_run, _encode_in_batches(self._runs.ids_of, words.filter(is_run))
        )
        return pc.replace_with_mask(
            ids, is_other, _encode_in_batches(self._as_one_text, words.filter(is_other))
        )

    def _as_one_text(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-word offsets, encoding the words as one string to avoid per-call overhead."""
        encoding = self._tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        token_starts = [start for start, _ in encoding.offsets]
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        return np.array(encoding.ids, ID_TYPE), np.searchsorted(
            token_starts, word_starts
        )


def _encode_in_batches(
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], words: pa.Array
) -> pa.Array:
    """Return each word's token IDs as packed bytes. ``encode`` maps a batch of words to IDs and per-word offsets."""
    encoded_words = []
    for batch_start in range(0, len(words), WORDS_PER_BATCH):
        ids, offsets = encode(words.slice(batch_start, WORDS_PER_BATCH))
        data = ids.astype(ID_TYPE).tobytes()
        encoded_words += [
            data[start:end]
            for start, end in pairwise((offsets * ID_TYPE.itemsize).tolist())
        ]
    return pa.array(encoded_words, pa.binary())
