"""Extract phrases from a slice of documents: word n-grams that do not cross punctuation or line breaks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lobbygraph.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_offsets,
    get_bytes_and_offsets,
    mix64,
    span_hashes,
    find_true_runs,
)

# Clause delimiters, and delimiters that only separate words.
CLAUSE_ENDS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
END, BLANK = CLAUSE_ENDS[0], BLANKS[0]
# Lowercase A-Z and map each of the two delimiter classes to a single byte.
NORMALISATION_TABLE = bytes(
    END if byte in CLAUSE_ENDS else BLANK if byte in BLANKS else byte
    for byte in range(256)
).lower()


class Clauses:
    """A batch of texts tokenised into words, in order. ``owners`` holds the text index of each word."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(texts)
        self._data = np.frombuffer(
            np.insert(data, offsets[1:], END).tobytes().translate(NORMALISATION_TABLE),
            np.uint8,
        )
        self._in_word = (self._data != END) & (self._data != BLANK)
        self._starts, self._ends = find_true_runs(self._in_word)
        word_offsets = np.searchsorted(self._starts, offsets + np.arange(len(offsets)))
        self.owners = np.repeat(np.arange(len(texts)), np.diff(word_offsets))

    def phrases(
        self, seeds: np.ndarray, max_length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1 to ``max_length``, yield every phrase's first word index and hash, seeded per text."""
        clause_ends = np.searchsorted(self._starts, np.flatnonzero(self._data == END))
        starts = np.arange(len(self._starts))
        remaining_words = (
            np.repeat(clause_ends, np.diff(clause_ends, prepend=0)) - starts
        )
        word_hashes = span_hashes(self._data, self._starts, self._ends)
        hashes = seeds.take(self.owners)
        for offset in range(max_length):
            valid_indices = np.flatnonzero(remaining_words > offset)
            starts = starts.take(valid_indices)
            remaining_words = remaining_words.take(valid_indices)
            hashes = mix64(
                hashes.take(valid_indices) * GOLDEN_RATIO
                + word_hashes.take(starts + offset)
            )
            yield starts, hashes

    def words(self) -> pa.Array:
        offsets = pa.py_buffer(
            lengths_to_offsets(self._ends - self._starts).astype(np.int32)
        )
        return pa.StringArray.from_buffers(
            len(self._starts), offsets, pa.py_buffer(self._data[self._in_word])
        )


def build_phrases(words: pa.Array, starts: np.ndarray, length: int) -> pa.Array:
    """Build a space-separated phrase of ``length`` words from each index in ``starts``."""
    return pc.binary_join_element_wise(
        *(words.take(starts + offset) for offset in range(length)), " "
    )
