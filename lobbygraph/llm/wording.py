"""Vectorized tokenization of a batch of UTF-8 texts into word hashes and word and symbol byte offsets."""

import unicodedata

import numpy as np
import pyarrow as pa

from lobbygraph.llm.arrays import (
    get_bytes_and_offsets,
    concat_ranges,
    span_hashes,
    find_true_runs,
)

OTHER, LETTER, SIGN = range(3)
NEWLINE = ord("\n")


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)[0]
    return (
        LETTER
        if category in "LMN"
        else SIGN if category == "S" or character in "%&*/" else OTHER
    )


# The last entry is the fallback for the rare code points outside the Basic Multilingual Plane.
CLASSES = np.array(
    [*(_classify_character(chr(code_point)) for code_point in range(1 << 16)), LETTER],
    np.uint8,
)


class TokenizedTexts:
    """A batch of tokenized texts, concatenated in ``data`` with two newlines after each text.

    A word is a run of letters, marks and digits, delimited by the byte offsets in ``starts`` and ``ends``.
    ``hashes`` and ``lengths`` (in characters) are computed after NFKC normalization and case folding.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(texts)
        self.data = np.insert(data, np.repeat(offsets[1:], 2), NEWLINE)
        self.text_starts = offsets[:-1] + 2 * np.arange(len(texts))
        self.text_ends = self.text_starts + np.diff(offsets)

        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self._classes = np.frombuffer(
            bytearray(self.data).translate(CLASSES[:256].tobytes()), np.uint8
        )
        self._classes[non_ascii] = CLASSES.take(code_points, mode="clip")[
            np.cumsum(self.data[non_ascii] >= 0xC0) - 1
        ]
        self.starts, self.ends = find_true_runs(self._classes == LETTER)
        self.first_words = np.searchsorted(
            self.starts, np.append(self.text_starts, len(self.data))
        )

        self.hashes = span_hashes(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.starts, self.ends
        )
        self.lengths = self.ends - self.starts
        has_non_ascii = np.zeros(len(self.starts), bool)
        has_non_ascii[
            np.searchsorted(
                self.ends, non_ascii[self._classes[non_ascii] == LETTER], "right"
            )
        ] = True
        self._normalise(np.flatnonzero(has_non_ascii))

    def signs(self) -> np.ndarray:
        """Return byte offsets of symbols and operators, excluding a hyphen after a word and ``!`` outside ``!=``."""
        is_symbol = self._classes == SIGN
        hyphens, exclamation_marks = (
            np.flatnonzero(self.data == ord(character)) for character in "-!"
        )
        is_symbol[hyphens] = self._classes[hyphens - 1] != LETTER
        is_symbol[exclamation_marks] = self.data[exclamation_marks + 1] == ord("=")
        return np.flatnonzero(is_symbol)

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte offset."""
        return np.searchsorted(self.text_starts, offsets, "right") - 1

    def _normalise(self, indices: np.ndarray) -> None:
        """Recompute the hashes and lengths of the words at ``indices`` from their normalized form.

        Words are processed in one newline-delimited batch, since normalization can add spaces but never newlines.
        """
        batch = self.data[
            concat_ranges(self.starts[indices], self.lengths[indices] + 1)
        ]
        batch[np.cumsum(self.lengths[indices] + 1) - 1] = NEWLINE
        normalized = np.frombuffer(
            unicodedata.normalize("NFKC", batch.tobytes().decode()).casefold().encode(),
            np.uint8,
        )
        self.hashes[indices] = span_hashes(
            normalized, *find_true_runs(normalized != NEWLINE)
        )
        self.lengths[indices] = (
            np.diff(
                np.flatnonzero(normalized[normalized & 0xC0 != 0x80] == NEWLINE),
                prepend=-1,
            )
            - 1
        )
