"""Convert texts to code point arrays with case, punctuation and whitespace normalised."""

import unicodedata
from typing import NamedTuple

import numpy as np

from lobbygraph.llm.arrays import lengths_to_offsets

SPACE = ord(" ")


def _fold_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else SPACE
    )


BMP_FOLD_TABLE = np.array(
    [_fold_code_point(code_point) for code_point in range(1 << 16)], np.uint16
)


class FoldedTexts(NamedTuple):
    """Concatenated normalised texts. Each text starts with a space, and each word is followed by one."""

    symbols: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    def offsets_in_text(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Map positions in ``symbols`` to character offsets in the original texts."""
        return self.origins[positions] - self.origins[self.bounds[text_indices]] - 1


def fold_texts(texts: list[str]) -> FoldedTexts:
    """Lowercase the texts, keeping letters, marks and digits and collapsing each run of other characters to a space.

    Characters outside the Basic Multilingual Plane are rare and are left unchanged.
    """
    code_points = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32)
    symbols = np.where(
        code_points < len(BMP_FOLD_TABLE),
        BMP_FOLD_TABLE.take(code_points, mode="clip"),
        code_points,
    )
    text_offsets = lengths_to_offsets([len(text) + 2 for text in texts])
    in_word = symbols != SPACE
    keep_mask = in_word.copy()
    keep_mask[1:] |= in_word[:-1]
    keep_mask[text_offsets[:-1]] = True
    source_indices = np.flatnonzero(keep_mask)
    return FoldedTexts(
        symbols.take(source_indices),
        np.searchsorted(source_indices, text_offsets),
        source_indices,
    )
