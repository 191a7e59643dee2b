"""Exact word n-gram matching for quotations too short for fuzzy matching."""

from collections.abc import Iterator

import numpy as np
import xxhash

from lobbygraph.llm.arrays import concat_ranges
from lobbygraph.llm.folding import SPACE, FoldedTexts, fold_texts

SLOT_BITS = 20


class PhraseIndex:
    """Index of all ``width``-word n-grams in a set of items. Shorter items are indexed whole."""

    def __init__(self, items: list[str], width: int) -> None:
        folded = fold_texts(items)
        self._words, space_offsets = _hash_words(folded)
        self._bounds = np.searchsorted(space_offsets, folded.bounds)
        word_counts = np.diff(self._bounds) - 1
        self._tables = {}
        for size, hashes in _phrase_hashes(self._words, width):
            item_mask = np.minimum(word_counts, width) == size
            if item_mask.any():
                positions = concat_ranges(
                    self._bounds[:-1][item_mask], word_counts[item_mask] - size + 1
                )
                positions = positions[np.argsort(hashes[positions])]
                occupied_slots = np.zeros(1 << SLOT_BITS, bool)
                occupied_slots[hashes[positions] >> (64 - SLOT_BITS)] = True
                self._tables[size] = occupied_slots, hashes[positions], positions

    def passages(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield each match's text index, item index, start and end offsets in the text, and edit distance (always 0)."""
        folded = fold_texts(texts)
        word_hashes, space_offsets = _hash_words(folded)
        for size, hashes in _phrase_hashes(word_hashes, max(self._tables, default=0)):
            if size not in self._tables:
                continue
            occupied_slots, indexed_hashes, positions = self._tables[size]
            candidates = np.flatnonzero(occupied_slots[hashes >> (64 - SLOT_BITS)])
            lower, upper = (
                np.searchsorted(indexed_hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            candidates, positions = (
                np.repeat(candidates, upper - lower),
                positions[concat_ranges(lower, upper - lower)],
            )
            is_match = np.all(
                [
                    word_hashes[candidates + i] == self._words[positions + i]
                    for i in range(size)
                ],
                axis=0,
            )
            starts = space_offsets[candidates[is_match]] + 1
            ends = space_offsets[candidates[is_match] + size]
            text_indices = np.searchsorted(folded.bounds, starts, "right") - 1
            yield from zip(
                text_indices.tolist(),
                (
                    np.searchsorted(self._bounds, positions[is_match], "right") - 1
                ).tolist(),
                folded.offsets_in_text(text_indices, starts).tolist(),
                folded.offsets_in_text(text_indices, ends).tolist(),
                [0] * len(text_indices),
            )


def _hash_words(folded: FoldedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes and the offsets of the surrounding spaces. An empty word separates adjacent texts."""
    words = folded.symbols.tobytes().decode("utf-32-le").encode().split(b" ")[1:-1]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return hashes, np.flatnonzero(folded.symbols == SPACE)


def _phrase_hashes(
    word_hashes: np.ndarray, max_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size up to ``max_size`` with the hashes of the n-grams starting at each word."""
    hashes = word_hashes
    for size in range(1, max_size + 1):
        yield size, hashes
        hashes = hashes[:-1] * 0x9E3779B97F4A7C15 + word_hashes[size:]
