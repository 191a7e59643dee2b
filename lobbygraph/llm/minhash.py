"""Word shingling and circulant MinHash signatures.

Based on Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022): an initial
permutation randomizes the set, and circular shifts of a second permutation produce all signature values.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from lobbygraph.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    get_bytes_and_offsets,
    mix64,
    concat_ranges,
    run_starts,
    iter_text_slices,
)

UNIVERSE_BITS = 22
SHINGLES_PER_BATCH = 1024
GOLDEN_RATIO = 0x9E3779B97F4A7C15
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class SimilarityRule:
    """MinHash LSH settings. Texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    Two texts are a candidate pair if their signatures match in any of ``bands`` bands of ``rows`` values.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 28
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "expected a percentage above 0, and at least one word, band and row"
            )

    @property
    def miss_chance(self) -> float:
        """False negative probability for a pair exactly at the similarity threshold."""
        return (1 - (self.percent / 100) ** self.rows) ** self.bands


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingles of each text as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words yields a single shingle, and a text without words yields none.
    """
    for batch in iter_text_slices(texts):
        word_hashes, offsets = _word_hashes(batch)
        shingles = _rolling_hashes(word_hashes, shingle_words)
        for start, end in zip(offsets, offsets[1:]):
            if end - start >= shingle_words:
                sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
                yield sorted_shingles[run_starts(sorted_shingles)]
            else:
                yield _rolling_hashes(word_hashes[start:end], max(end - start, 1))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, list[int]]:
    """Hash every word in 8-byte chunks, and return the word hashes and each text's offsets into them."""
    data, text_offsets = get_bytes_and_offsets(texts)
    data = np.insert(data, text_offsets, ord(" "))
    data |= ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(np.zeros_like(starts), chunk_counts) << 3
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks = sliding_uint64(data)[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ] & LOW_BYTE_MASKS.take(remaining, mode="clip")
    chunk_hashes = mix64(mix64(chunks) + remaining.view(np.uint64))
    hashes = np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])
    return (
        hashes,
        np.searchsorted(starts, text_offsets + np.arange(len(text_offsets))).tolist(),
    )


def _rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN_RATIO + values[offset : offset + num_windows]
    return mix64(hashes)


class CirculantMinHash:
    """C-MinHash, where signature value ``k`` is the minimum of ``second[(first[x] + k) % size]`` over a set."""

    def __init__(self, rule: SimilarityRule) -> None:
        self._rule = rule
        rng = np.random.default_rng(rule.seed)
        size = 1 << UNIVERSE_BITS
        self._first, second = (
            rng.permutation(np.arange(size, dtype=np.uint32)) for _ in range(2)
        )
        # All shifts of an element are contiguous, so they can be read in one lookup instead of computed.
        num_hashes = rule.bands * rule.rows
        self._shifts = sliding_window_view(
            np.concatenate((second, second[: num_hashes - 1])), num_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set."""
        permuted = self._first[shingles >> (64 - UNIVERSE_BITS)]
        batches = (
            permuted[start : start + SHINGLES_PER_BATCH]
            for start in range(0, len(permuted), SHINGLES_PER_BATCH)
        )
        return np.minimum.reduce([self._shifts[batch].min(axis=0) for batch in batches])

    def buckets(self, signatures: list[np.ndarray]) -> np.ndarray:
        """Compute each signature's LSH bucket keys by hashing each band's index and values."""
        bands = np.array(signatures, np.uint32).reshape(
            -1, self._rule.bands, self._rule.rows
        )
        keys = mix64(np.arange(1, self._rule.bands + 1, dtype=np.uint64))
        for row in range(self._rule.rows):
            keys = mix64(keys + bands[:, :, row])
        return keys.view(np.int64)
