"""Text units for duplicate detection: lines or paragraphs, sentence sequences, and sliding word windows.

A window's routing key is the minimum hash of its n-grams of half the window length (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003), so equal windows have the same key. Adjacent windows that select the same n-gram
form a *segment*. That n-gram is at a different offset in each window, so a segment has no duplicate windows.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from lobbygraph.llm.arrays import (
    lengths_to_offsets,
    is_whitespace,
    to_list_array,
    concat_ranges,
    to_struct_array,
    find_true_runs,
)
from lobbygraph.llm.minimizers import extend_hashes, winnow
from lobbygraph.llm.wording import TokenizedTexts

KINDS = ("line", "sentences", "passage")
LINE, SENTENCES, PASSAGE = range(len(KINDS))
# The high and low halves of the unit's digest, its byte span in the text, and its index in KINDS.
UNIT = np.dtype(
    [
        ("high", np.int64),
        ("low", np.int64),
        ("start", np.int32),
        ("end", np.int32),
        ("kind", np.int8),
    ]
)
UNITS = "array<struct<high:long,low:long,start:int,end:int,kind:byte>>"

# Each pattern matches a unit and its trailing line breaks; the capture group is the unit alone.
BLOCKS = {
    "line": re.compile(rb"([^\n]+)\n?"),
    "paragraph": re.compile(rb"(\S[^\n]*+(?:\n[^\S\n]*+\S[^\n]*+)*+)\s*+"),
}
SENTENCE_ENDS = (re.compile(rb"[.!?][^\w\s.!?]{0,3}\s+"), re.compile("。".encode()))


@dataclass(frozen=True)
class UnitExtractor:
    """Extracts the units to compare: each ``line`` or ``paragraph``, plus sentences and passages with ``inner_passages``.

    Units match if their words and signs match, ignoring case, Unicode form, spacing and other
    punctuation. A line or paragraph needs at least ``min_words`` words, or ``min_chars`` characters
    counting words and the spaces between them. A sentence sequence starts at any sentence and takes the fewest
    sentences that reach ``min_chars``. It can cross line breaks, so short lines can reach that length together.
    A passage is any ``window_words`` consecutive words, regardless of start position or separators.
    """

    block: str = "line"
    min_chars: int = 100
    inner_passages: bool = True
    min_words: int = 3
    window_words: int = 50

    def __post_init__(self) -> None:
        if (
            self.block not in BLOCKS
            or min(self.min_chars, self.min_words, self.window_words) < 1
        ):
            raise ValueError(f"expected one of {sorted(BLOCKS)} and positive lengths")

    def of(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``UNITS``. Windows are represented by segments, with the routing key in ``high``."""
        tokenized = TokenizedTexts(texts)
        units = [_hash_spans(tokenized, *spans) for spans in self._places(tokenized)]
        return _group_units_by_text(
            tokenized,
            [*units, self._segments(tokenized)] if self.inner_passages else units,
        )

    def windows_in(self, texts: pa.Array, segments: pa.Array) -> pa.Array:
        """Expand each text's ``segments`` into ``UNITS`` for their individual windows."""
        tokenized = TokenizedTexts(texts)
        text_offsets = np.repeat(tokenized.text_starts, segments.value_lengths())
        starts, ends = (
            offsets.to_numpy() + text_offsets
            for offsets in segments.flatten().flatten()
        )
        start_words = np.searchsorted(tokenized.starts, starts)
        end_words = np.searchsorted(tokenized.ends, ends, "right")
        start_words = concat_ranges(
            start_words, end_words - start_words - self.window_words + 1
        )
        return _group_units_by_text(
            tokenized,
            [_of_words(tokenized, start_words, start_words + self.window_words)],
        )

    def _places(
        self, tokenized: TokenizedTexts
    ) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """Return (starts, ends, kind) for line units and for sentence sequences that do not coincide with one."""
        raw_bytes = tokenized.data.tobytes()
        cumulative_chars = lengths_to_offsets(tokenized.lengths + 1)
        blocks = [
            (*match.span(1), match.end())
            for match in BLOCKS[self.block].finditer(raw_bytes)
        ]
        block_offsets = np.array(blocks, np.int64).reshape(-1, 3)
        start_words, end_words = np.searchsorted(
            tokenized.starts, block_offsets[:, :2]
        ).T
        is_long_enough = (end_words - start_words >= self.min_words) | (
            cumulative_chars[end_words] - cumulative_chars[start_words] > self.min_chars
        )
        line_spans = (
            block_offsets[is_long_enough, 0],
            block_offsets[is_long_enough, 2],
            LINE,
        )
        if not self.inner_passages:
            return [line_spans]

        line_end_words = np.zeros(len(cumulative_chars), np.int64)
        line_end_words[start_words[is_long_enough]] = end_words[is_long_enough]
        sentence_ends = np.array(
            [
                match.end()
                for pattern in SENTENCE_ENDS
                for match in pattern.finditer(raw_bytes)
            ],
            np.int64,
        )
        boundaries = np.sort(np.append(block_offsets[:, :2], sentence_ends))
        boundary_words = np.searchsorted(tokenized.starts, boundaries)
        start_indices = np.flatnonzero(np.diff(boundary_words))
        end_indices = np.searchsorted(
            cumulative_chars[boundary_words],
            cumulative_chars[boundary_words[start_indices]] + self.min_chars,
            "right",
        )
        start_indices = start_indices[end_indices < len(boundaries)]
        end_indices = end_indices[end_indices < len(boundaries)]
        is_valid = tokenized.owners(boundaries[start_indices]) == tokenized.owners(
            boundaries[end_indices]
        )
        is_valid &= (
            line_end_words[boundary_words[start_indices]] != boundary_words[end_indices]
        )
        return [
            line_spans,
            (
                boundaries[start_indices[is_valid]],
                boundaries[end_indices[is_valid]],
                SENTENCES,
            ),
        ]

    def _segments(self, tokenized: TokenizedTexts) -> np.ndarray:
        ngram_size = (self.window_words + 1) // 2
        ngram_hashes = extend_hashes(tokenized.hashes, 1, ngram_size)
        start_words, end_words, minimizer_indices = winnow(
            ngram_hashes, tokenized.first_words, self.window_words, ngram_size
        )
        segments = _of_words(tokenized, start_words, end_words)
        segments["high"] = ngram_hashes[minimizer_indices].view(np.int64)
        return segments


def _hash_spans(
    tokenized: TokenizedTexts, starts: np.ndarray, ends: np.ndarray, kind: int
) -> np.ndarray:
    """Build a unit for each byte span by hashing the words and signs it contains."""
    sign_offsets = tokenized.signs()
    tokens = np.insert(
        tokenized.hashes,
        np.searchsorted(tokenized.starts, sign_offsets),
        tokenized.data[sign_offsets],
    )
    start_tokens, end_tokens = (
        np.searchsorted(tokenized.starts, offsets)
        + np.searchsorted(sign_offsets, offsets)
        for offsets in (starts, ends)
    )
    return _build_hashed_units(tokens, start_tokens, end_tokens, starts, ends, kind)


def _of_words(
    tokenized: TokenizedTexts, start_words: np.ndarray, end_words: np.ndarray
) -> np.ndarray:
    """Build a passage unit for each word range. Its byte span includes trailing punctuation, spaces and tabs."""
    data = tokenized.data
    whitespace_offsets = np.flatnonzero(is_whitespace(data))
    ends = whitespace_offsets[
        np.searchsorted(whitespace_offsets, tokenized.ends[end_words - 1])
    ]
    is_blank = (data == ord(" ")) | (data == ord("\t"))
    _, blank_run_ends = find_true_runs(is_blank)
    ends[is_blank[ends]] = blank_run_ends[
        np.searchsorted(blank_run_ends, ends[is_blank[ends]], "right")
    ]
    ends = np.minimum(ends, np.append(tokenized.starts, len(data))[end_words])
    return _build_hashed_units(
        tokenized.hashes,
        start_words,
        end_words,
        tokenized.starts[start_words],
        ends,
        PASSAGE,
    )


def _build_hashed_units(
    hashes: np.ndarray,
    start_tokens: np.ndarray,
    end_tokens: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    kind: int,
) -> np.ndarray:
    """Hash token ranges into units. Passages use a separate seed so a window-length line is not its own duplicate."""
    view, seed = hashes.data, int(kind == PASSAGE)
    digests = [
        xxhash.xxh3_128_digest(view[start:end], seed)
        for start, end in zip(start_tokens.tolist(), end_tokens.tolist())
    ]
    units = np.empty(len(digests), UNIT)
    units["high"], units["low"] = (
        np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    )
    units["start"], units["end"], units["kind"] = starts, ends, kind
    return units


def _group_units_by_text(
    tokenized: TokenizedTexts, unit_arrays: list[np.ndarray]
) -> pa.Array:
    """Group units by text and make their offsets relative to that text."""
    units = np.concatenate(unit_arrays, dtype=UNIT)
    units = units[np.argsort(units["start"])]
    text_indices = tokenized.owners(units["start"])
    units["start"] -= tokenized.text_starts[text_indices]
    units["end"] = (
        np.minimum(units["end"], tokenized.text_ends[text_indices])
        - tokenized.text_starts[text_indices]
    )
    structs = to_struct_array(**{name: units[name].copy() for name in UNIT.names})
    return to_list_array(
        structs, np.bincount(text_indices, minlength=len(tokenized.text_starts))
    )
