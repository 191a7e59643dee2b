"""Approximate passage matching: a q-gram filter over diagonal bands, followed by banded alignment.

Two strings within ``k`` edits of each other share at least ``w + 1 - q (k + 1)`` of the first string's
q-grams, where ``w`` is its length, and those lie on ``k + 1`` adjacent diagonals. Regions with fewer
shared q-grams are pruned with no false negatives (Rasmussen, Stoye and Myers, "Efficient q-Gram Filters
for Finding All Epsilon-Matches over a Given Length", 2006).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lobbygraph.llm.arrays import lengths_to_offsets, concat_ranges
from lobbygraph.llm.folding import fold_texts

HITS_AT_ONCE = 1 << 19
ALIGNMENTS_PER_BATCH = 1 << 12
ROWS_BETWEEN_CHECKS = 16
# The band and item position are packed into one integer key, so a single sort orders by both.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a passage of an item in a text. Lengths are in characters after folding.

    A text matches if it contains any ``window`` consecutive characters of the item (about thirteen words)
    with at most ``error_rate`` edits per character. A shorter item must match in full, with edits capped
    so that at least one q-gram stays intact. Items shorter than ``shortest_item`` allow no edits.

    A text also matches if it contains ``exact_words`` consecutive words of the item, or all words of a
    shorter item, exactly and on word boundaries, regardless of character length (see ``phrases``).
    """

    window: int = 80
    error_rate: float = 0.1
    q: int = 8
    shortest_item: int = 32
    exact_words: int = 13

    def __post_init__(self) -> None:
        if not (
            2 <= self.q <= self.shortest_item <= self.window and self.error_rate >= 0
        ):
            raise ValueError(
                "expected 2 <= q <= shortest_item <= window, and no negative error rate"
            )
        if self.exact_words < 1:
            raise ValueError("expected a positive number of exact words")
        if self.q * (int(self.window * self.error_rate) + 1) > self.window:
            raise ValueError(
                "so many edits could spoil every q-gram of a window; lower q or the error rate"
            )

    def edits_allowed(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(
            (lengths * self.error_rate).astype(np.int64), lengths // self.q - 1
        )


class QGramIndex:
    """Inverted index of q-gram positions in a set of items, used to find their passages in other texts."""

    def __init__(self, items: list[str], rule: MatchRule) -> None:
        self._rule = rule
        self._symbols, offsets, _ = fold_texts(items)
        lengths = np.maximum(np.diff(offsets) - 2, 0)
        is_indexed = lengths >= rule.shortest_item
        self._starts = offsets[:-1] + 1
        self._ends = offsets[:-1] + 1 + lengths
        self._windows = np.minimum(lengths, rule.window)
        self._needed = (
            self._windows + 1 - rule.q * (rule.edits_allowed(self._windows) + 1)
        )
        self._fewest_needed = int(self._needed[is_indexed].min(initial=rule.window))
        # Bands are two steps wide and overlap by one step, so every alignment fits within a single band.
        self._step = max(int(rule.window * rule.error_rate), 1)

        item_positions = concat_ranges(
            self._starts[is_indexed], lengths[is_indexed] - rule.q + 1
        )
        self._slot_bits = min(len(item_positions).bit_length() + 5, 23)
        slots = self._slots(self._symbols)[item_positions]
        self._places = item_positions[np.argsort(slots)]
        self._slot_bounds = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._slot_used = np.diff(self._slot_bounds) > 0

    def passages(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, text start, text end, min edits) per run of overlapping matched windows."""
        folded = fold_texts(texts)
        # Pad with non-matching symbols to keep every alignment within one text and every band in bounds.
        padding = 4 * self._step
        symbols = np.insert(folded.symbols, np.repeat(folded.bounds, padding), 0)
        match_batches = [
            matches
            for keys in self._candidates(symbols)
            for matches in self._verified(symbols, keys)
        ]
        if not match_batches:
            return
        item_ids, ends, edits = np.concatenate(match_batches, axis=1)
        text_starts = folded.bounds[:-1] + padding * np.arange(1, len(texts) + 1)
        text_ids = np.searchsorted(text_starts, ends - 1, "right") - 1
        ends = np.minimum(
            ends - padding * (text_ids + 1), folded.bounds[text_ids + 1] - 1
        )
        starts = np.maximum(ends - self._windows[item_ids], folded.bounds[text_ids] + 1)

        order = np.lexsort((ends, item_ids, text_ids))
        text_ids, item_ids, starts, ends, edits = (
            values[order] for values in (text_ids, item_ids, starts, ends, edits)
        )
        is_boundary = (
            (np.diff(text_ids) != 0)
            | (np.diff(item_ids) != 0)
            | (starts[1:] > ends[:-1])
        )
        first_idx = np.flatnonzero(np.append(True, is_boundary))
        last_idx = np.flatnonzero(np.append(is_boundary, True))
        yield from zip(
            text_ids[first_idx].tolist(),
            item_ids[first_idx].tolist(),
            folded.offsets_in_text(text_ids[first_idx], starts[first_idx]).tolist(),
            folded.offsets_in_text(text_ids[first_idx], ends[last_idx]).tolist(),
            np.minimum.reduceat(edits, first_idx).tolist(),
        )

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only add hits, so they cause no false negatives."""
        n_qgrams = max(len(symbols) - self._rule.q + 1, 0)
        hashes = np.zeros(n_qgrams, np.uint32)
        for offset in range(self._rule.q):
            hashes += symbols[offset : offset + n_qgrams]
            hashes *= 0x9E3779B1
        return hashes >> (32 - self._slot_bits)

    def _candidates(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidate window keys, looking up q-grams in overlapping chunks with a bounded number of hits."""
        slots = self._slots(symbols)
        text_positions = np.flatnonzero(self._slot_used.take(slots))
        slots = slots.take(text_positions)
        slot_starts = self._slot_bounds.take(slots)
        hit_counts = self._slot_bounds.take(slots + 1) - slot_starts
        hit_offsets = lengths_to_offsets(hit_counts)
        overlap = self._rule.window + self._step
        start = 0
        while start < len(text_positions):
            end = max(
                np.searchsorted(hit_offsets, hit_offsets[start] + HITS_AT_ONCE),
                start + overlap,
            )
            chunk = slice(start, end + overlap)
            item_positions = self._places.take(
                concat_ranges(slot_starts[chunk], hit_counts[chunk])
            )
            yield self._dense_windows(
                np.repeat(text_positions[chunk], hit_counts[chunk]), item_positions
            )
            start = end

    def _dense_windows(
        self, text_positions: np.ndarray, item_positions: np.ndarray
    ) -> np.ndarray:
        """Return the packed (band, start) key of every item window that meets the hit threshold in that band."""
        hit_keys = (
            (text_positions - item_positions) // self._step << POSITION_BITS
        ) + item_positions
        keys = np.sort(np.concatenate((hit_keys, hit_keys - (1 << POSITION_BITS))))
        lead_keys = keys[self._fewest_needed - 1 :]
        first_idx = np.flatnonzero(
            lead_keys - keys[: len(lead_keys)] <= self._rule.window - self._rule.q
        )

        item_ids = self._item_at(keys[first_idx])
        last_idx = first_idx + self._needed[item_ids] - 1
        in_bounds = last_idx < len(keys)
        first_keys = keys[first_idx[in_bounds]]
        last_keys = keys[last_idx[in_bounds]]
        item_ids = item_ids[in_bounds]
        bands = first_keys & ~POSITION_MASK
        window_lengths = self._windows[item_ids]
        min_keys = np.maximum(
            last_keys + self._rule.q - window_lengths, bands + self._starts[item_ids]
        )
        max_keys = np.minimum(first_keys, bands + self._ends[item_ids] - window_lengths)
        min_keys, max_keys = (
            min_keys[min_keys <= max_keys],
            max_keys[min_keys <= max_keys],
        )
        min_keys[1:] = np.maximum(min_keys[1:], max_keys[:-1] + 1)
        return concat_ranges(min_keys, max_keys + 1 - min_keys)

    def _item_at(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, keys & POSITION_MASK, "right") - 1

    def _verified(
        self, symbols: np.ndarray, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Align candidate windows and yield the matches as three rows: item index, end position and edit distance."""
        lengths = self._windows[self._item_at(candidates)]
        for length in np.unique(lengths):
            same_length_keys = candidates[lengths == length]
            for keys in np.array_split(
                same_length_keys, -(-len(same_length_keys) // ALIGNMENTS_PER_BATCH)
            ):
                item_starts = keys & POSITION_MASK
                text_starts = item_starts + (keys >> POSITION_BITS) * self._step
                match_idx, ends, edits = banded_alignments(
                    self._symbols,
                    item_starts,
                    length,
                    symbols,
                    text_starts,
                    2 * self._step,
                    self._rule.edits_allowed(length),
                )
                if len(match_idx):
                    yield np.stack((self._item_at(keys[match_idx]), ends, edits))


def banded_alignments(
    patterns: np.ndarray,
    pattern_starts: np.ndarray,
    length: int,
    text: np.ndarray,
    text_starts: np.ndarray,
    width: int,
    max_edits: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align a batch of patterns, each within a band of ``width`` diagonals beginning at its text start.

    Returns the indices, end positions in the text and edit distances of the patterns within ``max_edits``.
    """
    active_idx = np.arange(len(pattern_starts))
    costs = np.zeros((width, len(active_idx)), np.int16)
    for first_row in range(0, length, ROWS_BETWEEN_CHECKS):
        n_rows = min(ROWS_BETWEEN_CHECKS, length - first_row)
        pattern_block = patterns.take(
            pattern_starts[active_idx]
            + np.arange(first_row, first_row + n_rows)[:, None]
        )
        text_block = text.take(
            text_starts[active_idx]
            + np.arange(first_row, first_row + n_rows + width)[:, None],
            mode="clip",
        )
        for row in range(n_rows):
            deletion_costs = costs[1:] + 1
            costs += text_block[row : row + width] != pattern_block[row]
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            for power in range((width - 1).bit_length()):
                n_insertions = 1 << power
                np.minimum(
                    costs[n_insertions:],
                    costs[:-n_insertions] + n_insertions,
                    out=costs[n_insertions:],
                )
        within_limit = costs.min(axis=0) <= max_edits
        active_idx = active_idx[within_limit]
        costs = costs.compress(within_limit, axis=1)
        if not len(active_idx):
            break
    return (
        active_idx,
        text_starts[active_idx] + length + costs.argmin(axis=0),
        costs.min(axis=0),
    )
