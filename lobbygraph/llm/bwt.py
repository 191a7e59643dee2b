"""Build the Burrows-Wheeler transform (BWT) and LCP array of a string collection, column by column.

Based on Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation Sequencing
Datasets" (2012). The strings are right-aligned. Step ``j`` inserts each string's suffix of length
``j``, represented by its preceding symbol, then computes the row of the next longer suffix and its
longest common prefix (LCP) with the adjacent rows.

The columns and partial arrays are stored in task-local spill files, which are only read and written
sequentially. Copying the arrays for every column would dominate the runtime, so the rows of several
columns are buffered and flushed in one pass.
"""

import os
from tempfile import TemporaryFile
from typing import BinaryIO, NamedTuple

import numpy as np

# Symbols are encoded as byte + 1, which is safe because UTF-8 never uses 0xFF. 0 marks string boundaries.
END_MARKER = 0
LCP_DTYPE = np.uint16
MAX_LCP = np.iinfo(LCP_DTYPE).max
COLUMNS_PER_PASS = 20


class BwtArrays(NamedTuple):
    """One row per suffix, in sorted order: its preceding symbol and its LCP with the previous row.

    The empty suffixes come first, in input string order. Ties are broken by the same order.
    """

    bwt: np.ndarray
    lcp: np.ndarray


class _Insertions(NamedTuple):
    """Suffixes to insert, sorted by ``rows``, and their LCPs with the rows above and below."""

    rows: np.ndarray
    strings: np.ndarray
    above: np.ndarray
    below: np.ndarray


class _RowBuffer(NamedTuple):
    """Sorted rows not yet flushed to disk. ``stored`` is the number of stored rows that precede each."""

    stored: np.ndarray
    symbols: np.ndarray
    above: np.ndarray
    below: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return self.stored + np.arange(len(self.stored))


def build_transform(data: np.ndarray, offsets: np.ndarray) -> BwtArrays:
    """Build the BWT and LCP arrays of the strings delimited by ``offsets`` in the UTF-8 bytes ``data``."""
    num_strings = len(offsets) - 1
    max_length = int(np.diff(offsets).max())
    if max_length >= MAX_LCP or data.max(initial=0) == 0xFF:
        raise ValueError(f"the strings must be UTF-8 and shorter than {MAX_LCP} bytes")
    with _open_spill_file() as columns_file, _open_spill_file() as arrays_file:
        for length in range(max_length + 1):
            columns_file.write(_preceding_symbols(data, offsets, length))
        columns_file.seek(0)

        pending = _Insertions(
            np.arange(num_strings),
            np.arange(num_strings),
            *np.zeros((2, num_strings), LCP_DTYPE),
        )
        while column_batch := columns_file.read(COLUMNS_PER_PASS * num_strings):
            builder = _IncrementalBwt(_read_arrays(arrays_file))
            for column in np.frombuffer(column_batch, np.uint8).reshape(
                -1, num_strings
            ):
                pending = builder.insert(pending, column[pending.strings])
            arrays_file.seek(0)
            arrays_file.writelines(reversed(builder.merged()))
        return _read_arrays(arrays_file)


def inverse_suffix_array(bwt: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the inverse suffix array, which maps each byte position to the row of the suffix starting there."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    lengths = np.diff(offsets)
    string_ids = rows = np.arange(len(lengths))
    suffix_ranks = np.empty(offsets[-1], np.int32)
    for length in range(1, lengths.max() + 1):
        is_active = lengths[string_ids] >= length
        string_ids = string_ids[is_active]
        rows = lf_mapping[rows[is_active]]
        suffix_ranks[offsets[string_ids + 1] - length] = rows
    return suffix_ranks


def _open_spill_file() -> BinaryIO:
    """Open a temporary file in Spark's spill directory. No other task needs it, and a retry creates its own."""
    return TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0] or None
    )


def _preceding_symbols(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the symbol preceding each string's suffix of the given length."""
    column = np.full(len(offsets) - 1, END_MARKER, np.uint8)
    long_enough = np.diff(offsets) > length
    column[long_enough] = data[offsets[1:][long_enough] - length - 1] + 1
    return column


def _read_arrays(file: BinaryIO) -> BwtArrays:
    file.seek(0)
    content = np.frombuffer(file.read(), np.uint8)
    lcp, bwt = np.split(content, [len(content) // 3 * 2])
    return BwtArrays(bwt, lcp.view(LCP_DTYPE))


class _IncrementalBwt:
    """The BWT of the suffixes inserted so far, split between stored and buffered rows."""

    def __init__(self, stored: BwtArrays) -> None:
        self._stored = stored
        self._buffer = _RowBuffer(
            np.zeros(0, np.int64), np.zeros(0, np.uint8), *np.zeros((2, 0), LCP_DTYPE)
        )
        self._stored_lcp = np.append(stored.lcp, np.zeros(1, LCP_DTYPE))
        # Stored rows sorted by symbol and encoded as ``symbol * stride + row``, with a sentinel at each end.
        self._stride = len(stored.bwt) + 1
        bases = np.repeat(
            np.arange(256) * self._stride, np.bincount(stored.bwt, minlength=256)
        )
        self._occurrences = np.concatenate(
            ([-1], bases + np.argsort(stored.bwt, kind="stable"), [256 * self._stride])
        )

    def insert(self, pending: _Insertions, symbols: np.ndarray) -> _Insertions:
        """Insert one suffix per unfinished string and return the suffixes that are one symbol longer."""
        existing_before = pending.rows - np.arange(len(symbols))
        buffered_before = np.searchsorted(self._buffer.rows, existing_before)
        positions = buffered_before + np.arange(len(symbols))
        new_rows = (
            existing_before - buffered_before,
            symbols,
            pending.above,
            pending.below,
        )
        buffer = self._buffer = _RowBuffer(
            *_interleave(self._buffer, new_rows, positions)
        )
        for step, neighbour_lcp, new_lcp in (
            (-1, buffer.below, pending.above),
            (1, buffer.above, pending.below),
        ):
            neighbours = np.clip(positions + step, 0, len(buffer.stored) - 1)
            is_adjacent = (neighbours != positions) & (
                buffer.stored[neighbours] == buffer.stored[positions]
            )
            neighbour_lcp[neighbours[is_adjacent]] = new_lcp[is_adjacent]
        is_active = symbols != END_MARKER
        return self._extended(positions[is_active], pending.strings[is_active])

    def merged(self) -> BwtArrays:
        rows = self._buffer.rows
        bwt, lcp = _interleave(
            self._stored, (self._buffer.symbols, self._buffer.above), rows
        )
        has_next = rows + 1 < len(lcp)
        lcp[rows[has_next] + 1] = self._buffer.below[has_next]
        return BwtArrays(bwt, lcp)

    def _extended(self, positions: np.ndarray, string_ids: np.ndarray) -> _Insertions:
        """Compute the rows and LCPs of the buffered suffixes at ``positions`` after prepending their symbols.

        Each suffix sorts between the extensions of the nearest rows with the same symbol. Its LCP with
        each extension is its LCP with that row plus one, or 0 if there is no such row.
        """
        buffer = self._buffer
        symbols = buffer.symbols[positions]
        by_symbol = np.argsort(buffer.symbols, kind="stable")
        ranks = np.empty_like(by_symbol)
        ranks[by_symbol] = np.arange(len(ranks))
        bases = symbols.astype(np.int64) * self._stride
        # Sorting by symbol puts the suffixes in their new order and makes the search cache-friendly.
        order = np.argsort(symbols, kind="stable")
        buffer_ranks = ranks[positions]
        stored_ranks = np.empty_like(order)
        stored_ranks[order] = np.searchsorted(
            self._occurrences, (bases + buffer.stored[positions])[order]
        )

        lcps = []
        for step in (-1, 1):
            stored_row = self._occurrences[stored_ranks + min(step, 0)] - bases
            buffer_pos = by_symbol.take(buffer_ranks + step, mode="clip")
            buffer_pos = np.where(
                buffer.symbols[buffer_pos] == symbols, buffer_pos, positions
            )
            buffer_is_nearer = (buffer_pos != positions) & (
                (buffer.stored[buffer_pos] > stored_row) == (step < 0)
            )
            use_stored = (
                (stored_row >= 0) & (stored_row < self._stride) & ~buffer_is_nearer
            )
            lcp = self._common_prefix(
                positions, step, use_stored, stored_row, buffer_pos
            )
            lcps.append((lcp + 1) * (use_stored | (buffer_pos != positions)))

        # The ranks include the sentinel and finished strings' end markers, but not unfinished strings' empty suffixes.
        rows = stored_ranks - 1 + buffer_ranks + len(string_ids)
        return _Insertions(
            rows[order], string_ids[order], lcps[0][order], lcps[1][order]
        )

    def _common_prefix(
        self,
        positions: np.ndarray,
        step: int,
        use_stored: np.ndarray,
        stored_row: np.ndarray,
        buffer_pos: np.ndarray,
    ) -> np.ndarray:
        """Return the minimum LCP from each buffered row to ``stored_row`` if ``use_stored``, else to ``buffer_pos``."""
        stored = self._buffer.stored
        start, end = (
            stored[positions],
            np.where(use_stored, stored_row + (step > 0), stored[buffer_pos]),
        )[::step]
        # Interleave the above and below LCPs, so a buffered row's range boundary is at 2 * position + 1.
        lcps = np.zeros(2 * len(stored) + 1, LCP_DTYPE)
        lcps[:-1:2], lcps[1::2] = self._buffer.above, self._buffer.below
        ranges = (
            2 * positions + 1,
            np.where(
                use_stored,
                2 * np.searchsorted(stored, stored_row, "right"),
                2 * buffer_pos + 1,
            ),
        )[::step]
        return np.minimum(
            _range_minima(self._stored_lcp, start + 1, end),
            _range_minima(lcps, *ranges),
        )


def _interleave(
    old: tuple[np.ndarray, ...], new: tuple[np.ndarray, ...], positions: np.ndarray
) -> list[np.ndarray]:
    """Merge each ``old`` array with its ``new`` values, which are placed at ``positions`` in the result."""
    is_old = np.ones(len(old[0]) + len(positions), bool)
    is_old[positions] = False
    merged = [np.empty(len(is_old), values.dtype) for values in old]
    for result, old_values, new_values in zip(merged, old, new):
        result[is_old], result[positions] = old_values, new_values
    return merged


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each range's minimum, or ``MAX_LCP`` if empty. Ranges must be ascending and exclude the last value."""
    minima = np.where(starts < ends, values.take(starts, mode="clip"), MAX_LCP)
    # In reverse order, the gaps between ranges are empty slices, so ``reduceat`` skips them.
    long_ranges = np.flatnonzero(starts + 1 < ends)[::-1]
    minima[long_ranges] = np.minimum.reduceat(
        values, np.column_stack((starts[long_ranges], ends[long_ranges])).ravel()
    )[::2]
    return minima
