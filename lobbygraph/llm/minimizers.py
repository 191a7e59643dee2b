"""Splitting of texts into overlapping segments so that identical windows get the same routing key across texts.

A window's routing key (``route``) is the hash of its minimizer: its ``anchor``-byte substring with the
smallest hash (Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison",
2004). Adjacent windows usually share a minimizer and are merged into one segment.
"""

from typing import NamedTuple

import numpy as np

from lobbygraph.llm.arrays import sliding_uint64, mix64, concat_ranges, run_starts

MIN_ANCHOR_LENGTH = 8
WINDOWS_AT_ONCE = 1 << 16
POSITION_MASK = np.uint64((1 << 20) - 1)
# Odd multipliers: one for the first eight bytes and one for each doubling of the hashed length.
MULTIPLIERS = mix64(np.arange(1, 17, dtype=np.uint64)) | 1


class Segments(NamedTuple):
    """Text segments, with each window in exactly one. ``recurs`` flags those that may contain duplicate windows."""

    route: np.ndarray
    start: np.ndarray
    end: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, Segments]:
    """Return each segment's text index and the segments. Every text must be at least ``window`` bytes long.

    Texts are delimited by ``offsets`` into ``data`` and segmented as one buffer. A segment has fewer
    windows than the number that cross a text boundary, so its retained windows all belong to one text.
    """
    chunk_results = []
    for chunk_start in range(0, len(data) - window + 1, WINDOWS_AT_ONCE):
        route, start, end, may_repeat = _segment_chunk(
            data[chunk_start : chunk_start + WINDOWS_AT_ONCE + window - 1],
            window,
            anchor,
        )
        chunk_results.append(
            (route.view(np.int64), start + chunk_start, end + chunk_start, may_repeat)
        )
    route, start, end, may_repeat = map(np.concatenate, zip(*chunk_results))

    text_ids = np.searchsorted(offsets, end - window, "right") - 1
    start, end = (
        (pos - offsets[text_ids]).clip(0, np.diff(offsets)[text_ids]).astype(np.int32)
        for pos in (start, end)
    )
    is_valid = end - start >= window
    return text_ids[is_valid], Segments(
        route[is_valid], start[is_valid], end[is_valid], may_repeat[is_valid]
    )


def winnow(
    hashes: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end and minimizer position of each run of windows that share a minimizer occurrence.

    ``hashes`` holds the hashes of all ``anchor``-symbol substrings of the texts delimited by ``offsets``.
    """
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
    )
    packed_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    positions = _sliding_minimum(packed_keys, window - anchor + 1)[
        window_starts
    ].astype(np.uint32)
    runs = run_starts(positions)
    return (
        window_starts[runs],
        window_starts[runs] + np.diff(runs, append=len(window_starts)) + window - 1,
        positions[runs],
    )


def find_common_minimizers(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> np.ndarray:
    """Return, for each string, the offset of the minimizer shared by all its windows, or -1 if they differ."""
    starts, _, positions = winnow(
        _substring_hashes(data, anchor), offsets, window, anchor
    )
    run_offsets = np.searchsorted(starts, offsets)
    return np.where(
        np.diff(run_offsets) == 1, positions[run_offsets[:-1]] - offsets[:-1], -1
    )


def _segment_chunk(
    data: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    hashes = _substring_hashes(data, anchor)
    packed_keys = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    anchors_per_window = window - anchor + 1
    minimizers = _sliding_minimum(packed_keys, anchors_per_window)

    # Consecutive minimizers with the same hash, as in periodic text, belong to the same run.
    change_points = run_starts(minimizers)
    routes = hashes[minimizers[change_points] & POSITION_MASK]
    run_offsets = run_starts(routes)
    may_repeat = np.diff(run_offsets, append=len(routes)) > 1
    starts = change_points[run_offsets]
    ends = np.append(starts[1:], len(minimizers))

    segment_counts = -((starts - ends) // anchors_per_window)
    run_ids = np.repeat(np.arange(len(run_offsets)), segment_counts)
    segment_starts = (
        starts[run_ids]
        + concat_ranges(np.zeros_like(segment_counts), segment_counts)
        * anchors_per_window
    )
    segment_ends = (
        np.minimum(segment_starts + anchors_per_window, ends[run_ids]) + window - 1
    )
    return (
        routes[run_offsets][run_ids],
        segment_starts,
        segment_ends,
        may_repeat[run_ids],
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = sliding_uint64(data)[: len(data) - MIN_ANCHOR_LENGTH + 1] * MULTIPLIERS[0]
    return extend_hashes(hashes ^ hashes >> 32, MIN_ANCHOR_LENGTH, length)


def extend_hashes(hashes: np.ndarray, current_length: int, length: int) -> np.ndarray:
    """Extend the substring hash at each position from ``current_length`` to ``length`` symbols."""
    for multiplier in MULTIPLIERS[1:]:
        if current_length == length:
            break
        shift = min(current_length, length - current_length)
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
        current_length = current_length + shift
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values
