"""Split one lobby into two teams within a task, given its player count per skill value.

This module is pickled by value for the workers, so it must not import from the library.
"""

from itertools import combinations

import numpy as np

MAX_EXHAUSTIVE_SEARCH_SIZE = 10
# A swap must reduce the gap by more than this fraction of the largest skill, to rule out rounding error.
MIN_GAIN = 1e-12


def split_lobby(skills: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the smaller team's player count per skill and the gap in mean skill. ``skills`` must be ascending."""
    team_size = counts.sum() // 2
    centred = skills - skills @ counts / counts.sum()
    # Multiplying the smaller team's centred sum by this factor gives the difference between the team means.
    gap_factor = 1 / team_size + 1 / (counts.sum() - team_size)
    if counts.sum() <= MAX_EXHAUSTIVE_SEARCH_SIZE:
        teams = np.array(
            list(
                combinations(
                    np.repeat(np.arange(len(skills)), counts).tolist(), team_size
                )
            )
        )
        team_counts = np.bincount(
            teams[np.abs(centred[teams].sum(axis=1)).argmin()], minlength=len(skills)
        )
    else:
        team_counts = _balance_by_swaps(
            centred, counts, MIN_GAIN * np.abs(skills).max() / gap_factor
        )
    return team_counts, abs(centred @ team_counts) * gap_factor


def _balance_by_swaps(
    centred: np.ndarray, counts: np.ndarray, min_gain: float
) -> np.ndarray:
    """Assign players round-robin, then greedily apply the best pairwise swap until none improves the balance."""
    team_counts = np.diff(np.cumsum(counts) // 2, prepend=0)
    while True:
        imbalance = centred @ team_counts
        swap_out = np.flatnonzero(team_counts)
        opponents = np.flatnonzero(counts - team_counts)
        nearest = np.searchsorted(centred[opponents], centred[swap_out] - imbalance)
        swap_in = opponents.take(np.stack((nearest - 1, nearest)), mode="clip")
        residuals = np.abs(imbalance - centred[swap_out] + centred[swap_in])
        side, best_idx = np.unravel_index(residuals.argmin(), residuals.shape)
        if residuals[side, best_idx] >= abs(imbalance) - min_gain:
            return team_counts
        team_counts[swap_out[best_idx]] -= 1
        team_counts[swap_in[side, best_idx]] += 1
