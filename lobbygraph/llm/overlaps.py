"""Exact Jaccard verification within one bounded block of texts."""

import numpy as np

from lobbygraph.llm.arrays import lengths_to_offsets, concat_ranges


def merge_similar_groups(
    labels: np.ndarray,
    buckets: list[np.ndarray],
    shingle_sets: list[np.ndarray],
    threshold_percent: int,
) -> np.ndarray:
    """Link texts that share a bucket and meet the Jaccard threshold, and return each text's lowest reachable label.

    Texts with the same label are treated as already connected, so pairs within a group are skipped.
    """
    groups = labels.copy()
    bucket_index = SetOverlapIndex(buckets)
    shingle_index = SetOverlapIndex(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    for text_id in range(len(groups) - 1):
        candidates = np.flatnonzero(
            (bucket_index.with_set(text_id) > 0) & (groups != groups[text_id])
        )
        candidates = candidates[candidates > text_id]
        if len(candidates):
            overlaps = shingle_index.with_set(text_id)[candidates]
            matches = candidates[
                100 * overlaps
                >= threshold_percent * (sizes[text_id] + sizes[candidates] - overlaps)
            ]
            labels_to_merge = np.append(groups[matches], groups[text_id])
            groups[np.isin(groups, labels_to_merge)] = labels_to_merge.min()
    return groups


class SetOverlapIndex:
    """Inverted index for computing exact intersection sizes between one set and all others.

    For an element present in most sets, the posting list stores the complement: the sets that lack it.
    The cost for near duplicates is then proportional to their differences.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
        _, element_ids, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        frequent_ids = np.flatnonzero(2 * frequencies > len(sets))
        is_frequent = 2 * frequencies[element_ids] > len(sets)
        is_missing = np.ones((len(sets), len(frequent_ids)), bool)
        is_missing[
            set_ids[is_frequent],
            np.searchsorted(frequent_ids, element_ids[is_frequent]),
        ] = False
        self._usual = len(frequent_ids)
        self._lacking = is_missing.sum(axis=1)

        complement_set_ids, missing_indices = np.nonzero(is_missing)
        set_ids = np.concatenate((set_ids[~is_frequent], complement_set_ids))
        element_ids = np.concatenate(
            (element_ids[~is_frequent], frequent_ids[missing_indices])
        )
        self._elements = element_ids[np.argsort(set_ids, kind="stable")]
        self._set_bounds = lengths_to_offsets(np.bincount(set_ids, minlength=len(sets)))
        self._postings = set_ids[np.argsort(element_ids)]
        self._posting_bounds = lengths_to_offsets(
            np.bincount(element_ids, minlength=len(frequencies))
        )

    def with_set(self, set_id: int) -> np.ndarray:
        element_ids = self._elements[
            self._set_bounds[set_id] : self._set_bounds[set_id + 1]
        ]
        starts = self._posting_bounds[element_ids]
        postings = self._postings[
            concat_ranges(starts, self._posting_bounds[element_ids + 1] - starts)
        ]
        match_counts = np.bincount(postings, minlength=len(self._lacking))
        return self._usual - self._lacking[set_id] - self._lacking + match_counts
