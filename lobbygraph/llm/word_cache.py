"""Size-bounded, array-backed cache for the results of an expensive per-word function."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lobbygraph.llm.arrays import get_bytes_and_offsets, span_hashes

# Sized for about half a million words and their token IDs. A dict would use four times the memory.
SLOTS = 1 << 21
ENTRY_BYTES = 16 << 20


class WordCache:
    """Direct-mapped cache for ``compute``, which maps an array of words to an array of binary values.

    Each word hashes to one slot and entries are never evicted, which favors frequent words. Lookups
    compare the full word, so a hash collision or a full cache only causes recomputation.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        slots: int = SLOTS,
        entry_bytes: int = ENTRY_BYTES,
    ) -> None:
        self._compute = compute
        self._entry_bytes = entry_bytes
        # Free slots point to sentinel entry 0, the empty string.
        self._entry_in_slot = np.zeros(slots, np.int32)
        self._words = pa.array([""])
        self._values = compute(self._words)

    def values_of(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing cache misses. ``words`` must not contain nulls."""
        slots = self._slots_of(words)
        entry_indices = self._entry_in_slot[slots]
        is_miss = pc.not_equal(self._words.take(entry_indices), words)
        values = pc.replace_with_mask(
            self._values.take(entry_indices),
            is_miss,
            self._compute(words.filter(is_miss)),
        )
        insert_indices = np.flatnonzero(entry_indices == 0)
        self._remember(
            slots[insert_indices],
            words.take(insert_indices),
            values.take(insert_indices),
        )
        return values

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(words)
        delimited = np.insert(data, offsets[1:], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        return span_hashes(delimited, offsets[:-1], offsets[1:]) % len(
            self._entry_in_slot
        )

    def _remember(self, slots: np.ndarray, words: pa.Array, values: pa.Array) -> None:
        total_bytes = (
            self._words.nbytes + self._values.nbytes + words.nbytes + values.nbytes
        )
        if len(slots) and total_bytes <= self._entry_bytes:
            self._entry_in_slot[slots] = len(self._words) + np.arange(len(slots))
            self._words = pa.concat_arrays([self._words, words.cast(self._words.type)])
            self._values = pa.concat_arrays([self._values, values])
