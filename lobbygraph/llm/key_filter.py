"""A size-bounded Bloom filter over hashed keys, built with Spark and queryable from any task."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

MAX_FILTER_BYTES = 64 << 20


class BloomFilter(NamedTuple):
    """Blocked Bloom filter where each key sets two bits in one 64-bit word. ``len(words)`` is a power of two."""

    words: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test keys for membership. There are no false negatives; false positives increase as the filter fills."""
        words = self.words.take(((keys >> 12) & (len(self.words) - 1)).view(np.int64))
        return ((words >> (keys & 63)) & (words >> (keys >> 6 & 63)) & 1).astype(bool)


def build_bloom_filter(
    keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a filter from a materialized table's ``key`` column, with about one word per key, up to ``max_bytes``."""
    num_words = 1 << max(min(2 * keys.count(), max_bytes // 8), 1).bit_length() - 1
    word_index = shiftrightunsigned("key", 12).bitwiseAND(num_words - 1).alias("index")
    bit_mask = expr(
        "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
    )
    nonzero_words = (
        keys.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["index"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words.view(np.uint64))
