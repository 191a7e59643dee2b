"""Tests for size-limited stratified sampling of whole texts."""

from collections import Counter

from lobbygraph.llm.sampling import SampleSize, stratified_sample
from tests.llm.samples import canonicalize_rows

SIZES = {"common": 60, "rare": 4, "single": 1}


def test_samples_strata_round_robin_up_to_row_or_byte_limit(spark):
    rows = [
        (kind, f"{kind:6}{i:04}") for kind, size in SIZES.items() for i in range(size)
    ]
    texts = spark.createDataFrame(
        rows * 2 + [("huge", "x" * 5000)], "kind string, text string"
    )

    def collect_sample(df, **limits):
        return stratified_sample(df, ["kind"], SampleSize(**limits)).collect()

    row_limited = collect_sample(texts, rows=8, rows_per_stratum=99, text_bytes=9000)
    assert Counter(row.kind for row in row_limited) == {
        "common": 4,
        "rare": 3,
        "single": 1,
    }
    assert all(row.n_texts == SIZES[row.kind] for row in row_limited)
    assert canonicalize_rows(
        collect_sample(
            texts.repartition(5), rows=99, rows_per_stratum=99, text_bytes=89
        )
    ) == canonicalize_rows(row_limited)
    stratum_limited = collect_sample(texts, rows=99, rows_per_stratum=2)
    assert Counter(row.kind for row in stratum_limited) == {
        "common": 2,
        "rare": 2,
        "single": 1,
        "huge": 1,
    }
