"""Hash-based deduplication of lines and paragraphs across a corpus.

A copied passage is often pasted into the middle of a line, where a whole-line hash misses it.
Runs of sentences are therefore also hashed as units, both within a line and across line breaks.

Every sliding window of words is a unit too, so long passages are removed regardless of sentence boundaries.
There are as many windows as words, so they are compared a segment at a time (see ``text_units``), and
individually only where different segments share a routing key, such as at the edges of a copied passage.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from lobbygraph.llm.arrays import iter_batch_slices, iter_text_slices
from lobbygraph.llm.documents import (
    nondeterministic_udf,
    text_digest,
    sanitize_text,
    join_findings,
    join_text,
)
from lobbygraph.llm.spans import merged, span, remove_spans
from lobbygraph.llm.text_units import KINDS, PASSAGE, UNITS, UnitExtractor
from lobbygraph.plans.joins import HotKeySalter
from lobbygraph.plans.lineage import materialize_step, materialize

TEXT_BYTES_PER_BATCH = 1 << 18


def remove_repeated_lines(
    documents: DataFrame,
    extractor: UnitExtractor = UnitExtractor(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove all but the earliest occurrence of every unit from ``text``, and add the ``removed`` spans.

    A span's ``start`` and ``end`` are byte offsets into the original text. Its ``kind`` is ``passage`` if it
    contains a repeated word window, else ``sentences`` if it contains a repeated run of sentences, else ``line``.

    Occurrences are ordered by ``rank`` (an integer, ``doc_id`` by default, nulls last), then by text digest,
    then by position in the text. Rows with the same rank and text are treated as one document and get the
    same result. Null texts stay null, and texts with nothing to remove are unchanged. Time and memory per
    text are linear in its length. An existing ``removed`` column is overwritten, and empty input produces
    empty output.
    """
    rank = coalesce(
        (col("doc_id") if rank is None else rank).cast("long"),
        lit(np.iinfo(np.int64).max),
    )
    join_key = concat(text_digest(), rank.cast("string").cast("binary"))
    text_bytes = sanitize_text().cast("binary")
    removed = col("removed")
    texts = documents.select(
        rank.alias("doc_id"), join_key.alias("digest"), text_bytes.alias("text")
    )
    findings = materialize_step(
        documents.sparkSession, lambda: _find_duplicate_spans(texts, extractor)
    )

    deduplicated_text = remove_spans(text_bytes, removed).cast("string")
    labelled_spans = transform(
        removed, lambda s: s.withField("kind", lit(list(KINDS))[s.kind])
    )
    return (
        join_findings(documents, findings, "removed", join_key)
        .withColumn(
            "text", when(removed.isNull(), col("text")).otherwise(deduplicated_text)
        )
        .withColumn("removed", coalesce(labelled_spans, array()))
    )


def _find_duplicate_spans(texts: DataFrame, extractor: UnitExtractor) -> DataFrame:
    """Return the spans to remove for each ``digest`` as ``found``. The input's ``doc_id`` column holds the rank."""

    def hash_units(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                extractor.of(chunk)
                for chunk in iter_text_slices(batch, TEXT_BYTES_PER_BATCH)
            ]
        )

    units = nondeterministic_udf(hash_units, UNITS)("text")
    duplicates, first_occurrences = _rank_occurrences(
        texts.select("digest", col("doc_id").alias("rank"), units.alias("units"))
    )
    if extractor.inner_passages:
        duplicate_windows, _ = _rank_occurrences(
            _expand_candidate_windows(first_occurrences, texts, extractor)
        )
        duplicates = duplicates.union(duplicate_windows)
    spans_by_digest = duplicates.groupBy("digest").agg(
        collect_set(struct("start", "end", "kind")).alias("spans")
    )
    return spans_by_digest.select(
        "digest", merged(spans_by_digest, "spans").alias("found")
    )


def _rank_occurrences(hashed_texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (duplicates, first occurrences) among the units that share the high half of their digest.

    The anti-join on first occurrences uses position as well as unit hash, so a frequent unit is not a hot key.
    """
    candidates = materialize_step(
        hashed_texts.sparkSession, lambda: _find_duplicate_candidates(hashed_texts)
    )
    first_positions = candidates.groupBy("high", "low").agg(
        F.min(struct("rank", "digest", "start", "end", "kind")).alias("place")
    )
    first_occurrences = materialize(first_positions.select("high", "low", "place.*"))
    return (
        candidates.join(
            first_occurrences, ["digest", "start", "end", "low"], "left_anti"
        ),
        first_occurrences,
    )


def _find_duplicate_candidates(hashed_texts: DataFrame) -> DataFrame:
    """Prefilter units cheaply on half their digest, since most are unique, then join the wide text key to the rest."""
    texts = materialize(hashed_texts.withColumn("row", monotonically_increasing_id()))
    units = texts.select("row", inline("units"))
    repeated_hashes = materialize(
        units.groupBy("high")
        .agg(count("*").alias("n_units"))
        .filter(col("n_units") > 1)
    )
    candidates = materialize(
        HotKeySalter(repeated_hashes, ["high"], "n_units").join(
            units, repeated_hashes, "left_semi"
        )
    )
    return candidates.join(texts.drop("units"), "row").drop("row")


def _expand_candidate_windows(
    first_occurrences: DataFrame, texts: DataFrame, extractor: UnitExtractor
) -> DataFrame:
    """Expand segments that share a routing key with a different segment into windows, as ``units`` per text.

    Only a segment's first occurrence is expanded. Later copies are removed whole and contain no new windows.
    """

    def hash_windows(batch: pa.Array, segments: pa.Array) -> pa.Array:
        chunks = iter_batch_slices(
            [pa.record_batch({"text": batch, "segments": segments})],
            TEXT_BYTES_PER_BATCH,
        )
        return pa.concat_arrays(
            [extractor.windows_in(*chunk.columns) for chunk in chunks]
        )

    segments = first_occurrences.filter(col("kind") == PASSAGE)
    shared_routes = materialize(
        segments.groupBy("high")
        .agg(count("*").alias("n_segments"))
        .filter("n_segments > 1")
    )
    candidate_segments = materialize(
        HotKeySalter(shared_routes, ["high"], "n_segments")
        .join(segments, shared_routes, "left_semi")
        .groupBy("digest", "rank")
        .agg(collect_list(span(col("start"), col("end"))).alias("segments"))
    )
    window_units = nondeterministic_udf(hash_windows, UNITS)("text", "segments")
    return join_text(candidate_segments, texts).select(
        "digest", "rank", window_units.alias("units")
    )
