"""Exact substring deduplication: remove every long byte string repeated in a corpus, using suffix sorting.

The suffixes of a whole corpus cannot be sorted on one machine, so they are partitioned without losing matches:

1. Texts are split into overlapping segments such that equal windows get the same routing key, ``route``
   (see ``minimizers``). Only the keys are shuffled at first, and most turn out to be unique.
2. The segments of the remaining routes are fetched, counted and deduplicated.
3. Each task takes a collection of a few thousand segments, never splitting a route, and builds its
   Burrows-Wheeler transform and LCP array (see ``bwt``). A window is repeated if its suffix shares a
   window-length prefix with an adjacent suffix, or if its segment has duplicates. Segment ends that
   longer minimizers show to be unique are trimmed before sorting.

A skewed route with too many distinct segments, such as at the edges of a very common passage, is split again
with longer minimizers. In the worst case a minimizer spans a whole window, and each route has just one string.

A passage of many short words can fall below any reasonable byte threshold. The same search finds those
too, by running on texts with each word encoded as a few symbols.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lobbygraph.llm.arrays import (
    get_bytes_and_offsets,
    to_list_array,
    release_free_memory,
    run_starts,
    iter_text_slices,
    to_struct_array,
    find_true_runs,
)
from lobbygraph.llm.bwt import build_transform, inverse_suffix_array
from lobbygraph.llm.documents import (
    nondeterministic_udf,
    compute_digest,
    select_keyed_texts,
    sum_column,
    sanitize_text,
    join_findings,
    join_text,
)
from lobbygraph.llm.minimizers import (
    MIN_ANCHOR_LENGTH,
    split_into_segments,
    find_common_minimizers,
)
from lobbygraph.llm.spans import merged, spans_or_empty, span, remove_spans
from lobbygraph.llm.word_codes import SYMBOLS_PER_WORD, encode_words, to_byte_spans
from lobbygraph.plans.joins import HotKeySalter, repartition_across_cores
from lobbygraph.plans.lineage import materialize_step, materialize

SEGMENTS_SCHEMA = "array<struct<route:long,start:int,end:int,recurs:boolean>>"
MAX_WINDOW_LENGTH = 1 << 15
STRINGS_PER_COLLECTION = 4096
# Maximum distinct segments per route, as a multiple of the collection size. Larger routes are split again.
MAX_ROUTE_SIZE = 4
# A number delimited by a byte that never occurs in UTF-8 or in word codes.
MIDDLE_PLACEHOLDER = b"\xfe%x\xfe"


def remove_repeated_strings(
    documents: DataFrame,
    length: int = 400,
    passage_words: int | None = None,
    strings_per_collection: int = STRINGS_PER_COLLECTION,
) -> DataFrame:
    """Add each text's repeated UTF-8 byte spans as ``removed``, and the remaining bytes as ``kept``.

    A byte is removed if it is covered by a substring of ``length`` bytes that also occurs elsewhere, including
    in the same document and with overlap. All occurrences are removed, and matches never cross text
    boundaries. Spans are maximal and may split a multi-byte character, so ``kept`` is binary.

    If ``passage_words`` is set, ``passages`` also lists the spans of all repeated sequences of that many
    whitespace-separated words, regardless of byte length. These are reported but not removed.

    Nothing is removed from null, empty or short texts. Duplicate rows count as copies, so their entire text
    is removed if it is long enough. Ids do not affect the result. Time and memory per text are linear in its
    length. Existing columns with the output names are overwritten, and empty input produces empty output.
    """
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    text_bytes = sanitize_text().cast("binary")
    byte_search = _Search.of(length, strings_per_collection)
    findings = materialize_step(spark, lambda: byte_search.findings(texts))
    if passage_words is None:
        annotated = join_findings(documents, findings, "removed").withColumn(
            "removed", spans_or_empty("removed")
        )
    else:
        word_search = _Search.of(
            passage_words * SYMBOLS_PER_WORD, strings_per_collection
        )
        passages = materialize_step(
            spark,
            lambda: word_search.findings(
                materialize(texts.withColumn("text", encode_words()))
            ),
        )
        annotated = _join_spans_and_passages(documents, findings, passages).withColumn(
            "passages", to_byte_spans(text_bytes, col("passages"))
        )
    return annotated.withColumn("kept", remove_spans(text_bytes, col("removed")))


def _join_spans_and_passages(
    documents: DataFrame, removed: DataFrame, passages: DataFrame
) -> DataFrame:
    """Add both span columns to the documents in one join, by packing them into an array separated by an empty span."""
    combined = removed.toDF("digest", "removed").join(
        passages.toDF("digest", "passages"), "digest", "full"
    )
    separator = span(lit(0), lit(0))
    packed_spans = concat(
        spans_or_empty("removed"), array(separator), spans_or_empty("passages")
    ).alias("found")
    joined = join_findings(
        documents, materialize(combined.select("digest", packed_spans)), "removed"
    )
    spans = coalesce("removed", array(separator))
    separator_pos = array_position(spans, separator).cast("int")
    columns = {
        "removed": F.slice(spans, 1, separator_pos - 1),
        "passages": F.slice(spans, separator_pos + 1, size(spans)),
    }
    return joined.withColumns(columns)


@dataclass(frozen=True)
class _Search:
    window: int
    anchor: int
    strings_per_collection: int

    @classmethod
    def of(cls, window: int, strings_per_collection: int) -> "_Search":
        if not MIN_ANCHOR_LENGTH <= window <= MAX_WINDOW_LENGTH:
            raise ValueError(
                f"a window must have from {MIN_ANCHOR_LENGTH} to {MAX_WINDOW_LENGTH} symbols"
            )
        return cls(window, max(MIN_ANCHOR_LENGTH, window // 2), strings_per_collection)

    def findings(self, texts: DataFrame) -> DataFrame:
        """Return the merged repeated spans, as ``found``, for each ``digest`` from ``select_keyed_texts`` that has any."""
        spans = collect_list(span(col("start"), col("end"))).alias("spans")
        spans_by_digest = self.repeated_spans(texts).groupBy("digest").agg(spans)
        return spans_by_digest.select(
            "digest", merged(spans_by_digest, "spans").alias("found")
        )

    def repeated_spans(self, texts: DataFrame) -> DataFrame:
        """Return ``(digest, start, end)`` rows covering the repeated windows in the output of ``select_keyed_texts``."""
        segments = _segment_text(col("text"), self.window, self.anchor)
        long_texts = texts.filter(octet_length("text") >= self.window)
        distinct_texts = materialize(
            long_texts.select(
                "digest", octet_length("text").alias("size"), segments.alias("segments")
            )
            .groupBy("digest", "size")
            .agg(count("*").alias("copies"), first("segments").alias("segments"))
        )
        candidate_segments = materialize(
            join_text(materialize(_find_candidate_segments(distinct_texts)), texts)
            .mapInArrow(
                _fetch_segments,
                "owner binary, copies long, offset int, route long, text binary",
            )
            .withColumn("digest", compute_digest(col("text")))
        )
        distinct_segments = materialize(
            candidate_segments.groupBy("digest", "route")
            .agg(F.sum("copies").alias("copies"), first("text").alias("text"))
            .withColumn("size", octet_length("text"))
        )
        occurrences = candidate_segments.filter(col("copies") == 1).select(
            "digest", "owner", "offset"
        )
        segment_spans = HotKeySalter(distinct_segments, ["digest"], "copies").join(
            occurrences, self._within(distinct_segments)
        )
        text_spans = segment_spans.select(
            "owner", col("offset") + col("start"), col("offset") + col("end")
        )
        return _exact_duplicate_spans(distinct_texts).union(text_spans)

    def _within(self, segments: DataFrame) -> DataFrame:
        """Find repeated spans within distinct segments. Routes whose segments all have duplicates skip sorting."""
        routes = materialize(
            segments.groupBy("route")
            .agg(count("*").alias("n_strings"), F.min("copies").alias("fewest_copies"))
            .filter(col("fewest_copies") == 1)
        )
        candidates = HotKeySalter(routes, ["route"], "n_strings").join(
            segments, routes, by=["digest"]
        )
        within_limit = (
            col("n_strings") <= MAX_ROUTE_SIZE * self.strings_per_collection
        ) | lit(self.anchor == self.window)

        n_collections = max(
            1,
            -(
                -sum_column(routes.filter(within_limit), col("n_strings"))
                // self.strings_per_collection
            ),
        )
        collection_id = pmod(xxhash64("route"), lit(n_collections)).alias("collection")
        to_sort = candidates.filter(within_limit).select(
            collection_id, "route", "digest", "text"
        )
        spans = _exact_duplicate_spans(segments).union(
            _find_repeats_by_collection(to_sort, self.window, self.anchor)
        )
        if not routes.filter(~within_limit).isEmpty():
            refined_search = replace(
                self, anchor=_longer_anchor(self.window, self.anchor)
            )
            skewed_segments = materialize(
                candidates.filter(~within_limit).select(
                    col("route").alias("doc_id"), "digest", "text"
                )
            )
            spans = spans.union(refined_search.repeated_spans(skewed_segments))
        return materialize(spans)


def _longer_anchor(window: int, anchor: int) -> int:
    return window - (window - anchor) // 8


def _exact_duplicate_spans(texts: DataFrame) -> DataFrame:
    return texts.filter(col("copies") > 1).select(
        "digest", lit(0).alias("start"), col("size").alias("end")
    )


def _find_candidate_segments(texts: DataFrame) -> DataFrame:
    """Return each text's ``segments`` that may contain a repeated window, omitting texts with none."""
    segments = texts.select("digest", "copies", inline("segments"))
    shared_routes = materialize(
        segments.groupBy("route")
        .agg(F.sum(1 + col("recurs").cast("int")).alias("n_segments"))
        .filter(col("n_segments") > 1)
    )
    return (
        HotKeySalter(shared_routes, ["route"], "n_segments")
        .join(segments, shared_routes, "left_semi")
        .groupBy("digest", "copies")
        .agg(
            sort_array(collect_list(struct("start", "end", "route"))).alias("segments")
        )
    )


def _segment_text(text: Column, window: int, anchor: int) -> Column:
    def segment_batch(texts: pa.Array) -> pa.Array:
        text_ids, segments = split_into_segments(
            *get_bytes_and_offsets(texts), window, anchor
        )
        return to_list_array(
            to_struct_array(**segments._asdict()), np.bincount(text_ids)
        )

    return nondeterministic_udf(segment_batch, SEGMENTS_SCHEMA)(text)


def _fetch_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(batch["text"]):
            rows = batch.slice(row_offset, len(texts))
            row_offset = row_offset + len(texts)
            text_ids = np.repeat(np.arange(len(rows)), rows["segments"].value_lengths())
            starts, ends, routes = rows["segments"].flatten().flatten()
            full_texts = texts.to_pylist()
            segment_texts = [
                full_texts[i][start:end]
                for i, start, end in zip(text_ids, starts.to_numpy(), ends.to_numpy())
            ]
            yield pa.record_batch(
                {
                    "owner": rows["digest"].take(text_ids),
                    "copies": rows["copies"].take(text_ids),
                    "offset": starts,
                    "route": routes,
                    "text": pa.array(segment_texts, pa.binary()),
                }
            )


def _trim_segments(
    segments: pa.Array, routes: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Trim unique windows from the ends of segments, and return each remaining segment's index, offset and text.

    Segments are split again with minimizers of length ``anchor``. A subsegment contains only unique windows if
    it does not recur and shares its minimizer with no other subsegment of its route.
    """
    data, offsets = get_bytes_and_offsets(segments)
    parent_ids, subsegments = split_into_segments(data, offsets, window, anchor)
    _, key_idx, counts = np.unique(
        2 * routes[parent_ids] + subsegments.route,
        return_inverse=True,
        return_counts=True,
    )
    is_shared = (counts[key_idx] > 1) | subsegments.recurs
    first_idx = run_starts(parent_ids[is_shared])
    segment_ids = parent_ids[is_shared][first_idx]
    starts = subsegments.start[is_shared][first_idx]
    byte_ranges = zip(
        offsets[segment_ids] + starts,
        offsets[segment_ids]
        + np.maximum.reduceat(subsegments.end[is_shared], first_idx),
    )
    return (
        segment_ids,
        starts,
        pa.array(
            [data[start:end].tobytes() for start, end in byte_ranges], pa.binary()
        ),
    )


def _compress_segments(
    segments: pa.Array, routes: np.ndarray, window: int, anchor: int
) -> pa.Array:
    """Replace each segment's middle with a short placeholder. All its windows share those bytes, so they need no sorting.

    The middle is the minimizer plus the context on each side that every window of the route covers, so equal windows
    contain it at the same offset. A route is left uncompressed if any of its segments contains the minimizer twice.
    """
    data, offsets = get_bytes_and_offsets(segments)
    minimizer_positions = find_common_minimizers(data, offsets, window, anchor)
    starts = minimizer_positions - _min_per_route(
        minimizer_positions + window - np.diff(offsets), routes
    )
    ends = minimizer_positions + _min_per_route(window - minimizer_positions, routes)
    codes, compressed = {}, segments.to_pylist()
    for index in np.flatnonzero(_min_per_route(minimizer_positions, routes) >= 0):
        text = compressed[index]
        start = starts[index]
        end = ends[index]
        compressed[index] = (
            text[:start]
            + codes.setdefault(text[start:end], MIDDLE_PLACEHOLDER % len(codes))
            + text[end:]
        )
    return pa.array(compressed, pa.binary())


def _min_per_route(values: np.ndarray, routes: np.ndarray) -> np.ndarray:
    _, first_idx, route_idx = np.unique(routes, return_index=True, return_inverse=True)
    min_values = values[first_idx]
    np.minimum.at(min_values, route_idx, values)
    return min_values[route_idx]


def _find_repeated_spans(
    segments: pa.Array, routes: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Return the segment index, start and end of each run of windows repeated within one collection."""
    segment_ids, trim_offsets, trimmed = _trim_segments(
        segments, routes, window, _longer_anchor(window, anchor)
    )
    if not len(trimmed):
        return segment_ids, trim_offsets, trim_offsets
    data, offsets = get_bytes_and_offsets(
        _compress_segments(trimmed, routes[segment_ids], window, anchor)
    )
    bwt, lcp = build_transform(data, offsets)
    max_lcp = np.maximum(lcp, np.append(lcp[1:], lcp[0]))[
        inverse_suffix_array(bwt, offsets)
    ]
    window_lengths = window - np.diff(get_bytes_and_offsets(trimmed)[1] - offsets)
    starts, stops = find_true_runs(
        max_lcp >= np.repeat(window_lengths, np.diff(offsets))
    )
    trimmed_idx = np.searchsorted(offsets, starts, "right") - 1
    shifts = trim_offsets[trimmed_idx] - offsets[trimmed_idx]
    return segment_ids[trimmed_idx], starts + shifts, stops - 1 + window + shifts


def _find_repeats_by_collection(
    distinct_segments: DataFrame, window: int, anchor: int
) -> DataFrame:
    def find_repeats(collection: pa.Table) -> pa.Table:
        segments = collection["text"].combine_chunks()
        routes = collection["route"].to_numpy()
        segment_ids, starts, ends = _find_repeated_spans(
            segments, routes, window, anchor
        )
        release_free_memory()
        digests = collection["digest"].take(segment_ids)
        return pa.table(
            {
                "digest": digests,
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
            }
        )

    collections = repartition_across_cores(distinct_segments, ["collection"]).groupBy(
        "collection"
    )
    return collections.applyInArrow(find_repeats, "digest binary, start int, end int")
