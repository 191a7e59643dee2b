"""Utilities for merging byte spans and removing them from text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    size,
    struct,
    when,
)

from lobbygraph.llm.arrays import to_list_array

# Offsets are zero-based UTF-8 byte positions in the original text, and ``end`` is exclusive.
SPANS = "array<struct<start:int,end:int>>"


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def spans_or_empty(col_name: str) -> Column:
    return coalesce(col(col_name), array().cast(SPANS))


def count_covered_bytes(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def merged(df: DataFrame, col_name: str) -> Column:
    """Sort each row's spans and merge those that overlap or are adjacent, taking the maximum of any extra fields."""
    return arrow_udf(_merge_span_lists, dict(df.dtypes)[col_name])(col_name)


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove already merged ``spans`` from ``data``. Only texts with spans to remove are passed to Python."""
    return coalesce(
        arrow_udf(_remove_spans_batch, "binary")(when(size(spans) > 0, data), spans),
        data,
    )


def _merge_span_lists(lists: pa.Array) -> pa.Array:
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths())
    fields = [field.to_numpy() for field in lists.flatten().flatten()]
    order = np.argsort(row_indices << 32 | fields[0])
    starts, ends, *extra_fields = (field[order] for field in fields)
    previous_max_ends = np.maximum.accumulate(np.append(-1, row_indices << 32 | ends))[
        :-1
    ]
    group_starts = np.flatnonzero((row_indices << 32 | starts) > previous_max_ends)
    merged_fields = [
        starts[group_starts],
        *(np.maximum.reduceat(field, group_starts) for field in (ends, *extra_fields)),
    ]
    spans = pa.StructArray.from_arrays(merged_fields, names=lists.type.value_type.names)
    return to_list_array(
        spans, np.bincount(row_indices[group_starts], minlength=len(lists))
    )


def _remove_spans_batch(texts: pa.Array, lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            _remove_spans_from_text(text, spans)
            for text, spans in zip(texts.to_pylist(), _iter_span_pairs(lists))
        ],
        pa.binary(),
    )


def _remove_spans_from_text(
    text: bytes | None, spans: list[tuple[int, int]]
) -> bytes | None:
    if text is None:
        return None
    offsets = [0, *(offset for pair in spans for offset in pair), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _iter_span_pairs(lists: pa.Array) -> Iterator[list[tuple[int, int]]]:
    """Yield each row's spans as a list of (start, end) pairs."""
    starts, ends = (field.to_numpy() for field in lists.flatten().flatten()[:2])
    offset = 0
    for count in lists.value_lengths().fill_null(0).to_numpy().tolist():
        yield list(
            zip(
                starts[offset : offset + count].tolist(),
                ends[offset : offset + count].tolist(),
            )
        )
        offset += count
