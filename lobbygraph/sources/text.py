"""Read and write text files in parallel while preserving line order.

A *source* is one entry of a folder: either a file, or a folder of part files concatenated in name
order, which is how Spark writes a file too large for one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    element_at,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    shiftleft,
    spark_partition_id,
    split,
    url_decode,
    when,
)

from lobbygraph.folders import Folder
from lobbygraph.plans.joins import broadcast_if_small
from lobbygraph.plans.limits import get_shuffle_partitions
from lobbygraph.plans.lineage import checkpoint_with_count, materialize
from lobbygraph.plans.ordering import prefix_scan_summary, sum_aggregate

# Split on line feeds only, so that carriage returns are preserved for the parsers.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
SINGLE_FILE_OPTIONS = {"maxRecordsPerFile": "0"}

# Spark pads part file numbers to five digits, so more partitions would break sorting by file name.
MAX_PARTITIONS = 100_000


def scan_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read every ``line_text`` with its file ``path`` and ``split`` offset, in no guaranteed order."""
    return _with_file_metadata(
        spark.read.options(**TEXT_OPTIONS).format("text").load(paths)
    )


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream lines from files arriving in ``folder``, with the same schema as ``scan_lines``."""
    return _with_file_metadata(
        spark.readStream.options(**TEXT_OPTIONS, **options).format("text").load(folder)
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line_text"),
    )


def read_lines(
    spark: SparkSession, folder: str, entries: Sequence[str] | None = None
) -> DataFrame:
    """Read and number the lines of a folder, a subset of its ``entries``, or a single file."""
    paths = (
        folder
        if entries is None
        else [f"{folder}/{_escape_glob(entry)}" for entry in entries]
    )
    return number_lines(scan_lines(spark, paths), folder)


def number_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Add each line's ``source``, its ``line_no`` within that source and its global ``position`` (both 1-based).

    The row order within each split is captured during the scan and materialized. Only the split
    summary (about one row per 128 MB) is then sorted, which avoids shuffling the lines.
    """
    indexed = materialize(lines.withColumn("serial", monotonically_increasing_id()))
    splits = indexed.groupBy("path", "split").agg(
        count("*").alias("lines"), F.min("serial").alias("first")
    )
    splits = splits.withColumn(
        "source", extract_source_name(indexed.sparkSession, folder)
    )
    line_count_agg = sum_aggregate(col("lines"))
    splits = prefix_scan_summary(
        splits, ["source", "path", "split"], {"before_overall": line_count_agg}
    )
    splits = prefix_scan_summary(
        splits, ["path", "split"], {"before_in_source": line_count_agg}, ["source"]
    )
    splits, split_count = checkpoint_with_count(splits)

    line_no_in_split = col("serial") - col("first") + 1
    return indexed.join(
        broadcast_if_small(splits, split_count), ["path", "split"]
    ).select(
        "source",
        "path",
        (col("before_in_source") + line_no_in_split).alias("line_no"),
        (col("before_overall") + line_no_in_split).alias("position"),
        "line_text",
    )


def extract_source_name(spark: SparkSession, folder: str) -> Column:
    """Return the name of the top-level entry in ``folder`` that each row's ``path`` URI belongs to."""
    segments = split(regexp_replace("path", r"^[^:/]+:(//[^/]*)?/", ""), "/")
    encoded_name = coalesce(
        get(segments, Folder(spark, folder).depth), element_at(segments, -1)
    )
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def list_first_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of the first non-empty file of each source in ``folder``, without opening any files."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    non_empty_files = files.filter(col("length") > 0).select(
        col("_metadata.file_path").alias("path")
    )
    return (
        non_empty_files.groupBy(extract_source_name(spark, folder))
        .agg(F.min("path").alias("path"))
        .select("path")
    )


def write_lines(
    df: DataFrame, line: Column, sort_cols: Sequence[str], path: str
) -> None:
    """Write lines to a new folder of UTF-8 part files, sorted by ``sort_cols`` when read in file name order."""
    sorted_df = _range_partition_and_sort(
        df.select(*sort_cols, line.alias("value")), sort_cols
    )
    sorted_df.select(_escape_leading_bom(col("value"))).write.options(
        **SINGLE_FILE_OPTIONS
    ).text(path)


def write_sources(
    lines: DataFrame, source_col: str, sort_col: str, folder: str
) -> None:
    """Append lines to ``folder``, partitioned into one source per value of ``source_col``."""
    sorted_df = _range_partition_and_sort(lines, [source_col, sort_col]).select(
        source_col, _escape_leading_bom(col("line_text"))
    )
    sorted_df.write.options(**SINGLE_FILE_OPTIONS).mode("append").partitionBy(
        source_col
    ).text(folder)


def _range_partition_and_sort(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    if get_shuffle_partitions(df.sparkSession) <= MAX_PARTITIONS:
        return df.orderBy(*sort_cols)
    return df.repartitionByRange(MAX_PARTITIONS, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def _escape_leading_bom(line: Column) -> Column:
    """Double a byte order mark in the data if it starts a file, because readers strip the first one."""
    is_first_line = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("long"), 33
    )
    escaped = concat(lit(BYTE_ORDER_MARK), line)
    return (
        when(is_first_line & line.startswith(BYTE_ORDER_MARK), escaped)
        .otherwise(line)
        .alias("value")
    )


def _escape_glob(name: str) -> str:
    return "".join(
        f"\\{character}" if character in "\\*?[]{}" else character for character in name
    )
