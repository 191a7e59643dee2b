"""Key documents by text digest and join per-text results back to their rows."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from lobbygraph.plans.joins import HotKeySalter, fits_broadcast, effective_row_count
from lobbygraph.plans.lineage import materialize
from lobbygraph.plans.projections import unique_column_name

DIGEST_BYTES = 16
UNDETERMINED_LANGUAGE = "und"


def sanitize_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8. Nulls become empty strings and invalid byte sequences become U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def language_or_default(name: str = "lang") -> Column:
    return coalesce(col(name).cast("string"), lit(UNDETERMINED_LANGUAGE))


def compute_digest(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash of a string or binary column."""
    return substring(unhex(sha2(value, 256)), 1, DIGEST_BYTES)


def text_digest() -> Column:
    """Return the digest of ``text``, a key shared by exact duplicates."""
    return compute_digest(coalesce(col("text").cast("string"), lit("")))


def nondeterministic_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF evaluated once per row. Catalyst would copy a deterministic one into filters on its result."""
    return arrow_udf(func, return_type).asNondeterministic()


def sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def join_findings(
    documents: DataFrame, findings: DataFrame, name: str, join_key: Column | None = None
) -> DataFrame:
    """Left join findings to documents as the column ``name``, which is null for unmatched documents.

    ``findings`` is a materialized DataFrame with a unique ``digest`` and a ``found`` value. ``join_key``
    is the document's digest and defaults to its text digest. Small findings are broadcast to avoid
    shuffling the texts, with array elements and string bytes counting towards their size. Otherwise,
    large groups of duplicates are salted.
    """
    found_type = dict(findings.dtypes)["found"]
    size = sum_column(
        findings, 1 + F.size("found") if found_type.startswith("array") else lit(1)
    )
    if "string" in found_type:
        size = effective_row_count(findings, size)
    digest_col = unique_column_name(documents, "digest")
    keyed = documents.withColumn(
        digest_col, text_digest() if join_key is None else join_key
    ).drop(name)
    lookup = findings.select(col("digest").alias(digest_col), col("found").alias(name))
    if fits_broadcast(lookup, size):
        return keyed.join(broadcast(lookup), digest_col, "left").drop(digest_col)
    return (
        HotKeySalter(keyed, [digest_col])
        .join(keyed, lookup, "left", by=["doc_id"])
        .drop(digest_col)
    )


def join_text(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` to each row of a materialized DataFrame with a unique ``digest``.

    ``texts`` has a ``doc_id``, ``digest`` and ``text`` for every document, including duplicates.
    """
    digests = df.select("digest")
    if fits_broadcast(digests, digests.count()):
        matched_texts = texts.join(broadcast(digests), "digest", "left_semi")
    else:
        matched_texts = HotKeySalter(texts, ["digest"]).join(
            texts, digests, "left_semi", by=["doc_id"]
        )
    return (
        matched_texts.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(df, "digest")
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each document's ``doc_id``, ``digest`` and ``text`` (as UTF-8 bytes)."""
    return documents.select(
        "doc_id",
        text_digest().alias("digest"),
        sanitize_text().cast("binary").alias("text"),
    )


def collect_in_blocks(
    df: DataFrame, weight: Column, block_weight: int
) -> Iterator[pa.Table]:
    """Hash-partition the distinct rows into blocks of about ``block_weight`` and collect each as an Arrow table.

    Multiple blocks are materialized as separate partitions, so collecting them all reads each row once.
    """
    distinct_rows = materialize(df.distinct())
    num_blocks = -(-sum_column(distinct_rows, 1 + weight) // block_weight)
    block_col = unique_column_name(distinct_rows, "block")
    partitioned = distinct_rows.withColumn(
        block_col, pmod(xxhash64(*distinct_rows.columns), lit(num_blocks))
    )
    if num_blocks > 1:
        partitioned = materialize(
            partitioned.hint("rebalance", block_col), partition_by=block_col
        )
    for block_id in range(num_blocks):
        table = partitioned.filter(col(block_col) == block_id).drop(block_col).toArrow()
        if table.num_rows:
            yield table.combine_chunks()
