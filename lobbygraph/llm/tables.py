"""Load the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "labels": ("doc_id", "toxic"),
    "pages": ("page_id", "url", "html"),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, dropping any columns not listed in ``TABLE_COLUMNS``."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return df.select(
        *[column for column in TABLE_COLUMNS[name] if column in df.columns]
    )
