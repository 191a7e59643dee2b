"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. All but the last stage preserve their input columns. Every stage
accepts nulls, duplicate rows and extra columns, and returns an empty result for empty input.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from lobbygraph.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    count_hits_per_item,
)
from lobbygraph.llm.documents import text_digest
from lobbygraph.llm.language import keep_identified
from lobbygraph.llm.near_duplicates import drop_near_duplicates
from lobbygraph.llm.pii import replace_personal_data
from lobbygraph.llm.queries import language_model, surrogate_key, training_sequences
from lobbygraph.llm.tables import load_table
from lobbygraph.plans.joins import count_and_skew_join
from lobbygraph.plans.lineage import materialize
from lobbygraph.plans.projections import unique_column_name
from lobbygraph.session import build_session, configured

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_ARROW_BATCH_SIZE = "4m"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Predict ``lang`` with a model trained on the corpus's labelled documents.

    Drops documents whose text is null, has no letters or has no language with probability of at least 0.5.
    """
    _set_default_arrow_batch_size(spark)
    return keep_identified(docs, language_model(load_table(spark, sf_dir, "documents")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the lowest-id row per cluster."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the corpus's benchmark. Null and empty texts are kept."""
    _set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` where the text changed."""
    replacements_col = unique_column_name(docs, "replaced")
    pseudonymised_df = replace_personal_data(
        docs, surrogate_key(spark), replacements_col
    )
    if "n_chars" in docs.columns:
        n_chars = when(size(replacements_col) > 0, length("text")).otherwise(
            col("n_chars")
        )
        pseudonymised_df = pseudonymised_df.withColumn("n_chars", n_chars)
    return pseudonymised_df.drop(replacements_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all token ids into padded 4,096-token sequences with segment metadata. Null text is treated as empty."""
    _set_default_arrow_batch_size(spark)
    return training_sequences(docs)


def count_benchmark_hits(
    spark: SparkSession, input_df: DataFrame, clean_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Count the dropped documents per benchmark item. Only the dropped texts are rescanned."""
    input_texts, clean_texts = (
        docs.select(text_digest().alias("digest"), "text")
        for docs in (input_df, clean_df)
    )
    dropped_df = count_and_skew_join(
        input_texts,
        input_texts.select("digest").subtract(clean_texts.select("digest")),
        ["digest"],
        "left_semi",
    )
    return count_hits_per_item(
        find_leaks(dropped_df, load_table(spark, sf_dir, "benchmark"))
    )


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, since executors retain their largest batch's buffers across stages.

    Stages are evaluated lazily when the caller writes them, so ``run`` is responsible for restoring the setting.
    """
    spark.conf.set(
        ARROW_BATCH_BYTES, spark.conf.get(ARROW_BATCH_BYTES, DEFAULT_ARROW_BATCH_SIZE)
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet.

    If ``output_dir`` is given, each result is saved there under its stage name, along with a
    ``benchmark_hits`` table. The session configuration is restored on return.
    """
    docs = load_table(spark, sf_dir, "documents")
    with configured(
        spark,
        {
            ARROW_BATCH_BYTES: spark.conf.get(
                ARROW_BATCH_BYTES, DEFAULT_ARROW_BATCH_SIZE
            )
        },
    ):
        for name, stage in STAGES:
            input_df, docs = docs, materialize(
                stage(spark, docs, sf_dir), output_dir and f"{output_dir}/{name}"
            )
            if output_dir and stage is decontaminate:
                count_benchmark_hits(spark, input_df, docs, sf_dir).write.parquet(
                    f"{output_dir}/benchmark_hits"
                )
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn a folder of documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus, arguments.output)
