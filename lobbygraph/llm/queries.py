"""Queries that run each corpus operator over a full table with production settings, given ``(spark, data_dir)``.

``data_dir`` contains the tables in ``lobbygraph.llm.tables``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
)

from lobbygraph.llm.collocations import find_collocations, top_collocations
from lobbygraph.llm.decontamination import find_leaks
from lobbygraph.llm.documents import sanitize_text
from lobbygraph.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from lobbygraph.llm.license_templates import FAMILY_NAMES, NOTICES
from lobbygraph.llm.licenses import format_labels, scan_licenses
from lobbygraph.llm.main_text import extract_main_text
from lobbygraph.llm.minhash import SimilarityRule
from lobbygraph.llm.near_duplicates import near_duplicate_groups
from lobbygraph.llm.packing import pack_documents, place_pieces
from lobbygraph.llm.pii import replace_personal_data
from lobbygraph.llm.repeated_lines import remove_repeated_lines
from lobbygraph.llm.repeated_strings import remove_repeated_strings
from lobbygraph.llm.spans import count_covered_bytes
from lobbygraph.llm.tables import load_table
from lobbygraph.llm.text_units import UnitExtractor
from lobbygraph.llm.tokens import tokenize_and_chunk
from lobbygraph.llm.toxicity import score_toxicity, train_toxicity_model, with_labels
from lobbygraph.llm.vector_search import build_index, quantize_embeddings, top_k
from lobbygraph.llm.whitening import (
    exact_deviation,
    fit_whitening,
    identity_error,
    whiten,
)
from lobbygraph.plans.lineage import short_lived_intermediates, materialize

LOGGER = logging.getLogger(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
WINDOW = 4096
QUERY_EVERY, NEIGHBOURS = 50, 5
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
COMPONENTS = 32
COLLOCATIONS_PER_LANGUAGE = 2000

# Spark redacts the value of any config key containing "secret" wherever it lists the configuration.
SURROGATE_SECRET_CONF = "spark.lobbygraph.surrogateSecret"
INSECURE_DEFAULT_KEY = "lobbygraph-trial"


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(
        load_table(spark, data_dir, "documents"),
        _tokenizer_file(tokenizer_dir),
        END_ID,
        WINDOW,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return place_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens"), WINDOW
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items and their positions."""
    with_leaks = find_leaks(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_distinct("leaks.item_id")
    return with_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(item_ids).alias("n_items"),
        "leaks",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, and report the number and kinds of replacements."""
    pseudonymized = replace_personal_data(
        load_table(spark, data_dir, "documents"), surrogate_key(spark)
    )
    kinds = array_join(sort_array(array_distinct("replaced.kind")), ",")
    return pseudonymized.select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        kinds.alias("kinds"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% held-out split."""
    documents = load_table(spark, data_dir, "documents")
    predictions = identify_language(documents, language_model(documents))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. The base metrics count only the family names MIT, Apache and GPL."""
    scanned = scan_licenses(
        load_table(spark, data_dir, "documents"), FAMILY_NAMES + NOTICES
    )
    matches = col("licenses")
    base_matches = col("base")
    return scanned.withColumn(
        "base", F.filter(matches, lambda match: match.template < len(FAMILY_NAMES))
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.first_word).alias("first_word"),
        array_max(base_matches.first_word).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches.score), lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose five-word shingles have a Jaccard similarity of at least 85%."""
    return near_duplicate_groups(
        load_table(spark, data_dir, "documents"), SimilarityRule(percent=85)
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings, returning each document's removed spans and a digest of the rest.

    Repeated passages of over 50 words are also reported, since many are shorter than 400 bytes.
    """
    return remove_repeated_strings(
        load_table(spark, data_dir, "documents"), length=400, passage_words=51
    ).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        count_covered_bytes(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "removed",
        (size("passages") > 0).alias("has_repeated_passage"),
        count_covered_bytes(col("passages")).alias("n_passage_bytes"),
        "passages",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and return each document's text and removed spans."""
    return remove_repeated_lines(
        load_table(spark, data_dir, "documents"), UnitExtractor(min_words=1)
    ).select(
        "doc_id",
        "text",
        count_covered_bytes(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        "removed",
        count_covered_bytes(
            F.filter("removed", lambda span: span.kind == "passage")
        ).alias("n_passage_bytes"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top five inner-product matches of each one whose id is divisible by 50."""
    vectors = quantize_embeddings(load_table(spark, data_dir, "embeddings"))
    return top_k(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_EVERY == 0),
        NEIGHBOURS,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(load_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to integers and return its 32 whitened components, with the whitening error."""
    vectors = quantize_embeddings(load_table(spark, data_dir, "embeddings"), GRID_STEPS)
    vector = col("vector")
    n_dims = vectors.agg(F.max(size(vector))).first()[0] or 0
    padded = concat(vector, array_repeat(lit(0.0), n_dims - size(vector)))
    shifted = materialize(
        vectors.withColumn("vector", transform(padded, lambda x: x + GRID_ORIGIN))
    )
    model = fit_whitening(shifted, COMPONENTS, "vector")
    deviation = exact_deviation(shifted, "vector").alias("deviation")
    whitened = materialize(
        whiten(shifted, model, "vector").select("vec_id", deviation, "whitened")
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.n_vectors).cast("long").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained)[col("place")].alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with counts of the phrase, its two parts and all words."""
    scored = find_collocations(load_table(spark, data_dir, "documents"))
    ranked = top_collocations(scored, COLLOCATIONS_PER_LANGUAGE)
    renamed = ranked.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r"}
    )
    return renamed.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with models trained without the 25% held-out split.

    The language used to select the threshold is detected from the text, so a score depends only on the text.
    """
    documents = load_table(spark, data_dir, "documents")
    with short_lived_intermediates():
        examples = materialize(
            with_labels(
                documents, load_table(spark, data_dir, "labels").filter(~_is_held_out())
            )
        )
        lang_model = train_language_model(examples, sample_size=None)
        toxicity_model = train_toxicity_model(examples)
    scored = score_toxicity(
        identify_language(documents.select("doc_id", "text"), lang_model),
        toxicity_model,
        "lang_pred",
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "lang_pred"
    )


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into padded sequences of 4,096 token ids."""
    return pack_documents(documents, _tokenizer_file(tokenizer_dir), END_ID, WINDOW)


def language_model(documents: DataFrame) -> LanguageModel:
    """Train a language identification model on the labelled documents outside the 25% held-out split."""
    return train_language_model(documents.filter(~_is_held_out()))


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for PII surrogates, falling back to an insecure key meant only for testing."""
    secret = spark.conf.get(SURROGATE_SECRET_CONF, None)
    if secret is None:
        LOGGER.warning(
            "%s is not set, so anybody can work out which value a surrogate stands for",
            SURROGATE_SECRET_CONF,
        )
    return secret or INSECURE_DEFAULT_KEY


def _tokenizer_file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
