"""Score document toxicity with a convolutional network (``text_cnn``) calibrated per language."""

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, rint

from lobbygraph.llm.arrays import WorkerCache, iter_batch_slices, iter_text_slices
from lobbygraph.llm.calibration import Calibration, fit_calibration
from lobbygraph.llm.documents import (
    nondeterministic_udf,
    language_or_default,
    sanitize_text,
)
from lobbygraph.llm.shards import SHARD_BYTES, Split, train_on_shards, split_texts
from lobbygraph.llm.text_cnn import (
    BUCKET_BITS,
    INITIAL_ACCUMULATOR,
    CnnTrainer,
    BucketCounts,
    Network,
    ForwardPass,
    Words,
    hash_words,
)
from lobbygraph.plans.joins import count_and_skew_join
from lobbygraph.plans.lineage import short_lived_intermediates
from lobbygraph.sources.tables import create_small_table

# Hold out every fifth text per language and label for calibration.
CALIBRATE_EVERY = 5
# Calibration bins texts by logit, rounded to the nearest 1 / LOGIT_STEPS.
LOGIT_STEPS = 256
DEFAULT_SCORE_THRESHOLD = 0.3
MODEL_SCHEMA = (
    "buckets array<int>, embeddings array<array<float>>, filters array<array<array<float>>>, biases array<float>, "
    "output array<float>, slope double, offset double, shifts map<string,double>"
)


class ToxicityModel(NamedTuple):
    network: Network
    calibration: Calibration


def with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join documents to their 0/1 ``toxic`` labels on ``doc_id``. Conflicting labels resolve to 1."""
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    resolved_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    return count_and_skew_join(
        documents.select("doc_id", "text", "lang"), resolved_labels, ["doc_id"]
    )


def train_toxicity_model(
    examples: DataFrame,
    trainer: CnnTrainer = CnnTrainer(),
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train and calibrate a model on all rows of ``examples`` (``text``, ``lang``) where ``toxic`` is 0 or 1.

    Texts are deduplicated per language and label, and each is used in full for either training or
    calibration. Tasks train on shards of about ``shard_bytes``, and the model is independent of the input
    partitioning. A null ``lang`` is treated as ``und`` and null text as empty. With no examples, the
    model scores every text 0.1.
    """
    toxic = col("toxic").cast("int")
    labeled_df = examples.filter(toxic.isin(0, 1)).select(
        language_or_default().alias("lang"),
        toxic.alias("toxic"),
        sanitize_text().alias("text"),
    )
    with short_lived_intermediates():
        split = split_texts(labeled_df, ["lang", "toxic"], CALIBRATE_EVERY, shard_bytes)
        network = _train_network(split, trainer)
        return ToxicityModel(network, _calibrate_network(split.calibrating, network))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    language_col: str = "lang",
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``predicted`` (1 if ``score >= threshold``, else 0).

    The network sees only the text. ``language_col`` selects the calibration applied to its output, and
    a null or unknown language falls back to the global calibration. Texts are scored in full, in time
    and memory linear in their length, and a toxic sentence is not diluted by the surrounding text.
    Null text is treated as empty. Rows are scored independently, without a shuffle. Existing ``score``
    and ``predicted`` columns are overwritten, and empty input produces empty output.
    """
    predictor = WorkerCache(documents.sparkSession, _Reader.of, *model.network)
    calibration = model.calibration

    def predict_proba(texts: pa.Array, languages: pa.Array) -> pa.Array:
        return pa.array(
            calibration.chances(predictor.get().logits(texts), languages.to_pylist())
        )

    scored_df = documents.withColumn(
        "score",
        nondeterministic_udf(predict_proba, "double")(
            sanitize_text(), language_or_default(language_col)
        ),
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    row = (*(weights.tolist() for weights in model.network), *model.calibration)
    create_small_table(spark, [row], MODEL_SCHEMA).write.parquet(path)


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    buckets, *weights, slope, offset, shifts = (
        spark.read.schema(MODEL_SCHEMA).parquet(path).first()
    )
    network = Network(
        np.array(buckets, np.int32),
        *(np.array(tensor, np.float32) for tensor in weights)
    )
    return ToxicityModel(network, Calibration(slope, offset, shifts))


class _Reader:
    """Inference wrapper that pairs a network with its lookup table from hash bucket to embedding row."""

    def __init__(self, network: Network) -> None:
        self._network = network
        self._rows = network.row_of_bucket()

    @classmethod
    def of(cls, *weights: np.ndarray) -> "_Reader":
        return cls(Network(*weights))

    def logits(self, texts: pa.Array) -> np.ndarray:
        hashed_batches = (
            hash_words(batch.to_pylist()) for batch in iter_text_slices(texts)
        )
        indexed_batches = (
            words._replace(ids=self._rows.take(words.ids)) for words in hashed_batches
        )
        return np.concatenate(
            [ForwardPass(self._network, words).logits for words in indexed_batches]
        )


def _count_buckets(train_df: DataFrame, min_doc_freq: int) -> BucketCounts:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts, positive_counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in iter_batch_slices(batches):
            doc_indices, buckets = hash_words(batch["text"].to_pylist()).held()
            np.add.at(doc_counts, buckets, np.int32(1))
            np.add.at(positive_counts, buckets, batch["toxic"].to_numpy()[doc_indices])
        seen = np.flatnonzero(doc_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "bucket": seen,
                "texts": doc_counts[seen],
                "positives": positive_counts[seen],
            }
        )

    partial_counts = train_df.select("text", "toxic").mapInArrow(
        count_partition, "bucket int, texts int, positives int"
    )
    bucket_counts = partial_counts.groupBy("bucket").agg(
        *[F.sum(name).alias(name) for name in ("texts", "positives")]
    )
    frequent_buckets = (
        bucket_counts.filter(col("texts") >= min_doc_freq).toArrow().sort_by("bucket")
    )
    totals = train_df.agg(count("*"), count_if(col("toxic") == 1)).first()
    return BucketCounts(
        *(column.to_numpy() for column in frequent_buckets.columns), *totals
    )


def _train_network(split: Split, trainer: CnnTrainer) -> Network:
    initial = trainer.initial(
        _count_buckets(split.training, trainer.least_texts), np.random.default_rng(0)
    )
    buckets = WorkerCache(split.training.sparkSession, np.asarray, initial.buckets)
    shapes = [*map(np.shape, initial[1:])]
    wave_trainer = replace(trainer, steps=-(-trainer.steps // max(split.waves, 1)))

    def train_shard(shard: pa.Table, *state: np.ndarray) -> None:
        hashed_batches = [
            hash_words(batch.to_pylist())
            for batch in iter_text_slices(shard["text"].combine_chunks())
        ]
        network, squared_grads = (
            Network.viewing(buckets.get(), flat, shapes) for flat in state
        )
        rng = np.random.default_rng(1 + shard["shard"][0].as_py())
        wave_trainer.descend(
            network,
            squared_grads,
            Words(*map(np.concatenate, zip(*hashed_batches))),
            shard["toxic"].to_numpy(),
            rng,
        )

    weights = initial.flat_weights()
    train_on_shards(
        split, train_shard, weights, np.full_like(weights, INITIAL_ACCUMULATOR)
    )
    return Network.viewing(initial.buckets, weights, shapes)


def _calibrate_network(calibration_df: DataFrame, network: Network) -> Calibration:
    predictor = WorkerCache(calibration_df.sparkSession, _Reader.of, *network)

    def predict_logits(texts: pa.Array) -> pa.Array:
        return pa.array(predictor.get().logits(texts))

    binned_logit = (
        rint(nondeterministic_udf(predict_logits, "double")("text") * LOGIT_STEPS)
        / LOGIT_STEPS
    )
    scored_df = calibration_df.select(binned_logit.alias("logit"), "toxic", "lang")
    histogram = scored_df.groupBy(*scored_df.columns).count().toArrow()
    sorted_histogram = histogram.sort_by(
        [(name, "ascending") for name in scored_df.columns]
    )
    return fit_calibration(*(column.to_numpy() for column in sorted_histogram.columns))
