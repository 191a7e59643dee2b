"""Language identification by logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from lobbygraph.llm.arrays import (
    WorkerCache,
    lengths_to_offsets,
    to_list_array,
    iter_text_slices,
    to_struct_array,
)
from lobbygraph.llm.documents import (
    UNDETERMINED_LANGUAGE,
    nondeterministic_udf,
    sanitize_text,
)
from lobbygraph.llm.ngram_features import NUM_FEATURES, SparseRows, ngram_counts, tf_idf
from lobbygraph.llm.sampling import SampleSize, stratified_sample
from lobbygraph.llm.shards import train_on_shards, split_texts
from lobbygraph.llm.softmax_regression import (
    TEMPERATURES,
    Ftrl,
    fit_temperature,
    softmax,
    temperature_losses,
)
from lobbygraph.plans.lineage import short_lived_intermediates
from lobbygraph.plans.projections import unique_column_name
from lobbygraph.sources.tables import create_small_table

SAMPLE_SIZE = SampleSize(rows=20_000, rows_per_stratum=900, text_bytes=32 << 20)
# Maximum number of model weights. N-grams share weights through feature hashing as needed to stay within it.
MAX_WEIGHTS = 1 << 23
# Every fifth text of each language is held out from training for calibration.
CALIBRATE_EVERY = 5
MODEL_SCHEMA = "languages array<string>, idf array<float>, features array<int>, weights array<float>, temperature double"


class LanguageModel(NamedTuple):
    """``weights`` has a row for each of the ``features`` retained after regularisation, and a column per language."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's calibrated language probabilities, one slice of texts at a time."""
        return (softmax(logits / self.temperature) for logits in self.logits(texts))

    def logits(self, texts: pa.Array) -> Iterator[np.ndarray]:
        feature_to_row = np.full(
            _max_features(len(self.languages)), len(self.features), np.int32
        )
        feature_to_row[self.features] = np.arange(len(self.features))
        feature_to_row = np.resize(feature_to_row, NUM_FEATURES)
        weights = np.pad(self.weights, ((0, 1), (0, 0)))
        for chunk in iter_text_slices(texts):
            rows = tf_idf(chunk.to_pylist(), self.idf)
            yield rows._replace(features=feature_to_row.take(rows.features)).times(
                weights
            ).astype(np.float64)


def train_language_model(
    examples: DataFrame,
    sample_size: SampleSize | None = SAMPLE_SIZE,
    optimizer: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train on the rows of ``examples`` with a non-null ``lang`` and a ``text`` that contains a letter.

    N-gram document frequencies are computed over all such rows. The weights are fitted on distinct,
    untruncated texts sampled round-robin across languages, up to ``sample_size``. Any number of languages
    is supported, but the rarest are omitted if the sample cannot fit one text of each. Training time is
    proportional to the sample size times the number of languages. With no usable rows, the model only
    predicts ``und``.

    If ``sample_size`` is None, training runs in Spark tasks over all distinct texts and covers every language.
    """
    labelled = examples.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    idf = _compute_idf(labelled)
    if sample_size is None:
        with short_lived_intermediates():
            return _fit_on_full_dataset(labelled, idf, optimizer)
    sample = _vectorize_sample(stratified_sample(labelled, ["lang"], sample_size), idf)
    if not sample.num_rows:
        return _fallback_model(idf)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    feature_ids = sample["features"].combine_chunks()
    values = sample["values"].combine_chunks().flatten().to_numpy()
    rows = SparseRows(
        lengths_to_offsets(feature_ids.value_lengths().to_numpy()),
        feature_ids.flatten().to_numpy(),
        values,
    )
    rows = rows.hashed_into(_max_features(len(languages)))
    features, column_indices = np.unique(rows.features, return_inverse=True)
    rows = rows._replace(features=column_indices)
    is_calibration = sample["place"].to_numpy() % CALIBRATE_EVERY == 0

    weights = optimizer.fit(
        rows, labels, np.flatnonzero(~is_calibration), (len(features), len(languages))
    )
    temperature = fit_temperature(
        rows.times(weights, np.flatnonzero(is_calibration)), labels[is_calibration]
    )
    is_active = weights.any(axis=1)
    return LanguageModel(
        languages.tolist(), idf, features[is_active], weights[is_active], temperature
    )


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    output_cols: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full ``text``, and its probability ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had no
    training data. Ties are broken alphabetically. Rows are scored independently without a shuffle, in
    time and memory proportional to text length. Existing columns with the output names are replaced.
    Empty input produces empty output.
    """
    model_cache = WorkerCache(documents.sparkSession, LanguageModel, *model)

    def predict(texts: pa.Array) -> pa.Array:
        chunks = [
            (probs.argmax(axis=1), probs.max(axis=1))
            for probs in model_cache.get().probabilities(texts)
        ]
        top_labels, top_probs = map(np.concatenate, zip(*chunks))
        return to_struct_array(
            language=pa.array(model_cache.get().languages).take(top_labels),
            chance=top_probs,
        )

    temp_col = unique_column_name(documents, "guess")
    pred = col(temp_col)
    is_known = _has_letter() & (pred.language != UNDETERMINED_LANGUAGE)
    exprs = (
        when(is_known, pred.language).otherwise(UNDETERMINED_LANGUAGE),
        when(is_known, pred.chance).otherwise(0.0),
    )
    predictions = documents.withColumn(
        temp_col,
        nondeterministic_udf(predict, "language string, chance double")(
            sanitize_text()
        ),
    )
    return predictions.withColumns(dict(zip(output_cols, exprs))).drop(temp_col)


def keep_identified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score``, setting ``lang`` to the prediction."""
    score_col = unique_column_name(documents, "score")
    identified = identify_language(documents, model, ("lang", score_col))
    return identified.filter(
        (col("lang") != UNDETERMINED_LANGUAGE) & (col(score_col) >= min_score)
    ).drop(score_col)


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    create_small_table(
        spark, [model._replace(weights=model.weights.ravel())], MODEL_SCHEMA
    ).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    row = spark.read.schema(MODEL_SCHEMA).parquet(path).first()
    idf = np.array(row.idf, np.float32)
    features = np.array(row.features, np.int32)
    weights = np.array(row.weights, np.float32).reshape(-1, len(row.languages))
    return LanguageModel(row.languages, idf, features, weights, row.temperature)


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _max_features(num_languages: int) -> int:
    return max(1, min(NUM_FEATURES, MAX_WEIGHTS // num_languages))


def _fallback_model(idf: np.ndarray) -> LanguageModel:
    return LanguageModel(
        [UNDETERMINED_LANGUAGE],
        idf,
        np.zeros(0, np.int32),
        np.zeros((0, 1), np.float32),
        1.0,
    )


def _encode_labels(rows: pa.Table | pa.RecordBatch, languages: list[str]) -> np.ndarray:
    return pc.index_in(rows["lang"], pa.array(languages)).to_numpy()


def _fit_on_full_dataset(
    labelled: DataFrame, idf: np.ndarray, optimizer: Ftrl
) -> LanguageModel:
    split = split_texts(labelled, ["lang"], CALIBRATE_EVERY)
    languages = sorted(
        row.lang for row in split.training.select("lang").distinct().collect()
    )
    if not languages:
        return _fallback_model(idf)
    num_features = _max_features(len(languages))

    def train_shard(shard: pa.Table, *state: np.ndarray) -> None:
        chunks = (
            tf_idf(chunk.to_pylist(), idf).hashed_into(num_features)
            for chunk in iter_text_slices(shard["text"].combine_chunks())
        )
        lengths, features, values = map(
            np.concatenate,
            zip(*[(np.diff(offsets), *rest) for offsets, *rest in chunks]),
        )
        rows = SparseRows(lengths_to_offsets(lengths), features, values)
        labels = _encode_labels(shard, languages)
        optimizer.descend(
            *(flat.reshape(num_features, -1) for flat in state),
            rows,
            labels,
            np.arange(len(labels)),
        )

    linear_accum, squared_grad_accum = np.zeros(
        (2, num_features * len(languages)), np.float32
    )
    train_on_shards(split, train_shard, linear_accum, squared_grad_accum)
    weights = optimizer.weights(linear_accum, squared_grad_accum).reshape(
        num_features, -1
    )
    active_features = np.flatnonzero(weights.any(axis=1)).astype(np.int32)
    model = LanguageModel(
        languages, idf, active_features, weights[active_features], 1.0
    )
    return model._replace(
        temperature=_fit_temperature_distributed(split.calibrating, model)
    )


def _fit_temperature_distributed(
    calibration_set: DataFrame, model: LanguageModel
) -> float:
    """Compute the same result as ``fit_temperature``, summing the losses on the executors."""
    count = calibration_set.count()
    if count == 0:
        return 1.0
    model_cache = WorkerCache(calibration_set.sparkSession, LanguageModel, *model)

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = model_cache.get()
        loss_sums = np.zeros((len(TEMPERATURES), 2))
        for batch in batches:
            labels = _encode_labels(batch, local_model.languages)
            loss_sums += temperature_losses(
                np.concatenate(list(local_model.logits(batch["text"]))), labels
            )
        yield pa.record_batch(
            {
                "temperature": TEMPERATURES,
                "labelled": loss_sums[:, 0],
                "unknown": loss_sums[:, 1],
            }
        )

    partial_losses = calibration_set.mapInArrow(
        sum_losses, "temperature double, labelled double, unknown double"
    )
    totals = partial_losses.groupBy("temperature").agg(
        F.sum(count * col("labelled") + col("unknown")).alias("loss")
    )
    return totals.orderBy("loss", "temperature").first().temperature


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF. Every text has a space, so the maximum document frequency equals the number of texts."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_FEATURES, np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                np.add.at(doc_counts, ngram_counts(texts.to_pylist()).features, 1)
        seen_features = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": seen_features, "texts": doc_counts[seen_features]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _vectorize_sample(sample: DataFrame, idf: np.ndarray) -> pa.Table:
    """Collect the TF-IDF ``features`` and ``values`` of the sampled texts, sorted by ``lang`` and ``place``."""

    def vectorize(texts: pa.Array) -> pa.Array:
        arrays = []
        for chunk in iter_text_slices(texts):
            offsets, features, values = tf_idf(chunk.to_pylist(), idf)
            lengths = np.diff(offsets)
            arrays.append(
                to_struct_array(
                    features=to_list_array(features, lengths),
                    values=to_list_array(values, lengths),
                )
            )
        return pa.concat_arrays(arrays)

    vector = nondeterministic_udf(
        vectorize, "features array<int>, values array<float>"
    )("text")
    table = (
        sample.select("lang", "place", vector.alias("vector"))
        .select("lang", "place", "vector.*")
        .toArrow()
    )
    return table.sort_by([("lang", "ascending"), ("place", "ascending")])
