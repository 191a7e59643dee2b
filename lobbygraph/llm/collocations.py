"""Find collocations: frequent phrases whose words co-occur far more often than expected by chance."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    lit,
    sequence,
    struct,
)

from lobbygraph.llm.frequent_phrases import frequent_phrases
from lobbygraph.plans.joins import skew_join
from lobbygraph.plans.lineage import materialize_step
from lobbygraph.plans.ordering import top_n_per_group

SCORE_SCALE = 1000


@dataclass(frozen=True)
class CollocationRule:
    """Candidates have 2 to ``longest`` words and occur at least ``min_count`` times in their language.

    A candidate is dropped if a longer one containing it accounts for at least ``absorbed_percent``
    of its occurrences.
    """

    min_count: int = 100
    longest: int = 5
    absorbed_percent: int = 100


def find_collocations(
    documents: DataFrame, rule: CollocationRule = CollocationRule()
) -> DataFrame:
    """Return collocations per ``lang``: ``phrase``, ``count``, ``left_count``, ``right_count``, ``n`` and ``score``.

    Each phrase is split in two at every word boundary. With ``n`` words in the language, a split scores
    exactly ``floor(1000 * count * n / (left_count * right_count))``. The lowest-scoring split is used,
    with ties going to the earliest. See ``frequent_phrases`` for how words and phrases are defined.

    A null ``lang`` is treated as ``und``, null and empty texts have no words, and duplicate rows are
    all counted. Time and memory per text are linear in its length. No other columns are read or
    returned, and empty input returns no rows.
    """

    def score_candidates() -> DataFrame:
        phrases = frequent_phrases(documents, rule.min_count, rule.longest)
        return _find_weakest_splits(
            _drop_subsumed(phrases.filter(col("n_words") > 1), rule.absorbed_percent),
            phrases,
        )

    return materialize_step(documents.sparkSession, score_candidates)


def top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` collocations per language with a 1-based ``rank``.

    Rows are ranked by descending score and count, then by the phrase's UTF-8 bytes.
    """
    ranked = top_n_per_group(
        collocations, ["lang"], [desc("score"), desc("count"), "phrase"], top_n
    )
    return ranked.withColumn("rank", col("place").cast("long")).drop("place")


def _drop_subsumed(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop candidates for which a longer one accounts for at least ``percent`` of the occurrences.

    Checking one-word extensions is enough, since no longer extension can exceed their highest count.
    """
    subphrase_length = col("n_words") - 1
    subphrase = explode(
        array(_slice_phrase(subphrase_length), _slice_phrase(-subphrase_length))
    )
    extension_counts = candidates.filter(subphrase_length > 1).select(
        "lang", subphrase.alias("phrase"), "count"
    )
    max_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("around")
    )
    is_subsumed = 100 * col("around") >= percent * col("count")
    return (
        candidates.join(max_counts, ["lang", "phrase"], "left")
        .filter(~is_subsumed.eqNullSafe(True))
        .drop("around")
    )


def _find_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the lowest-scoring split of each candidate.

    Both parts of a frequent phrase are frequent, so ``phrases`` has their counts. Skew joins are used
    because common words are hot keys.
    """
    splits = candidates.withColumn("cut", explode(sequence(lit(1), col("n_words") - 1)))
    num_phrases = phrases.count()
    for side, word_count in (
        ("left", col("cut")),
        ("right", col("cut") - col("n_words")),
    ):
        part_counts = phrases.select(
            "lang", col("phrase").alias(side), col("count").alias(f"{side}_count")
        )
        splits = skew_join(
            splits.withColumn(side, _slice_phrase(word_count)),
            part_counts,
            ["lang", side],
            num_phrases,
        )
    totals = phrases.filter(col("n_words") == 0).select("lang", col("count").alias("n"))
    splits = skew_join(splits, totals, ["lang"], totals.count())

    count, left, right, n = (
        col(name).cast("decimal(38, 0)")
        for name in ("count", "left_count", "right_count", "n")
    )
    score = call_function("div", SCORE_SCALE * count * n, left * right).alias("score")
    weakest = F.min(struct(score, "cut", "left_count", "right_count")).alias("weakest")
    min_splits = splits.groupBy("lang", "phrase", "count", "n").agg(weakest)
    return min_splits.select(
        "lang",
        "phrase",
        "count",
        "weakest.left_count",
        "weakest.right_count",
        "n",
        "weakest.score",
    )


def _slice_phrase(count: Column) -> Column:
    """Take ``count`` words from the start of ``phrase``, or from the end if ``count`` is negative."""
    return call_function("substring_index", "phrase", lit(" "), count)
