"""Small test corpora. All prose is generated from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh ly".split(),
    "de": "sch ein ung ge ber ach lich keit ü ß tz pf".split(),
    "ru": "про ст ени ова ть ый ко на ли щ".split(),
}

# Column names that the operators use for output or intermediate values.
CLASHING_COLUMNS = (
    "digest digest_ found salt salts hot_key guess group serial words votes rank row start length offset node "
    "score leaks replaced removed kept licenses sequence_id component_id vector key"
).split() + ["odd.name"]


def generate_prose(seed: int, num_words: int, language: str = "en") -> str:
    """Generate a single line of synthetic text made of eight-word sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, num_words, 8)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [lit("own").alias(name) for name in CLASHING_COLUMNS]
    return df.select(
        "*", *extra_columns, create_map(lit("a"), lit(1)).alias("properties")
    )


def assert_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, added_columns: set[str]
) -> None:
    """Assert that each input and added column appears exactly once and that the other clashing columns are unchanged."""
    assert sorted(result_df.columns) == sorted({*input_df.columns, *added_columns})
    row = result_df.first()
    assert all(
        row[name] == "own" for name in CLASHING_COLUMNS if name not in added_columns
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, a duplicate row, and a duplicate id with different texts."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n"),
        (None, generate_prose(904, 90)),
        (None, None),
        (905, generate_prose(905, 30_000)),
        (906, generate_prose(906, 90)),
        (906, generate_prose(906, 90)),
        (907, generate_prose(907, 90)),
        (907, generate_prose(908, 90, "ru") + " \N{GRINNING FACE}\0"),
    ]


def canonicalize_rows(rows) -> list[str]:
    return sorted(repr(tuple(row)) for row in rows)
