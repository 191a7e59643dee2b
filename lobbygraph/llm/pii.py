"""Replacing personal data by keyed surrogates, with built-in functions only.

Texts stay readable and consistent: all mentions of an entity, in any document, get the same
surrogate, different entities get different ones, and none is a value found in the corpus itself.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    length,
    lit,
    row_number,
    sequence,
    sign,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lobbygraph.llm.documents import sanitize_text, join_findings
from lobbygraph.llm.mentions import FEMALE, MALE, find_mentions
from lobbygraph.llm.pii_detection import strip_calling_code
from lobbygraph.llm.surrogates import (
    interleave,
    keyed_seed,
    generate_surrogate,
    format_like_mention,
)
from lobbygraph.plans.joins import HotKeySalter, repartition_across_cores
from lobbygraph.plans.lineage import materialize_step, materialize

ENTITY_KEY_COLUMNS = ["kind", "value"]
# Most entities keep their first proposal. The others make this many at once.
ATTEMPTS_PER_RETRY = 16


def replace_personal_data(
    documents: DataFrame,
    key: str,
    name: str = "replaced",
    given_names: DataFrame | None = None,
) -> DataFrame:
    """Put surrogates in place of the personal data in ``text``, and list them in ``replaced``.

    It finds mail addresses, phone, card, bank account and social security numbers, IP addresses,
    secrets and the names of persons; ``find_mentions`` says how a table of ``given_names`` widens that.
    ``replaced`` has each mention's ``start`` and ``end`` in bytes of the original text, its ``kind`` and
    its ``surrogate``, and never the original. It takes the place of any column of that name.

    Texts without any, empty and null ones among them, stay exactly as they are and have an empty list.
    Copies and repeated rows get the same result, and no rows give no rows. A text costs time and memory
    in proportion to its length, and values of any length are replaced whole.

    The same ``key`` and corpus give the same surrogates. Keep the key secret, and query plans too,
    since they hold a value derived from it.
    """

    def findings() -> DataFrame:
        mentions = materialize(find_mentions(documents, given_names))
        meanings = materialize(_resolve_entities(mentions))
        assigned = assign_surrogates(
            materialize(meanings.select("entity.*").distinct()), key
        )
        table = meanings.join(
            assigned.select(struct(*ENTITY_KEY_COLUMNS).alias("entity"), "surrogate"),
            "entity",
        )
        resolved = HotKeySalter(meanings, ENTITY_KEY_COLUMNS, "n_mentions").join(
            mentions, table
        )
        spelled = format_like_mention(
            *map(col, ("mention", "kind", "value", "surrogate"))
        ).alias("surrogate")
        listed = sort_array(
            collect_list(struct("start", "end", "entity.kind", spelled))
        )
        return resolved.groupBy("digest").agg(listed.alias("found"))

    replaced = col(name)
    return (
        join_findings(
            documents, materialize_step(documents.sparkSession, findings), name
        )
        .withColumn(
            "text",
            when(replaced.isNotNull(), _apply_replacements(replaced)).otherwise(
                col("text")
            ),
        )
        .withColumn(name, coalesce(replaced, array()))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A ``surrogate`` for each row of a stored table of distinct entities.

    Every entity proposes stand-ins. One is refused if it is a real value or already given away, in
    whatever kind. Of rivals for the same one the earlier attempt wins, then the lower seed. Whoever
    gets nothing tries again.
    """
    waiting = entities.select(*ENTITY_KEY_COLUMNS)
    taken = entities.select(strip_calling_code(col("value")).alias("surrogate"))
    kind = col("kind")
    value = col("value")
    attempt = col("attempt")
    seed = keyed_seed(key, concat_ws(" ", kind, attempt, value))
    stand_in = generate_surrogate(kind, value, col("seed"), attempt)
    assigned, attempts = [], range(1)
    while not assigned or not waiting.isEmpty():
        numbers = explode(sequence(lit(attempts[0]), lit(attempts[-1])))
        seeded = (
            repartition_across_cores(waiting, ENTITY_KEY_COLUMNS)
            .withColumn("attempt", numbers)
            .withColumn("seed", seed)
        )
        granted = materialize(
            _resolve_proposals(seeded.withColumn("surrogate", stand_in), taken)
        )
        assigned.append(granted)
        taken = taken.union(granted.select("surrogate"))
        waiting = materialize(waiting.join(granted, ENTITY_KEY_COLUMNS, "left_anti"))
        attempts = range(attempts.stop, attempts.stop + ATTEMPTS_PER_RETRY)
    return reduce(DataFrame.union, assigned)


def _resolve_entities(mentions: DataFrame) -> DataFrame:
    """The ``entity`` that each kind and value of the mentions stands for, as the whole corpus has it.

    A given name takes the gender that most of its mentions suggest. A phone number without a calling
    code takes the code that it has elsewhere, if there is just one.
    """
    kind = col("kind")
    value = col("value")
    gender = sign("votes")
    counted = mentions.groupBy(*ENTITY_KEY_COLUMNS).agg(
        count("*").alias("n_mentions"), F.sum("gender").alias("votes")
    )
    gendered = when(
        kind == "given_name",
        when(gender == FEMALE, "female_name").when(gender == MALE, "male_name"),
    )
    namesakes = Window.partitionBy(kind, strip_calling_code(value))
    with_code = collect_set(when(~value.startswith(" "), value)).over(namesakes)
    completed = when(size(with_code) == 1, with_code[0]).otherwise(value)
    return counted.withColumn(
        "entity",
        struct(coalesce(gendered, kind).alias("kind"), completed.alias("value")),
    )


def _apply_replacements(replaced: Column) -> Column:
    def rebuilt(data: Column) -> Column:
        firsts = array_prepend(replaced["end"], 0)
        stops = array_append(replaced["start"], length(data))
        gaps = zip_with(
            firsts,
            stops,
            lambda first, stop: substring(data, first + 1, stop - first).cast("string"),
        )
        return interleave(gaps, replaced["surrogate"])

    # As the argument of a lambda the text is turned into bytes once, and not again for every gap.
    return transform(array(sanitize_text().cast("binary")), rebuilt)[0]


def _resolve_proposals(proposals: DataFrame, taken: DataFrame) -> DataFrame:
    """Rivals are settled by an aggregation first, so a stand-in that many want is no hot key of the join."""
    claims = proposals.groupBy("surrogate").agg(
        F.min(struct("attempt", "seed", *ENTITY_KEY_COLUMNS)).alias("winner")
    )
    free = claims.join(taken, "surrogate", "left_anti").select("surrogate", "winner.*")
    choice = row_number().over(
        Window.partitionBy(*ENTITY_KEY_COLUMNS).orderBy("attempt")
    )
    return (
        free.withColumn("choice", choice)
        .filter(col("choice") == 1)
        .select(*ENTITY_KEY_COLUMNS, "surrogate")
    )
