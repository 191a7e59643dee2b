"""Finding the mentions of identifiers and persons in texts, with built-in functions only.

One fixed pattern cuts a text into *tokens*, which are identifiers, titles and words that could be
names. Each becomes a row. Windows over a text's rows then tell a name's parts by their positions, and
find the same words where they stand alone. So the cost is that of sorting a text's tokens, however
many different names it has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    desc,
    lag,
    lead,
    left,
    lit,
    lower,
    nullifzero,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    sign,
    split,
    substring_index,
    upper,
    when,
)

from lobbygraph.llm.documents import text_digest, sanitize_text
from lobbygraph.llm.person_names import (
    COMMON_WORDS,
    FEMALE_NAMES,
    FEMALE_TITLES,
    FUNCTION_WORDS,
    MALE_NAMES,
    MALE_TITLES,
    OTHER_TITLES,
    PARTICLES,
)
from lobbygraph.llm.pii_detection import (
    END,
    IDENTIFIER,
    START,
    canonicalize,
    classify_identifier,
    may_contain_identifier,
)
from lobbygraph.plans.joins import skew_join, effective_row_count
from lobbygraph.plans.lineage import checkpoint_with_count

FEMALE, MALE = 1, -1
# So many characters on either side of a token are enough for the words that the rules look for there.
CONTEXT_LENGTH = 24

# In capitals a title looks like any abbreviation, so it needs its dot and a name in capitals.
_TITLE_CASE = r"(?=\p{Lu}\p{Ll}|\p{Lu}++\.(?: \p{Lu}{2}|\z))"
_TITLE = f"{_TITLE_CASE}(?iu:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES})"
_CASED_WORD = (
    rf"(?=\p{{Lu}})(?!(?i:{PARTICLES}|der|den) \p{{Lu}}).[\p{{LC}}\p{{M}}]++{END}"
)
_UNCASED_WORD = r"(?<!\p{L})\p{Lo}[\p{Lo}\p{Lm}\p{M}]*+"
# What may stand between two words of one name: a space, initials, particles and a prefix like that of O'Brien.
_NAME_CONNECTOR = rf"[ \xA0](?:\p{{Lu}}\. ?|(?i:{PARTICLES}) )*+(?:\p{{L}}['’]|[ae]l-)?"
TOKEN = rf"{START}(?:{IDENTIFIER}|{_TITLE}{END}|{_CASED_WORD}(?:-{_CASED_WORD})*+|{_UNCASED_WORD})"
POSSIBLE_PERSON = rf"(?=[\p{{Lu}}\p{{Lo}}]){START}(?:{_TITLE}|{_CASED_WORD}|{_UNCASED_WORD}){_NAME_CONNECTOR}[\p{{Lu}}\p{{Lo}}]"

SENTENCE_START = r"""(?:^|[.!?:\n"“])\W*\z"""
DATE_BEFORE = r"(?i)(?:\b(?:in|of|since|until|from|last|next|this|every|early|late|mid)|\d(?:st|nd|rd|th)?)[ -]\z"
NO_NAME_AFTER = r"^(?:,? \d| (?:I|we|you)\b)"
VERB_OR_POSSESSIVE_AFTER = (
    r"^(?:['’]s| (?:said|says|told|wrote|is|was|has|had|\p{Ll}+ed))\b"
)


def find_mentions(
    documents: DataFrame, given_names: DataFrame | None = None
) -> DataFrame:
    """Each ``mention`` in each distinct text: its ``digest``, ``start`` and ``end`` in bytes, ``kind`` and ``value``.

    A person is named after a title or a known given name. ``given_names`` (``name``, ``gender``) adds
    any number of those to the built-in ones, as ``female``, ``male`` or neither. A mention of the kind
    ``given_name`` has the ``gender`` that the list or its title suggests, as 1 for female and -1 for male.
    """
    text = col("text").cast("string")
    suspects = documents.filter(
        may_contain_identifier(text) & text.rlike(START + IDENTIFIER)
        | text.rlike(POSSIBLE_PERSON)
    )
    texts = suspects.select(
        text_digest().alias("digest"), sanitize_text().alias("text")
    ).dropDuplicates(["digest"])
    words = _split_into_mentions(
        _with_name_roles(_join_given_names(_extract_tokens(texts), given_names))
    )

    mention, role = col("mention"), col("role")
    role_in_text = F.min(role).over(Window.partitionBy("digest", lower(mention)))
    kind = coalesce("kind", role, when(_is_likely_name(mention), role_in_text))
    found = words.withColumn("kind", kind).dropna(subset="kind")
    end = col("start") + octet_length(mention)
    value = canonicalize(col("kind"), mention)
    return found.select(
        "digest",
        "start",
        end.alias("end"),
        "mention",
        "kind",
        value.alias("value"),
        "gender",
    )


def _over_text_window(function: Column) -> Column:
    return function.over(Window.partitionBy("digest").orderBy("place"))


def _lag_in_text(value: Column | str) -> Column:
    return _over_text_window(lag(value))


def _extract_tokens(texts: DataFrame) -> DataFrame:
    """A row for each ``token`` with the ``gap`` before it, its ``end``, its context and any ``kind`` of identifier."""
    gaps = split("text", TOKEN)
    tokens = regexp_extract_all("text", lit(TOKEN), 0)
    pairs = posexplode(arrays_zip(gaps.alias("gap"), tokens.alias("token"))).alias(
        "place", "pair"
    )
    token = col("token")
    before = concat_ws("", _lag_in_text("token"), "gap")
    surroundings = {
        "end": _over_text_window(F.sum(octet_length("gap") + octet_length(token))).cast(
            "int"
        ),
        "before": right(before, lit(CONTEXT_LENGTH)),
        "after": _over_text_window(lead(left("gap", lit(CONTEXT_LENGTH)))),
    }
    rows = (
        texts.select("digest", pairs)
        .select("digest", "place", "pair.*")
        .withColumns(surroundings)
    )
    classes = {
        "kind": when(
            may_contain_identifier(token), classify_identifier(token, col("before"))
        ),
        "is_title": token.rlike(rf"^{_TITLE}\z"),
        # Dots and dashes in front of a mail address were matched only to keep the scan linear.
        "token": when(
            token.contains("@"), regexp_replace(token, "^[.%+-]+", "")
        ).otherwise(token),
    }
    return rows.dropna(subset="token").withColumns(classes)


def _join_given_names(tokens: DataFrame, given_names: DataFrame | None) -> DataFrame:
    """Add the gender with which a token is ``listed`` as a given name: 0 for either, and null if it is not."""
    name = col("name")
    named = tokens.withColumn("name", lower(substring_index("token", "-", 1)))
    built_in = when(name.isin([own.lower() for own in FEMALE_NAMES]), FEMALE)
    built_in = built_in.when(name.isin([own.lower() for own in MALE_NAMES]), MALE)
    if given_names is None:
        return named.withColumn("listed", built_in)
    vote = (
        when(col("gender") == "female", FEMALE)
        .when(col("gender") == "male", MALE)
        .otherwise(0)
    )
    listing = given_names.groupBy(lower(name).alias("name")).agg(
        sign(F.sum(vote)).cast("int").alias("listed")
    )
    listing, size = checkpoint_with_count(listing)
    joined = skew_join(
        named, listing, ["name"], effective_row_count(listing, size), "left"
    )
    return joined.withColumn("listed", coalesce("listed", built_in))


def _with_name_roles(tokens: DataFrame) -> DataFrame:
    """Add the ``role`` that a word's position gives it in a full name, and its ``gender``.

    A listed or titled word is a given name if the name goes on after it. What follows the titles and
    given names is the family name, with one more capitalised word if the name ends there.
    """
    token = col("token")
    is_title = col("is_title")
    is_word, linked, goes_on, given, family = map(
        col, ("is_word", "linked", "goes_on", "given", "family")
    )
    titled = linked & _lag_in_text(is_title)
    addressed = when(token.rlike(rf"^(?iu:{FEMALE_TITLES})\z"), FEMALE)
    addressed = when(
        is_title, addressed.when(token.rlike(rf"^(?iu:{MALE_TITLES})\z"), MALE)
    )
    closes = (
        is_word & linked & _lag_in_text(family) & ~goes_on & (token != upper(token))
    )
    return (
        tokens.withColumn(
            "is_word",
            ~is_title
            & ~may_contain_identifier(token)
            & ~lower(token).isin(FUNCTION_WORDS),
        )
        .withColumns(
            {
                "linked": col("gap").rlike(rf"^{_NAME_CONNECTOR}\z"),
                "addressed": addressed,
            }
        )
        .withColumn(
            "addressed",
            coalesce("addressed", when(is_title & linked, _lag_in_text("addressed"))),
        )
        .withColumn("goes_on", _over_text_window(lead(linked & is_word, default=False)))
        .withColumn(
            "given",
            (is_word & goes_on & (col("listed").isNotNull() | titled)).eqNullSafe(True),
        )
        .withColumn(
            "family", is_word & ~given & linked & _lag_in_text(is_title | given)
        )
        .withColumn(
            "role", when(given, "given_name").when(family | closes, "family_name")
        )
        .withColumn(
            "gender",
            coalesce(nullifzero("listed"), when(linked, _lag_in_text("addressed"))),
        )
    )


def _split_into_mentions(tokens: DataFrame) -> DataFrame:
    """A ``mention`` and its ``start`` for each identifier, and for each word on either side of a hyphen."""
    token = col("token")
    size = octet_length("mention") + 1
    parts = when(col("is_word"), split(token, "-")).when(
        col("kind").isNotNull(), array(token)
    )
    to_end = (
        F.sum(size).over(Window.partitionBy("digest", "place").orderBy(desc("part")))
        - 1
    )
    words = tokens.select("*", posexplode(parts).alias("part", "mention"))
    return words.withColumn("start", (col("end") - to_end).cast("int"))


def _is_likely_name(word: Column) -> Column:
    """An everyday word is no name in a date, nor at the start of a sentence unless something is told of it."""
    before, after = col("before"), col("after")
    stands_as_one = ~before.rlike(SENTENCE_START) | after.rlike(
        VERB_OR_POSSESSIVE_AFTER
    )
    in_context = (
        stands_as_one & ~before.rlike(DATE_BEFORE) & ~after.rlike(NO_NAME_AFTER)
    )
    return ~lower(word).isin(COMMON_WORDS) | in_context
