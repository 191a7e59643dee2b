"""Detect licence notices using a positional index of their rarest words.

The index is built only from the templates and embedded in the query plan as literals. A scan is therefore
a single pass of built-in functions with no shuffle, and a file's result never depends on other files.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    flatten,
    forall,
    get,
    least,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lobbygraph.llm.license_templates import FAMILY_NAMES, NOTICES, WORD, Template
from lobbygraph.plans.projections import unique_column_name

# Number of words indexed per key phrase, and number of postings that must agree on a notice's start position.
ANCHORS_PER_PHRASE = 2
# Matches with fewer words than this are weaker evidence, so their score is scaled down proportionally.
MIN_CONFIDENT_WORDS = 5


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = FAMILY_NAMES + NOTICES
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the matches of the ``templates`` in each full ``text``.

    Each match has ``first_word`` (the zero-based position of its first key phrase), the ``template``
    index, the template's ``label``, and a ``score`` from 0 to 1. The score is the fraction of the
    template's words found near the match, scaled down for very short templates. Matches are sorted by
    position, then by template, and may overlap. Null or empty texts have no words and no matches. Rows
    are scanned independently, in time and memory proportional to text length. Existing columns with
    the output names are replaced. Empty input produces empty output.
    """
    if not templates:
        raise ValueError("there is no template to look for")
    temp_cols = [
        unique_column_name(documents, name) for name in ("words", "votes", "matches")
    ]
    words, votes, matches = map(col, temp_cols)
    template_array = array(*[_template_to_struct(template) for template in templates])
    verified = transform(
        _intersect_postings(votes, template_array),
        lambda vote: _verified(words, vote, template_array[vote.template]),
    )
    # Deduplicate adjacent sorted matches, because ``array_distinct`` is quadratic on structs.
    distinct_matches = F.filter(
        matches, lambda match, index: ~match.eqNullSafe(get(matches, index - 1))
    )
    return (
        documents.withColumn(temp_cols[0], _tokenize_words(col("text")))
        .withColumn(
            temp_cols[1], _collect_votes(words, build_rare_word_postings(templates))
        )
        .withColumn(temp_cols[2], sort_array(array_compact(verified)))
        .withColumns(
            {"n_words": size(words).cast("long"), "licenses": distinct_matches}
        )
        .drop(*temp_cols)
    )


def format_labels(matches: Column) -> Column:
    """Return the distinct labels of the matches as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches["label"])), ",")


def build_rare_word_postings(
    templates: Sequence[Template],
) -> dict[str, list[tuple[int, int]]]:
    """Map the highest-IDF words of each key phrase to their (template index, word offset) postings.

    IDF is computed over the templates. Ties go to the longer word, which is likely rarer in ordinary text.
    Because key phrases are required, a file that contains a notice contains all of that notice's indexed words.
    """
    doc_freqs = Counter(word for template in templates for word in set(template.words))
    idf = {word: math.log(len(templates) / count) for word, count in doc_freqs.items()}
    postings = defaultdict(list)
    for template_index, template in enumerate(templates):
        for start, phrase in template.key_phrases:
            rarest_first = sorted(
                enumerate(phrase, start),
                key=lambda entry: (-idf[entry[1]], -len(entry[1])),
            )
            for offset, word in rarest_first[:ANCHORS_PER_PHRASE]:
                postings[word].append((template_index, offset))
    return dict(postings)


def _tokenize_words(text: Column) -> Column:
    """Split text into lowercase words.

    Lowercasing all letters is faster than lowercasing only A-Z. The Kelvin sign is replaced first
    because it is the only non-ASCII character that would become ASCII.
    """
    sanitized = replace(
        text.cast("string"), lit("\N{KELVIN SIGN}"), lit("\N{REPLACEMENT CHARACTER}")
    )
    return regexp_extract_all(lower(coalesce(sanitized, lit(""))), lit(WORD), 0)


def _template_to_struct(template: Template) -> Column:
    keys = [
        _struct_literal(offset=offset, phrase=_word_array_literal(phrase))
        for offset, phrase in template.key_phrases
    ]
    return _struct_literal(
        label=template.label,
        slack=template.slack,
        n_words=len(template.words),
        vocabulary=_word_array_literal(sorted(set(template.words))),
        votes_needed=min(
            ANCHORS_PER_PHRASE, max(len(phrase) for _, phrase in template.key_phrases)
        ),
        keys=array(*keys),
    )


def _collect_votes(words: Column, postings: dict[str, list[tuple[int, int]]]) -> Column:
    """Return sorted (template, start position) votes, one per posting of each indexed word in the file."""
    entries = [
        [
            _struct_literal(template=template_index, offset=offset)
            for template_index, offset in pairs
        ]
        for pairs in postings.values()
    ]
    index = map_from_arrays(
        _word_array_literal(postings), array(*[array(*structs) for structs in entries])
    )
    positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(*postings), pos))
    )

    def get_votes_at(pos: Column) -> Column:
        return transform(
            index[words[pos]],
            lambda hit: _struct_literal(template=hit.template, start=pos - hit.offset),
        )

    return sort_array(flatten(transform(positions, get_votes_at)))


def _intersect_postings(votes: Column, template_array: Column) -> Column:
    """Intersect the postings by keeping the first vote of each run of at least ``votes_needed`` equal votes."""

    def starts_qualifying_run(vote: Column, index: Column) -> Column:
        last_required_vote = get(
            votes, index + template_array[vote.template].votes_needed - 1
        )
        return vote.eqNullSafe(last_required_vote) & ~vote.eqNullSafe(
            get(votes, index - 1)
        )

    return F.filter(votes, starts_qualifying_run)


def _verified(words: Column, vote: Column, template: Column) -> Column:
    """Return the scored match for a candidate start, or null if any key phrase is not near its expected position."""

    def find_key_phrase(key: Column) -> Column:
        shifts = flatten(
            transform(
                sequence(lit(0), template.slack), lambda shift: array(-shift, shift)
            )
        )
        nearest_first = transform(shifts, lambda shift: vote.start + key.offset + shift)
        starts = F.filter(nearest_first, lambda pos: get(words, pos) == key.phrase[0])
        return get(
            F.filter(
                starts,
                lambda pos: _padded_slice(words, pos, size(key.phrase)) == key.phrase,
            ),
            0,
        )

    positions = transform(template["keys"], find_key_phrase)
    start = positions[0] - template["keys"][0].offset
    context_words = _padded_slice(
        words, start - template.slack, template.n_words + 2 * template.slack
    )
    coverage = size(array_intersect(template.vocabulary, context_words)) / size(
        template.vocabulary
    )
    score = coverage * least(template.n_words / MIN_CONFIDENT_WORDS, lit(1.0))
    match = _struct_literal(
        first_word=positions[0].cast("long"),
        template=vote.template,
        label=template.label,
        score=score,
    )
    return when(forall(positions, lambda pos: pos.isNotNull()), match)


def _padded_slice(words: Column, start: Column, length: Column) -> Column:
    """Return ``length`` words from ``start``, null-padded at either end. Avoids ``slice``, which copies all words."""
    return transform(sequence(start, start + length - 1), lambda pos: get(words, pos))


def _word_array_literal(words: Iterable[str]) -> Column:
    return split(lit(" ".join(words)), " ")


def _struct_literal(**fields: Column | int | str) -> Column:
    return struct(*[lit(value).alias(name) for name, value in fields.items()])
