"""Column expressions that generate keyed surrogates for PII, preserving the original type and format."""

import hashlib
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sequence,
    sha2,
    split,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from lobbygraph.llm.alphabets import random_same_script_letter
from lobbygraph.llm.person_names import SCRIPTS, ScriptNames
from lobbygraph.llm.pii_detection import SECRET_PREFIX, strip_calling_code

NAME_KINDS = ("female_name", "male_name", "given_name", "family_name")
# The first attempts at a given name sample from a list of real names; later attempts generate synthetic ones.
NAME_LIST_ATTEMPTS = 4
# A surrogate gets longer each time this many attempts fail, so even a small value space is never exhausted.
ATTEMPTS_PER_LENGTH = 32

# (pattern, alphabet) pairs: each character is replaced by one sampled from the alphabet of its class.
# Letters in any other script are replaced by a letter from the same script.
CHARACTER_CLASSES = (
    (r"\p{N}", string.digits),
    ("[A-Z]", string.ascii_uppercase),
    (r"\p{IsLatin}", string.ascii_lowercase),
    (r"\p{IsCyrillic}", "абвгдежзиклмнопрстуфхцчшэюя"),
    (r"\p{IsGreek}", "αβγδεζηθικλμνξοπρστυφχψω"),
)
HEX_CLASSES = (("[0-9]", string.digits), ("[A-F]", "ABCDEF"), ("[a-f]", "abcdef"))
NONZERO_HEX_CLASSES = (("[1-9]", string.digits[1:]), ("[a-f]", "abcdef"))
# Matches an IPv6 group without its leading zeros. All-zero groups are preserved, so compressed forms stay valid.
NONZERO_GROUP = r"[1-9A-Fa-f]\p{XDigit}*"


def keyed_seed(key: str, message: Column) -> Column:
    """Return the hex HMAC-SHA-256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_pad, outer_pad = (
        lit(bytes(byte ^ mask for byte in padded_key)) for mask in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_pad, message.cast("binary")), 256))
    return sha2(concat(outer_pad, inner_hash), 256)


def generate_surrogate(
    kind: Column, value: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a canonical surrogate for a canonical ``value`` from this attempt's ``seed``.

    Card numbers keep their first digit and pass the Luhn check, IBANs keep their country code
    and have valid check digits, and email addresses keep their top-level domain. Names keep their
    script and gender. Phone number surrogates have no calling code.
    """
    extra_length = (attempt / ATTEMPTS_PER_LENGTH).cast("int")
    padding = repeat(lit("1"), extra_length)
    padded = concat(strip_calling_code(value), padding)
    tld = regexp_extract(value, r"\.[^.]+$", 0)
    email_prefix = _randomize_characters(
        concat(padding, left(value, length(value) - length(tld))), seed
    )
    octets = transform(
        sequence(lit(0), 3 + extra_length),
        lambda i: (1 + _seeded_randint(seed, i, 223)).cast("string"),
    )
    ipv6_template = regexp_replace(concat(padding, value), r"\B0", "1")
    secret_prefix = regexp_extract(value, SECRET_PREFIX, 0)
    return (
        when(kind.isin(*NAME_KINDS), _generate_name(kind, value, seed, attempt))
        .when(kind == "email", concat(email_prefix, tld))
        .when(
            kind == "phone",
            overlay(
                _randomize_characters(padded, seed, 0, HEX_CLASSES),
                _seeded_choice("23456789", seed, lit(0)),
                1,
            ),
        )
        .when(
            kind == "card",
            _append_luhn_digit(
                _randomize_characters(
                    left(padded, length(padded) - 1), seed, 1, HEX_CLASSES
                )
            ),
        )
        .when(
            kind == "iban",
            _set_iban_check_digits(_randomize_characters(padded, seed, kept=4)),
        )
        .when(kind == "ipv4", array_join(octets, "."))
        .when(
            kind == "ipv6",
            _randomize_characters(ipv6_template, seed, classes=NONZERO_HEX_CLASSES),
        )
        .when(
            value.rlike(r"^\p{XDigit}+$"),
            _randomize_characters(padded, seed, classes=HEX_CLASSES),
        )
        .otherwise(_randomize_characters(padded, seed, kept=length(secret_prefix)))
    )


def format_like_mention(
    mention: Column, kind: Column, value: Column, surrogate: Column
) -> Column:
    """Format the canonical ``surrogate`` for ``value`` with the separators, calling code and case of ``mention``."""
    alphanumeric = regexp_replace(mention, r"[^\p{Alnum}]", "")
    characters = split(
        concat(
            left(
                alphanumeric, length(alphanumeric) - length(strip_calling_code(value))
            ),
            surrogate,
        ),
        "",
    )
    ipv6_address = interleave(
        split(mention, NONZERO_GROUP),
        regexp_extract_all(surrogate, lit(NONZERO_GROUP), 0),
    )
    case_matched = zip_with(
        split(mention, ""),
        split(surrogate, ""),
        lambda old, new: when(old != lower(old), upper(new)).otherwise(new),
    )
    return (
        when(
            kind.isin("phone", "card", "ssn", "iban"),
            interleave(split(mention, r"\p{Alnum}"), characters),
        )
        .when(kind.isin("secret", "ipv4"), surrogate)
        .when(
            kind == "ipv6",
            when(mention == lower(mention), ipv6_address).otherwise(
                upper(ipv6_address)
            ),
        )
        .when(mention == upper(mention), upper(surrogate))
        .when(kind.isin(*NAME_KINDS), initcap(surrogate))
        .otherwise(array_join(case_matched, ""))
    )


def interleave(separators: Column, parts: Column) -> Column:
    """Concatenate alternating elements of ``separators`` and ``parts``, starting with the first separator."""
    return array_join(
        zip_with(
            separators, parts, lambda separator, part: concat_ws("", separator, part)
        ),
        "",
    )


def _seeded_randint(seed: Column, index: Column, num_choices: Column | int) -> Column:
    return pmod(xxhash64(seed, index), lit(num_choices)).cast("int")


def _seeded_choice(options: Sequence[str], seed: Column, index: Column) -> Column:
    return split(lit(" ".join(options)), " ")[
        _seeded_randint(seed, index, len(options))
    ]


def _randomize_characters(
    value: Column,
    seed: Column,
    kept: Column | int = 0,
    classes: Sequence[tuple[str, str]] = CHARACTER_CLASSES,
) -> Column:
    """Replace each letter and digit after the first ``kept`` characters with a random one from the same class."""

    def randomize_character(character: Column, index: Column) -> Column:
        replacements = [
            when(character.rlike(pattern), _seeded_choice(alphabet, seed, index))
            for pattern, alphabet in classes
        ]
        fallback_letter = random_same_script_letter(
            character, lambda num_letters: _seeded_randint(seed, index, num_letters)
        )
        return coalesce(
            *replacements, when(character.rlike(r"\p{L}"), fallback_letter), character
        )

    characters = split(substr(value, lit(kept) + 1), "")
    return concat(
        left(value, lit(kept)),
        array_join(transform(characters, randomize_character), ""),
    )


def _append_luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (2 - index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), weight_digit)
    check_digit = pmod(-aggregate(terms, lit(0), lambda acc, term: acc + term), lit(10))
    return concat(digits, check_digit.cast("string"))


def _set_iban_check_digits(iban: Column) -> Column:
    """Set the check digits (third and fourth characters) per ISO 7064, with letters mapped to 10 through 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(regexp_replace(iban, "^(..)..(.*)$", "$2$1"), lit("00"))
    check_digits = 98 - aggregate(split(rotated, ""), lit(0), update_remainder)
    return overlay(iban, lpad(check_digits.cast("string"), 2, "0"), 3)


def _generate_name(
    kind: Column, value: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a name. Synthetic names start at two syllables and grow with retries; unsupported scripts get random letters."""

    def generate_for_script(script: ScriptNames) -> Column:
        syllable_indices = sequence(
            lit(0), 1 + (attempt / (2 * NAME_LIST_ATTEMPTS)).cast("int")
        )
        stem = array_join(
            transform(
                syllable_indices,
                lambda i: _seeded_choice(script.syllables.split(), seed, i),
            ),
            "",
        )
        female_name, male_name = (
            when(
                attempt < NAME_LIST_ATTEMPTS,
                _seeded_choice(real_names.lower().split(), seed, attempt),
            ).otherwise(concat(stem, lit(suffix)))
            for real_names, suffix in zip(script.given_names, script.given_endings)
        )
        female_suffix, male_suffix = script.family_endings
        family_name = concat(
            stem,
            when(value.rlike(script.female_family_name), female_suffix).otherwise(
                male_suffix
            ),
        )
        given_name = when(kind == "female_name", female_name).when(
            kind == "male_name", male_name
        )
        return given_name.when(kind == "given_name", stem).otherwise(family_name)

    names_by_script = [
        when(
            value.rlike(rf"^\p{{Is{script.unicode_name}}}"), generate_for_script(script)
        )
        for script in SCRIPTS
    ]
    padding = repeat(left(value, lit(1)), (attempt / ATTEMPTS_PER_LENGTH).cast("int"))
    return coalesce(
        *names_by_script, _randomize_characters(concat(padding, value), seed)
    )
