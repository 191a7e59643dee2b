"""The written forms of identifiers, as built-in regular expressions.

A *mention* is a piece of a text. Its *entity* is a ``kind`` and a ``value`` in canonical form, which
all spellings of the same thing share: a phone number with and without brackets, or an address in
upper and in lower case.

No pattern limits a length that its format does not. One that is open-ended starts only where its run
of characters does and never gives any back, so a scan takes linear time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    substr,
    substring_index,
    when,
)

# Scripts without case set no spaces around a number, so their letters may touch one.
START = r"(?<![\p{LC}\p{M}\p{N}_])"
END = r"(?![\p{LC}\p{M}\p{N}_])"
_MAILBOX = r"\p{L}\p{M}\p{N}._%+-"
_LABEL = r"\p{L}\p{M}\p{N}-"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_GROUP = r"\p{XDigit}{1,4}+"
_API_KEY_PREFIX = "(?:AKIA|ghp_|sk-|xoxb-)"
_NORTH_AMERICAN_PHONE = r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
# Calling codes have one digit, or two as listed here, or else three.
_CALLING_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# Where two forms fit, the earlier counts.
IDENTIFIER_PATTERNS = {
    "email": rf"(?<![{_MAILBOX}])[{_MAILBOX}]++@(?=[.{_LABEL}]*\.\p{{L}})[{_LABEL}]++(?:\.[{_LABEL}]++)++",
    "iban": r"[A-Z]{2}\d{2}(?:(?=[A-Z]*+\d)[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7} (?=[A-Z]{0,3}\d)[A-Z\d]{1,4})",
    "card": r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": (
        rf"(?=[A-Fa-f]{{0,3}}\d)(?:{_GROUP}(?::{_GROUP}){{7}}"
        rf"|\p{{XDigit}}{{4}}(?::{_GROUP}){{0,6}}::(?:{_GROUP}(?::{_GROUP}){{0,5}})?)"
    ),
    "phone": (
        rf"(?:\+\d{{1,3}}[ .-]?)?{_NORTH_AMERICAN_PHONE}|\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\) ?)?\d(?:[ .-]?\d){{6,11}}"
        r"|(?<!\d[.,])(?:\(0[1-9]\d{0,3}\) ?|0[1-9]\d{0,3}[ /-])(?:\d{3,4}[ -]\d{3,4}|\d{6,8})"
        r"|(?<!\d[ .-])0[1-9](?:[ .-]\d\d){4}(?![ .-]\d)"
    ),
}
# Access keys by their issuers' prefixes, and long values that are assigned to a telling name. All hold a digit.
SECRET_PATTERNS = (
    rf"(?<!-)(?={_API_KEY_PREFIX}[\w-]{{16}})[A-Za-z_-]*+\d[\w-]*+",
    r"""(?=[\w/+-]{16})(?<=(?i:token|secret|password|key)["']?\s?[=:]\s?["']?)[A-Za-z_/+-]*+\d[\w/+-]*+""",
)
SECRET_PREFIX = f"^{_API_KEY_PREFIX}"
IDENTIFIER = f"(?:{'|'.join([*IDENTIFIER_PATTERNS.values(), *SECRET_PATTERNS])}){END}"
# Words that say what the next number is.
CARD_CONTEXT = r"(?i)\b(?:card|visa|mastercard|amex)\b\D*\z"
NON_CARD_CONTEXT = r"(?i)(?<!\p{L})(?:(?<=_)at|date|epoch|id|order|serial|time|timestamp|tracking|ts)(?: is| was)?\W*\z"


def may_contain_identifier(text: Column) -> Column:
    """A cheap test that every identifier passes, and no name."""
    return text.rlike(r"[\d@]")


def classify_identifier(token: Column, before: Column) -> Column:
    """The kind of a match of ``IDENTIFIER``, given the text just ``before`` it, or null for a mere number.

    A card number is called one, or has a bank's first digit and the right check digit. A mistyped one
    gives away as much, so any sixteen digits in a row count too, unless they are round or called otherwise.
    """
    by_format = (
        when(token.rlike(rf"^(?:{pattern})\z"), kind)
        for kind, pattern in IDENTIFIER_PATTERNS.items()
    )
    digits = regexp_replace(token, r"\D", "")
    is_valid = digits.rlike("^[2-6]") & call_function("luhn_check", digits)
    may_be_mistyped = token.rlike(r"^\d{16}(?<!0000)\z") & ~before.rlike(
        NON_CARD_CONTEXT
    )
    is_card = before.rlike(CARD_CONTEXT) | is_valid | may_be_mistyped
    return when(
        ~token.rlike(rf"^{IDENTIFIER_PATTERNS['card']}\z") | is_card,
        coalesce(*by_format, lit("secret")),
    )


def canonicalize(kind: Column, mention: Column) -> Column:
    """A phone number is its calling code if the mention shows it, a space, and the number within that country."""
    digits = regexp_replace(mention, r"\D", "")
    dialled = when(
        mention.startswith("+"), regexp_extract(digits, _CALLING_CODE, 0)
    ).otherwise("")
    code = when(mention.rlike(rf"^{_NORTH_AMERICAN_PHONE}\z"), "1").otherwise(dialled)
    national = regexp_replace(substr(digits, length(dialled) + 1), "^0+(?=.)", "")

    left_out = repeat(lit("0:"), 8 - regexp_count(mention, lit(_GROUP)))
    all_groups = lower(replace(mention, lit("::"), concat(lit(":"), left_out)))
    return (
        when(kind == "phone", concat_ws(" ", code, national))
        .when(kind == "ipv6", regexp_replace(all_groups, r"\b0+(?=\w)|:$", ""))
        .when(kind.isin("card", "ssn"), digits)
        .when(kind == "iban", replace(mention, lit(" ")))
        .when(kind == "secret", mention)
        .otherwise(lower(mention))
    )


def strip_calling_code(value: Column) -> Column:
    """A canonical value without a calling code, which names nobody and is not replaced."""
    return substring_index(value, " ", -1)
