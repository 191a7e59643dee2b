"""Tests for replacing PII with surrogates. All names, numbers, addresses and credentials here are synthetic."""

import hashlib
import hmac
import random
import re
import time
from ipaddress import IPv6Address
from itertools import product

import pytest
from pyspark.sql.functions import lit

from lobbygraph.llm import queries
from lobbygraph.llm.mentions import find_mentions
from lobbygraph.llm.person_names import FEMALE_NAMES, MALE_NAMES
from lobbygraph.llm.pii import assign_surrogates, replace_personal_data
from lobbygraph.llm.surrogates import keyed_seed
from lobbygraph.llm.tables import load_table
from tests.llm.brute_force import entities_by_word
from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    canonicalize_rows,
    with_clashing_columns,
)

# Each case is (text prefix, PII value, kind, regex the surrogate must match).
IDENTIFIERS = [
    (
        "Write to ",
        "Jo.Doe7@mail.example.com",
        "email",
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.com",
    ),
    ("Пишите: ", "почта@пример.рф", "email", r"[а-я]{5}@[а-я]{6}\.рф"),
    ("Call ", "+1 (017) 555-0113", "phone", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    ("Call ", "+44 20 7946 0958", "phone", r"\+44 \d\d \d{4} \d{4}"),
    ("Card ", "4111-1111-1111-1111", "card", r"4\d{3}(-\d{4}){3}"),
    ("Account ", "DE89 3704 0044 0532 0130 00", "iban", r"DE\d\d( \d{4}){4} \d\d"),
    ("Number ", "000-12-3456", "ssn", r"\d{3}-\d\d-\d{4}"),
    ("Host ", "192.0.2.17", "ipv4", r"\d{1,3}(\.\d{1,3}){3}"),
    ("Host ", "2001:db8:0:0:0:0:2:1", "ipv6", r"\d{4}:[a-f]{2}\d(:\d){6}"),
    ('token = "', "00112233445566778899aabbccddeeff", "secret", r"\d{20}[a-f]{12}"),
    (
        "Use ",
        "ghp_MadeUp0000madeup0000",
        "secret",
        r"ghp_[A-Z][a-z]{3}[A-Z][a-z]\d{4}[a-z]{6}\d{4}",
    ),
    ("Write to ...", "王伟@例子.com", "email", r"[一-鿿]{2}@[一-鿿]{2}\.com"),
    (
        "Write to ",
        "שלום.Արամ@한국.kr",
        "email",
        r"[א-ת]{4}\.[Ա-Ֆ][ա-ֆ]{3}@[가-힣]{2}\.kr",
    ),
    (
        "Write to ",
        f"{'long.' * 40}box@{'d' * 90}.{'a.' * 12}org",
        "email",
        r"(\w{4}\.){40}\w{3}@\w{90}(\.\w){12}\.org",
    ),
    (
        "Account ",
        "FR14 2004 1010 0505 0001 3M02 606",
        "iban",
        r"FR\d\d( \d{4}){4} (?!3M02 606)\d[A-Z]\d\d \d{3}",
    ),
    ("Card number ", "1234 5678 9012 3456", "card", r"1\d{3}( \d{4}){3}"),
    ("Host ", "2001:db8::1", "ipv6", r"\d{4}:[a-f]{2}\d::\d"),
    ("电话", "0113 496 0123", "phone", r"0[2-9]\d\d \d{3} \d{4}"),
    ("password: ", f"{'madeup' * 20}7", "secret", r"[a-z]{120}\d"),
]
# Each case is (text with names, regex the output must match). No captured word may appear in the original text.
PERSONS = [
    (
        "Kevin Brown, Nancy Wilson. Brown said so. Brown rice.",
        r"(\w+) (\w+), (\w+) (\w+)\. \2 said so\. Brown rice\.",
    ),
    ("MARY SMITH WENT HOME", r"([A-ZÍ]+) ([A-Z]+) WENT HOME"),
    ("Mary van der Berg or Mary Van Der Berg", r"(\w+) van der (\w+) or \1 Van Der \2"),
    ("Dr. 王伟 came, and 王伟 left", r"Dr\. ([一-鿿]{2}) came, and \1 left"),
    (
        "Mrs. Thomas and Thomas O'Neill-Quux",
        r"Mrs\. (\w+ley) and (?!\1)(\w+) O'(\w+ley)-(\w+ley)",
    ),
    (
        "Mr. May. May I go in May? May said so, said May.",
        r"Mr\. (\w+)\. May I go in May\? \1 said so, said \1\.",
    ),
    (f"John F. Wolfe{'schlegel' * 9} Márquez.", r"(\w+) F\. (\w{6,20}) (\w+)\."),
    ("Dear Xanthippe Quux, dear Kim Quux", r"Dear (\w+) (\w+), dear (\w+) \2"),
]
FORMAT_VARIANTS = [
    "Dr. Zorbella Quux",
    "+1 207 946 0958, 020 7946 0958, +33 1 99 00 12 34, 01.99.00.12.34, +44 (0)20-7946-0958",
    "2001:0DB8:0:0:0:0:0:0001",
]
PERSON_MENTION_TEXTS = [
    "Mary Smith met John Smith. Later Mrs. Smith left, and SMITH and Mary stayed.",
    "Ольга Петрова и Иван Петров",
    "Ms. Zorbella Quux",
    "jo.doe7@mail.example.com JO.DOE7@MAIL.EXAMPLE.COM!! 017-555-0113 4111111111111111",
    "Version 1.2.3.4.5 of 2024-01-15 costs 3.14159265358979323 in New York. The key = value, said Mary."
    " Take 1700000000000000, created_at: 1712345678901234, 2019 2020 2021 2022, std::vector, a[1::2] or pkg@1.2.3."
    " MARY AND JOHN have an MX Record. It was MS. Doctors live on Elm Dr. The end.",
]


@pytest.fixture(scope="module")
def replaced(spark):
    texts = [f"{prefix}{value}." for prefix, value, _, _ in IDENTIFIERS] + [
        text for text, _ in PERSONS
    ]
    documents_df = create_documents_df(
        spark, list(enumerate(texts + FORMAT_VARIANTS + PERSON_MENTION_TEXTS))
    )
    names = [("XANTHIPPE", "female"), ("Kim", "female"), ("Kim", "male"), (None, None)]
    given_names_df = spark.createDataFrame(names, "name string, gender string")
    return (
        replace_personal_data(documents_df, "a key", given_names=given_names_df)
        .orderBy("doc_id")
        .collect()
    )


def get_surrogate(rows, kind: str) -> str:
    return next(
        entry.surrogate for row in rows for entry in row.replaced if entry.kind == kind
    )


def test_identifier_surrogates_preserve_format(replaced):
    for row, (prefix, value, kind, pattern) in zip(replaced, IDENTIFIERS):
        [entry] = row.replaced
        assert (entry.kind, row.text) == (kind, f"{prefix}{entry.surrogate}.")
        assert re.fullmatch(pattern, entry.surrogate) and entry.surrogate != value


def test_card_and_iban_surrogates_have_valid_check_digits(replaced):
    card = get_surrogate(replaced, "card").replace("-", "")
    assert (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    iban = get_surrogate(replaced, "iban").replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_name_surrogates_preserve_gender_script_and_coreference(replaced):
    english, russian, unknown_name = (
        row.text for row in replaced[-len(PERSON_MENTION_TEXTS) :][:3]
    )
    match = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \2\. Later Mrs\. \2 left, and (\w+) and \1 stayed\.",
        english,
    )
    female_name, family_name, male_name, uppercase_name = match.groups()
    assert (
        female_name in FEMALE_NAMES
        and male_name in MALE_NAMES
        and uppercase_name == family_name.upper()
    )
    assert not {female_name, family_name, male_name} & {"Mary", "John", "Smith"}

    female_name, male_name = re.fullmatch(
        r"([А-Я][а-я]+) [А-Я][а-я]+ова и ([А-Я][а-я]+) [А-Я][а-я]+ов", russian
    ).groups()
    assert (
        female_name in FEMALE_NAMES
        and male_name in MALE_NAMES
        and "Петров" not in russian
    )
    assert unknown_name.split()[1] in FEMALE_NAMES and "Quux" not in unknown_name


def test_name_parts_are_classified_by_position_and_replaced(replaced):
    for row, (text, pattern) in zip(replaced[len(IDENTIFIERS) :], PERSONS):
        match = re.fullmatch(pattern, row.text)
        assert match and not set(match.groups()) & set(
            re.findall(r"\w+", text)
        ), row.text
    assert [entry.kind for entry in row.replaced] == [
        "female_name",
        "family_name",
        "given_name",
        "family_name",
    ]


def test_entities_are_resolved_across_corpus(replaced):
    dr_text, phones, address, _, _, ms_text = (
        row.text for row in replaced[-len(FORMAT_VARIANTS + PERSON_MENTION_TEXTS) :][:6]
    )
    assert dr_text.removeprefix("Dr.") == ms_text.removeprefix("Ms.")

    surrogates = {
        value: row.replaced[0].surrogate
        for row, (_, value, _, _) in zip(replaced, IDENTIFIERS)
    }
    us_phone, ambiguous_phone, fr_phone, fr_national_phone, uk_phone = (
        re.sub(r"\D", "", phone) for phone in phones.split(",")
    )
    assert (
        uk_phone[3:] == re.sub(r"\D", "", surrogates["+44 20 7946 0958"])[2:]
        and fr_phone[2:] == fr_national_phone[1:]
    )
    assert (
        len({us_phone[-10:], ambiguous_phone[-10:], uk_phone[-10:], "2079460958"}) == 4
    )
    assert (
        IPv6Address(address) == IPv6Address(surrogates["2001:db8::1"])
        and address.isupper()
    )


def test_replacements_match_reference_entities_on_random_texts(spark, any_limits):
    words = "Mary MARY John Thomas Quux Zorb Éluard Ms. Mr. Dr. and went , é@x.org É@X.org 192.0.2.7".split()
    texts = [random.Random(seed).choices(words, k=12) for seed in range(300)]
    result_df = replace_personal_data(
        create_documents_df(spark, list(enumerate(map(" ".join, texts)))), "a key"
    )
    pairs = set()
    for text, row in zip(texts, result_df.orderBy("doc_id").collect(), strict=True):
        entities = entities_by_word(text, {"mary", "john", "thomas"})
        for input_word, output_word, entity in zip(
            text, row.text.split(" "), entities, strict=True
        ):
            assert (output_word == input_word) == (entity is None), text
            pairs.update([(entity, output_word.lower())] if entity else [])
    entities, surrogates = map(set, zip(*pairs))
    assert len(pairs) == len(entities) == len(surrogates) and not surrogates & {
        word.lower() for word in words
    }


def test_many_names_and_long_repetitive_texts_finish_within_time_limit(spark):
    names = ["Z" + "".join(letters) for letters in product("bcdfghkmnpqx", repeat=4)][
        :20_000
    ]
    names_text = ", ".join(f"Dr. {name}" for name in names) + f"; ask {names[7]}"
    repetitive_texts = [
        f"Mary Quux 1 {fragment * 100_000}"
        for fragment in ("a.", "sk-", "Aa-", "王", "A\u0301", "x@a.1")
    ]
    start_time = time.monotonic()
    result_df = replace_personal_data(
        create_documents_df(spark, list(enumerate([names_text, *repetitive_texts]))),
        "a key",
    ).orderBy("doc_id")
    *surrogates, repeated_surrogate = (
        entry.surrogate for entry in result_df.collect()[0].replaced
    )
    assert (
        len(set(surrogates) - set(names)) == 20_000
        and repeated_surrogate == surrogates[7]
        and time.monotonic() - start_time < 90
    )


def test_entity_variants_share_one_surrogate_across_documents(replaced):
    email, phone, card = (
        get_surrogate(replaced, kind) for kind in ("email", "phone", "card")
    )
    local_phone = "-".join(re.findall(r"\d{3,}", phone))
    assert (
        replaced[-2].text
        == f"{email.lower()} {email.upper()}!! {local_phone} {card.replace('-', '')}"
    )


def test_non_pii_numbers_and_capitalised_words_are_unchanged(replaced):
    assert (replaced[-1].text, replaced[-1].replaced) == (PERSON_MENTION_TEXTS[-1], [])


def test_keyed_seed_matches_hmac_sha256(spark):
    expected = hmac.new(
        hashlib.sha256(b"a key").digest(), b"a message", "sha256"
    ).hexdigest()
    assert (
        spark.range(1).select(keyed_seed("a key", lit("a message"))).first()[0]
        == expected
    )


def test_surrogates_remain_unique_when_value_space_is_exhausted(spark):
    originals = [("ssn", f"{number:02d}") for number in range(80)] + [
        ("female_name", name.lower()) for name in FEMALE_NAMES
    ]
    entities_df = spark.createDataFrame(originals, "kind string, value string")
    assignments = assign_surrogates(entities_df, "a key").collect()
    surrogates = {(row.kind, row.surrogate) for row in assignments}
    assert len(assignments) == len(surrogates) == len(
        originals
    ) and not surrogates & set(originals)
    assert canonicalize_rows(
        assign_surrogates(entities_df.repartition(5), "a key").collect()
    ) == canonicalize_rows(assignments)


def test_different_key_produces_different_surrogates(spark, replaced):
    result_df = replace_personal_data(
        create_documents_df(spark, [(0, IDENTIFIERS[0][1])]), "another key"
    )
    assert result_df.first().text != get_surrogate(replaced, "email")


def test_preserves_edge_case_rows_and_replaces_duplicates_consistently(
    spark, any_limits
):
    documents_df = with_clashing_columns(
        create_documents_df(
            spark, [(1, "Ask a@example.org now")] * 9 + edge_case_rows()
        )
    )
    result_df = replace_personal_data(documents_df, "a key")
    actual = result_df.select("doc_id", "text").collect()
    assert canonicalize_rows(
        row for row in actual if row.doc_id != 1
    ) == canonicalize_rows(edge_case_rows())
    [text] = {row.text for row in actual if row.doc_id == 1}
    assert len(actual) == documents_df.count() and re.fullmatch(
        r"Ask \w@(?!example)\w{7}\.org now", text
    )
    assert_columns_preserved(result_df, documents_df, {"replaced"})


def test_empty_input_returns_no_rows(spark):
    assert (
        replace_personal_data(create_documents_df(spark, []), "a key").collect() == []
    )


def test_replaces_all_pii_in_sample_corpus_without_python_udfs(spark, data_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\w|\(\d+\) [\d-]+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+|\b[\dA-Fa-f]{40}\b"
    )
    documents_df = load_table(spark, data_dir, "documents")
    original_texts = {row.doc_id: row.text for row in documents_df.collect()}
    result_df = queries.surrogate_texts(spark, data_dir)
    for row in result_df.collect():
        pii_values = pii_pattern.findall(original_texts[row.doc_id])
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub(
            "", original_texts[row.doc_id]
        )
    for df in (result_df, find_mentions(documents_df)):
        assert not re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
