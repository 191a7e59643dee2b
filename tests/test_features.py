"""Tests for numeric parsing, feature bucketing and settings validation."""

import itertools
import re

import pytest
from pyspark.sql.functions import col, timestamp_micros

from lobbygraph.functions.numbers import nearest_bucket, parse_number
from lobbygraph.functions.text import field_count
from lobbygraph.functions.times import epoch_hour
from lobbygraph.operators import features
from lobbygraph.queries.common_sql import NUMBER_PATTERN
from lobbygraph.settings import DEFAULT_ATTRIBUTES, Attribute, WalkSettings
from tests.samples import (
    make_player_fields,
    create_players_df,
    rows,
    create_sample_players_df,
    table,
)


def test_parse_number_accepts_only_decimal_numbers(spark):
    short_texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(" \t+-.09eEdxp/", repeat=n)
    ]
    edge_cases = [
        "NaN",
        "Infinity",
        "-inf",
        "0x1p3",
        "45ms",
        "５",
        "5\n",
        "\x005",
        "1e15",
        "999999999999999",
        "1_0",
        "1f",
    ]
    texts_df = table(
        spark, [(text,) for text in short_texts + edge_cases], "text string"
    )

    def reference_parse(text: str) -> float | None:
        return (
            float(text)
            if re.fullmatch(NUMBER_PATTERN, text) and abs(float(text)) < 1e15
            else None
        )

    parsed = dict(texts_df.select("text", parse_number(col("text"))).collect())
    assert parsed == {text: reference_parse(text) for text in short_texts + edge_cases}


def test_nearest_bucket_rounds_ties_towards_positive_infinity(spark):
    cases = {
        0.5: 1,
        1.5: 2,
        2.5: 3,
        -0.5: 0,
        -1.5: -1,
        -1.6: -2,
        0.49999999999999994: 0,
        1e300: 2**63 - 1,
    }
    values_df = table(spark, [(value,) for value in cases], "value double")
    assert (
        dict(values_df.select("value", nearest_bucket(col("value"), 1.0)).collect())
        == cases
    )


def test_field_count_includes_empty_fields(spark):
    cases = {"": 1, ",": 2, 'a,"b,c"': 3, "霧,,é,": 4}
    lines_df = table(spark, [(text,) for text in cases], "text string")
    assert dict(lines_df.select("text", field_count(col("text"))).collect()) == cases


def test_epoch_hour_uses_utc_and_handles_pre_epoch_timestamps(spark):
    cases = {-1: -1, 0: 0, 3_599_999_999: 0, 3_600_000_000: 1}
    micros_df = table(spark, [(value,) for value in cases], "micros bigint")
    assert (
        dict(
            micros_df.select("micros", epoch_hour(timestamp_micros("micros"))).collect()
        )
        == cases
    )


def test_fill_missing_replaces_only_null_and_exact_sentinel(spark):
    hours_df = table(
        spark,
        enumerate([None, '"?"', "-5", "?", ' "?"', ""]),
        "priority bigint, total_hours string",
    )
    filled_df = features.fill_missing(hours_df, "total_hours", "hrs")
    assert [row[1:] for row in rows(filled_df, "priority", "hrs", "status")] == [
        (0.0, "filled"),
        (0.0, "filled"),
        (-5.0, "given"),
        *[(None, "unreadable")] * 3,
    ]


def test_every_record_is_valid_or_has_rejection_reason(spark):
    queue_df = create_players_df(
        spark,
        {
            0: make_player_fields(1, " 4 ", "6.25e1", None),
            1: make_player_fields(1, '"?"', "NaN"),
            2: make_player_fields(1, "4", None),
            3: make_player_fields(1, "4", "50", ""),
        },
    )
    assert rows(features.select_features(queue_df)) == [(0, 4.0, 62.5, 0.0)]
    assert rows(features.unusable_records(queue_df), "priority", "reason") == [
        (1, "bad_league_index"),
        (2, "bad_action_latency"),
        (3, "bad_total_hours"),
    ]


def test_bucketizes_sample_players(spark):
    buckets_df = features.bucketize(
        features.select_features(create_sample_players_df(spark))
    )
    assert [row[1:] for row in rows(buckets_df)] == [
        (5, 2, 6),
        (5, 3, 1),
        (4, 2, 0),
        (5, 2, 0),
        (3, 3, 1),
        (8, 6, 20),
    ]


def test_queue_head_is_lowest_valid_priority_unless_target_is_given(spark):
    valid_df = features.select_features(
        create_players_df(
            spark,
            {
                0: make_player_fields(0, "?"),
                7: make_player_fields(7),
                3: make_player_fields(3),
            },
        )
    )
    assert [
        rows(features.queue_head(valid_df, target), "priority")
        for target in (None, 7, 0)
    ] == [[(3,)], [(7,)], []]


def test_to_players_supports_numeric_columns(spark):
    numeric_df = table(
        spark,
        [(0, 3, 1e10), (1, 3, float("nan")), (2, None, 2.0)],
        "priority bigint, tier int, gold double",
    )
    attributes = (
        Attribute("tier", "tier", 1, 0.5, fill=1),
        Attribute("gold", "gold", 1e9, 0.5),
    )
    assert rows(
        features.to_players(numeric_df, attributes), "priority", "signature"
    ) == [(0, [3, 10]), (2, [1, 0])]


@pytest.mark.parametrize(
    "make",
    [
        lambda: Attribute("mmr", "league_index", 0, 1),
        lambda: Attribute("mmr", "league_index", float("inf"), 1),
        lambda: Attribute("mmr", "league_index", 1, -0.1),
        lambda: Attribute("mmr2", "league_index", 1, 1),
        lambda: Attribute("player", "league_index", 1, 1),
        lambda: WalkSettings(DEFAULT_ATTRIBUTES[:2]),
        lambda: WalkSettings(
            (Attribute("mmr", "a", 1, 0.5), Attribute("mmr", "b", 1, 0.5))
        ),
        lambda: WalkSettings(beta=1.0),
        lambda: WalkSettings(beta=float("nan")),
        lambda: WalkSettings(steps=0),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()
