"""Tests for parsing and filtering the event log."""

import json
from datetime import UTC, datetime

import pytest

from adtally.operators import events, facts
from adtally.session import overridden
from adtally.settings import Settings
from tests.rows import (
    AD,
    at,
    campaign_row,
    make_campaigns_df,
    click_row,
    make_log_df,
    order_row,
    print_row,
    collect_tuples,
)


def parse_log_column(spark, column, row_overrides):
    """Parse one print per set of overrides and return the values of ``column`` in input order."""
    rows = [
        print_row("p", at(10), id=f"{i:03d}", **overrides)
        for i, overrides in enumerate(row_overrides)
    ]
    return (
        events.parse_log(make_log_df(spark, rows))
        .orderBy("id")
        .toArrow()[column]
        .to_pylist()
    )


def test_bot_keywords_match_as_case_insensitive_substrings(spark):
    agents = ["Mozilla/5.0", "", "ExampleBot/1.0", "CUBOT X30", "bot by Wget", None]
    log_df = make_log_df(
        spark, [print_row("p", at(10), agent=agent) for agent in agents]
    )
    filtered_df = events.drop_bots(log_df)
    assert filtered_df.columns == log_df.columns
    assert collect_tuples(filtered_df, "device.user_agent") == [("",), ("Mozilla/5.0",)]
    matched_keywords = parse_log_column(
        spark, "robot_word", [{"agent": agent} for agent in agents]
    )
    assert matched_keywords == [None, None, "bot", "bot", "wget", None]


@pytest.mark.parametrize(("words", "n_kept"), [((), 2), (("o'neil\\",), 1)])
def test_bot_keywords_are_configurable(spark, words, n_kept):
    log_df = make_log_df(
        spark, [print_row("p", at(10), agent=agent) for agent in ("bot", "O'Neil\\1.0")]
    )
    assert events.drop_bots(log_df, words).count() == n_kept


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_timestamp_parsing_requires_exact_format(spark, ansi):
    valid_timestamps = {
        "2024-03-05T13:07:09.123-0400": datetime(2024, 3, 5, 17, 7, 9, 123_000, UTC),
        "2024-03-05T01:00:00.000+0530": datetime(2024, 3, 4, 19, 30, tzinfo=UTC),
    }
    invalid_timestamps = [
        "2024-03-05T13:07:09.123Z",
        "2024-03-05T13:07:09.123-04:00",
        "2024-03-05T13:07:09-0400",
        "2024-03-05T24:00:00.000-0400",
        "2024-03-05T13:07:60.000-0400",
        "2023-02-29T13:07:09.123-0400",
        "2024-03-05T13:07:09.123-0460",
        "2024-03-05T13:07:09.123+2500",
        "0000-01-01T00:00:00.000+0000",
        "2024-03-05T13:07:09.123-0400\n",
        "２０２４-03-05T13:07:09.123-0400",
    ]
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = parse_log_column(
            spark,
            "ts",
            [
                {"server_timestamp": text}
                for text in [*valid_timestamps, *invalid_timestamps]
            ],
        )
    assert actual == [*valid_timestamps.values(), *[None] * len(invalid_timestamps)]


def test_hour_uses_local_time_and_partition_date_is_preserved(spark):
    log_df = make_log_df(
        spark, [print_row("p", at(10), server_timestamp="2024-03-06T02:30:00.000+0000")]
    )
    assert collect_tuples(events.select_prints(log_df), "ds", "hour") == [
        (at(10).date(), "22")
    ]
    assert collect_tuples(
        events.select_prints(log_df, Settings(utc_offset_hours=3)), "hour"
    ) == [("05",)]


def test_ids_parse_only_from_integers_or_integer_strings(spark):
    valid_ids = [12, "12", "+12", "012"]
    invalid_ids = [12.0, "12 ", "1e1", "", True, None, [12], str(2**63), "١٢"]
    actual = parse_log_column(
        spark,
        "creative_id",
        [{"fields": {"creative_id": value}} for value in valid_ids + invalid_ids],
    )
    assert actual == [12] * len(valid_ids) + [None] * len(invalid_ids)


def test_string_fields_parse_only_from_top_level_scalars_in_valid_json(spark):
    # Includes deliberately malformed payloads.
    payloads = {
        '{"print_id": 5}': "5",
        '{"print_id": "{braced}"}': "{braced}",
        '{"print_id": "a", "other": 1, "other": 2}': "a",
        '{"print_id":"{A-1}","x":1,"x":2}': "{A-1}",
        '{"print_id": "[\\"{1}\\"]", "x": 1, "x": 2}': '["{1}"]',
        '{"print_id": "\\u007b}"}': "{}",
        '{"print_id": ["{a}"], "x": 1, "x": 2}': None,
        '{"print_id": "a"}],"x":[1': None,
        '{"print_id": "a"}],"closed":true} junk': None,
        ' {"print_id": "\\u00f1"}\n': "ñ",
        '{"print_id": {"a": 1}}': None,
        '{"inner": {"print_id": "a"}}': None,
        '{"print_id": "a", "cut": ': None,
        '{"print_id": "a"} and more': None,
        "{'print_id': 'a'}": None,
        '{"print_id": "a", "rate": NaN}': None,
        '[{"print_id": "a"}]': None,
    }
    assert parse_log_column(
        spark, "print_id", [{"event_data": text} for text in payloads]
    ) == list(payloads.values())


def test_valid_flag_filters_prints_but_not_clicks(spark):
    flag_values = [True, "true", False, "TRUE", 1, None]
    rows = [
        make_row(repr(valid), at(10), {"valid": valid})
        for valid in flag_values
        for make_row in (print_row, click_row)
    ]
    log_df = make_log_df(spark, rows)
    assert collect_tuples(events.select_prints(log_df), "print_id") == [
        ("'true'",),
        ("True",),
    ]
    assert events.select_clicks(log_df).count() == len(flag_values)


def test_conversions_are_attributed_to_first_ad_regardless_of_user_agent(spark):
    other_ad = AD | {"creative_id": "102"}
    rows = [
        order_row(1, at(10), [other_ad, AD], agent="bot"),
        order_row("2", at(10), []),
    ]
    conversions_df = events.select_conversions(
        make_log_df(spark, [*rows, order_row(3, at(10), site="mla")])
    )
    assert collect_tuples(conversions_df, "order_id", "creative_id") == [
        ("1", 102),
        ("2", None),
    ]


def test_conversions_are_not_attributed_to_stringified_json_entries(spark):
    entry_json = json.dumps({"event_data": AD})
    payloads = [
        {"conversion": {"order_id": "{1}"}, "events": [text]}
        for text in (entry_json, f" {entry_json}")
    ]
    log_df = make_log_df(
        spark,
        [order_row(1, at(10), event_data=json.dumps(payload)) for payload in payloads],
    )
    assert (
        collect_tuples(events.select_conversions(log_df), "order_id", "creative_id")
        == [("{1}", None)] * 2
    )


def test_order_ids_with_quotes_before_brackets_are_preserved(spark):
    order_ids = ['a"{b', 'a"[b', '"[', '{"[a"{', 'a\\"{b', "[a]", '["{"]']
    log_df = make_log_df(spark, [order_row(order_id, at(10)) for order_id in order_ids])
    assert collect_tuples(
        events.select_conversions(log_df), "order_id", "creative_id"
    ) == sorted((id_, 101) for id_ in order_ids)


def test_campaign_strategy_is_max_of_double_encoded_goals(spark):
    rows = [
        campaign_row(1, "awareness"),
        campaign_row(1, "conversion"),
        campaign_row(2, goal='{"strategy": "conversion"}'),
        campaign_row(3, campaign_type="GUARANTEED"),
    ]
    assert collect_tuples(
        facts.campaign_strategies(make_campaigns_df(spark, rows))
    ) == [(1, "conversion"), (2, None)]


@pytest.mark.parametrize(
    "wrong",
    [
        {"sites": ()},
        {"sites": "MLA"},
        {"sites": ("a/b",)},
        {"window_days": 0},
        {"divider": 0},
        {"env": ".."},
    ],
)
def test_settings_reject_invalid_values(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
