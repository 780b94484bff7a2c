"""Tests for click-to-print attribution and hourly aggregation."""

import random
from datetime import timedelta

import pytest

from adtally import schemas
from adtally.operators import attribution, events, facts, reconciliation
from tests.rows import (
    at,
    make_campaigns_df,
    click_row,
    make_df,
    make_log_df,
    order_row,
    print_row,
    collect_tuples,
)

# Maps each print ID to its user, its clicks as (user, delay in seconds, site), and the expected click label.
CASES = {
    "no click": ("7", [], 0),
    "two clicks": ("7", [("7", 10, "MLA"), ("7", 20, "MLA")], 1),
    "anonymous click": ("7", [(None, 10, "MLA")], 1),
    "other user": ("7", [("8", 10, "MLA")], 0),
    "just in time": ("7", [("7", 86400.9, "MLA")], 1),
    "just too late": ("7", [("7", 86401, "MLA")], 0),
    "before the print": ("7", [("7", -60, "MLA")], 1),
    "anonymous print": (None, [("7", 10, "MLA")], 0),
    "other site": ("7", [("7", 10, "MLB")], 0),
}


@pytest.fixture(scope="module")
def cases_log(spark):
    rows = []
    for name, (user, clicks, _) in CASES.items():
        rows.append(print_row(name, at(10), user=user, id=name))
        rows += [
            click_row(name, at(10, seconds=delay), user=click_user, site=site)
            for click_user, delay, site in clicks
        ]
    return make_log_df(spark, rows)


def test_click_attribution_rules(cases_log):
    attributed_df = attribution.attribute_clicks(
        events.select_prints(cases_log), events.select_clicks(cases_log)
    )
    assert dict(collect_tuples(attributed_df, "id", "target")) == {
        name: target for name, (*_, target) in CASES.items()
    }


def test_recount_counts_a_print_once_per_click(cases_log):
    assert collect_tuples(
        reconciliation.recount(cases_log), "chour", "n_prints", "n_clicks"
    ) == [(14, 10, 5)]


def test_orders_count_once_per_hour_and_only_in_hours_with_prints(spark):
    rows = [print_row("a", at(10)), print_row("b", at(11)), click_row("a", at(15))]
    rows += [
        order_row("A", at(10)),
        order_row("A", at(10, 30)),
        order_row("A", at(11)),
        order_row("B", at(12)),
    ]
    log_df = make_log_df(spark, rows + rows)
    hourly_df = facts.hourly_facts(
        events.select_prints(log_df),
        events.select_clicks(log_df),
        events.select_conversions(log_df),
        make_campaigns_df(spark),
    )
    assert tuple(hourly_df.columns) == schemas.FACT_COLUMNS
    assert collect_tuples(hourly_df, "hour", *schemas.COUNTS) == [
        ("10", 1, 1, 1),
        ("11", 1, 0, 1),
    ]
    assert collect_tuples(hourly_df, "strategy") == [("awareness",)] * 2


@pytest.mark.parametrize("seed", range(3))
def test_attribution_matches_brute_force_reference(spark, seed):
    rng = random.Random(seed)
    window_seconds = 100
    early_seconds = 20

    def generate_events(count):
        return [
            {
                "id": f"{i:03d}",
                "site": rng.choice(["MLA", "MLB"]),
                "print_id": rng.choice(["hot", "hot", None, f"p{rng.randrange(30)}"]),
                "user_id": rng.choice(["7", "8", "", None]),
                "ts": at(
                    10, seconds=rng.randrange(0, 2000, 20) + rng.choice([0, 0.999, 1])
                ),
            }
            for i in range(count)
        ]

    def get_click_delays(print_event):
        return [
            (click["ts"] - print_event["ts"]) / timedelta(seconds=1)
            for click in clicks
            if print_event["print_id"] is not None
            and (click["site"], click["print_id"])
            == (print_event["site"], print_event["print_id"])
            and click["user_id"] in (None, print_event["user_id"])
        ]

    prints = generate_events(300)
    clicks = generate_events(200)
    input_dfs = make_df(spark, schemas.EVENTS, prints), make_df(
        spark, schemas.EVENTS, clicks
    )
    matched_delays = {
        row["id"]: [
            delay for delay in get_click_delays(row) if delay < window_seconds + 1
        ]
        for row in prints
    }

    click_counts_df = attribution.with_click_count(*input_dfs, window_seconds)
    assert collect_tuples(click_counts_df, "id", "n_matches") == [
        (event_id, len(delays)) for event_id, delays in matched_delays.items()
    ]
    attributed_df = attribution.attribute_clicks(*input_dfs, window_seconds)
    assert collect_tuples(attributed_df, "id", "target") == [
        (event_id, bool(delays)) for event_id, delays in matched_delays.items()
    ]
    nearby_df = attribution.attribute_nearby_clicks(
        *input_dfs, window_seconds, early_seconds
    )
    expected_nearby = {
        event_id: any(delay >= -early_seconds for delay in delays)
        for event_id, delays in matched_delays.items()
    }
    assert collect_tuples(nearby_df, "id", "target") == list(expected_nearby.items())


def test_fast_daily_counts_include_clicks_without_attribution(spark):
    rows = [
        print_row("a", at(10), {"creative_id": creative_id})
        for creative_id in (14648, 14649, None)
    ]
    rows += [
        click_row("unrelated", at(11), {"creative_id": creative_id})
        for creative_id in (14648, 14648, None, 5)
    ]
    log_df = make_log_df(spark, rows)
    columns = ("creative_id", "n_prints", "n_clicks")
    assert collect_tuples(facts.aggregate_daily_counts_fast(log_df), *columns) == [
        (None, 1, 0),
        (14648, 1, 2),
        (14649, 1, 0),
    ]
