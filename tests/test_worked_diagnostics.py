"""Test log and release diagnostics against hand-calculated values, including null, tie and boundary cases."""

import json

import pytest

from tests.rows import AD, DAY, at, click_row, day, order_row, print_row

IDS = tuple(AD.values())


def ad(creative_id):
    return AD | {"creative_id": creative_id}


def legacy_row(chour, n_prints, n_clicks, **overrides):
    counts = {"n_prints": n_prints, "n_clicks": n_clicks}
    return {
        "cday": DAY,
        "chour": chour,
        "content_source": "DSP",
        **AD,
        **counts,
    } | overrides


def line_item(line_item_id=11, creatives=((101, 1, 3),), default=(1, 9)):
    entries = creatives and [
        {"creative_id": id_, "alpha": alpha, "beta": beta}
        for id_, alpha, beta in creatives
    ]
    return {
        "line_item": line_item_id,
        "creatives": entries,
        "default": default and dict(zip(("alpha", "beta"), default)),
    }


def artifact_line_row(version, time, *line_items, campaign_id=1, **overrides):
    release = {
        "artifact_name": "prod_ctr_beta_parameters",
        "version": version,
        "site": "MLA",
        "published_at": time,
    }
    return (
        release
        | {"body": json.dumps({"campaign_id": campaign_id, "line_items": line_items})}
        | overrides
    )


# Local hours 10 to 13 are 14 to 17 in UTC.
RECOUNT_EVENTS = [
    print_row("twice", at(10), {"valid": False}),
    *[click_row("twice", at(11))] * 2,
    print_row("other site", at(10), site="MLB"),
    print_row("differs", at(11)),
    print_row("unstored", at(12)),
    print_row("no source", at(12), {"content_source": None}),
    print_row("robot", at(13), agent="bot"),
]
STORED_LEGACY_ROWS = [
    legacy_row(14, 2, 2),
    legacy_row(14, 1, None),
    legacy_row(15, 5, 0),
    legacy_row(17, 1, None),
    legacy_row(16, 1, 0, content_source=None),
]


def test_reconciliation_counts_every_click_and_does_not_join_null_keys(plan):
    result = plan(
        "reconcile_hourly_counts",
        ad_log=RECOUNT_EVENTS,
        legacy_hourly=STORED_LEGACY_ROWS,
    )
    assert [(*row[1:3], *row[6:]) for row in result] == [
        (14, "DSP", "equal", 3, 2, 3, 2),
        (15, "DSP", "different", 1, 0, 5, 0),
        (16, None, "recount_only", 1, 0, None, None),
        (16, None, "stored_only", None, None, 1, 0),
        (16, "DSP", "recount_only", 1, 0, None, None),
        (17, "DSP", "stored_only", None, None, 1, None),
    ]


def test_ctr_reconciliation_uses_only_hours_in_both_sources(plan):
    log = [
        *RECOUNT_EVENTS,
        print_row("zero", at(10), ad(102)),
        print_row("null", at(10), ad(103)),
    ]
    stored_rows = [
        *STORED_LEGACY_ROWS,
        legacy_row(14, 0, 1, creative_id=102),
        legacy_row(14, 1, None, creative_id=103),
    ]
    assert plan("reconcile_creative_ctr", ad_log=log, legacy_hourly=stored_rows) == [
        (*IDS, 4, 2, 8, 2, 0.5, 0.25),
        (1, 11, 102, 1, 0, 0, 1, 0.0, None),
    ]


def test_funnel_counts_each_print_under_first_failed_filter(plan):
    invalid_fields = [
        ("server_timestamp", "noon"),
        ("device", None),
        ("agent", "bot"),
        ("event_data", "[1]"),
    ]
    other_source = {"content_source": None, "valid": False}
    rows = [
        print_row("p", at(10), other_source, **dict(invalid_fields[n:]))
        for n in range(5)
    ]
    rows += [
        print_row("p", at(10), {"valid": "TRUE"}),
        *[print_row("p", at(10))] * 2,
        print_row("p", at(10), site=None, agent="bot"),
    ]
    failure_reasons = (
        "bad_payload",
        "bad_time",
        "bot",
        "no_agent",
        "not_valid",
        "other_source",
    )
    assert [row[1:] for row in plan("print_filter_funnel", ad_log=rows)] == [
        (None, "unknown_site", 1, 1.0),
        *sorted(
            [
                ("MLA", "kept", 2, 0.25),
                *(("MLA", outcome, 1, 0.125) for outcome in failure_reasons),
            ]
        ),
    ]


def test_each_click_gets_first_matching_outcome(plan):
    prints = [
        print_row("a", at(10)),
        print_row("a", at(10), user="8"),
        print_row(None, at(10)),
    ]
    attributed = [
        click_row("a", at(10, seconds=86_400.9)),
        *[click_row("a", at(9), user=None)] * 2,
    ]
    unattributed = [
        click_row("a", at(10, seconds=86_401)),
        click_row("a", at(10, days=5), user="9"),
    ]
    unattributed += [
        click_row("a", at(11), site="MLB"),
        click_row("b", at(11)),
        click_row(None, at(11)),
    ]
    assert [
        row[1:]
        for row in plan(
            "click_outcomes",
            ad_log=[row | {"ds": DAY} for row in prints + attributed + unattributed],
        )
    ] == [
        ("MLA", "attributed", 3, 1),
        ("MLA", "no_print", 2, 1),
        ("MLA", "other_user", 1, 1),
        ("MLA", "too_late", 1, 1),
        ("MLB", "other_site", 1, 1),
    ]


def test_click_window_sweep_is_monotonic_and_deduplicates_prints(plan):
    delays = {
        "early": -9000,
        "edge": 60.9,
        "past": 61,
        "resent": 7200,
        "never": 259_201,
    }
    rows = [print_row(name, at(10), id=name) for name in delays] + [
        print_row("resent", at(11), id="resent")
    ]
    rows += [click_row(name, at(10, seconds=delay)) for name, delay in delays.items()]
    rows += [print_row("nameless", at(10), {"campaign_id": None})]
    clicks_by_window = {60: 2, 600: 3, 3600: 4, 21_600: 4, 86_400: 4, 259_200: 4}
    assert [row[1:] for row in plan("click_window_sweep", ad_log=rows)] == [
        *((None, window, 1, 0, 0.0) for window in clicks_by_window),
        *((1, window, 5, n, n / 5) for window, n in clicks_by_window.items()),
    ]


def test_frequent_user_agents_use_exact_match_and_one_percent_threshold(plan):
    agents = (
        ["Browser"] * 293 + ["browser"] * 3 + [""] * 3 + ["Browser "] + ["bot"] * 50
    )
    rows = [print_row("p", at(10), agent=agent) for agent in agents] + [
        print_row("p", at(10), agent="Browser ", site="MLB")
    ]
    assert plan("heavy_user_agents", ad_log=rows) == [
        ("MLA", "", 3, 300),
        ("MLA", "Browser", 293, 300),
        ("MLA", "browser", 3, 300),
        ("MLB", "Browser ", 1, 1),
    ]


def test_conversion_leakage_counts_cross_hour_duplicates_and_orders_without_prints(
    plan,
):
    rows = [
        print_row("p", at(10)),
        print_row("q", at(10)),
        print_row("r", at(10), ad(None)),
    ]
    rows += [
        order_row(1, at(10)),
        order_row("1", at(10, 59)),
        order_row(1, at(11)),
        order_row(2, at(11)),
    ]
    rows += [order_row(None, at(10)), order_row(3, at(10), [ad(None)])]
    assert [row[3:] for row in plan("conversion_leakage", ad_log=rows)] == [
        (None, 1, 1, 0, 0, 1),
        (101, 2, 3, 1, 1, 2),
    ]


def test_touch_credit_uses_earliest_event_per_order(plan):
    rows = [
        order_row(1, at(9), []),
        order_row(1, at(10), map(ad, (1, 2, 1, None)), id="a"),
    ]
    rows += [
        order_row(1, at(10), [ad(9)], id="b"),
        order_row(1, at(11), [ad(9)], id="0"),
    ]
    rows += [order_row(2, at(10), [ad(2)]), order_row(None, at(10), [ad(9)])]
    assert [row[3:] for row in plan("conversion_touch_credit", ad_log=rows)] == [
        (None, 1, 0, 1, 0.25),
        (1, 2, 1, 0, 0.5),
        (2, 2, 1, 1, 1.25),
    ]


@pytest.mark.parametrize(
    ("time", "ids", "basis"),
    [
        (at(10, seconds=-0.001), {}, "no_artifact"),
        (at(10), {}, "own"),
        (at(11), {"creative_id": None}, "default"),
        (at(11), {"line_item_id": 12, "creative_id": 5}, "unlisted"),
        (at(10, days=7), {}, "no_artifact"),
        (at(10, days=9), {}, "unlisted"),
    ],
)
def test_print_is_matched_to_release_active_at_event_time(plan, time, ids, basis):
    lines = [
        artifact_line_row("10", at(10)),
        *[artifact_line_row("9", at(10), line_item(), line_item(12, default=None))] * 2,
    ]
    lines += [
        artifact_line_row("11", at(10, days=9), body="cut o"),
        artifact_line_row("12", at(10, 30), artifact_name="test_ctr_beta_parameters"),
    ]
    result = plan(
        "served_parameter_mix", ad_log=[print_row("p", time, ids)], artifact_lines=lines
    )
    assert result == [(time.date(), "MLA", basis, 1)]


def test_release_is_diffed_against_previous_by_publish_time(plan):
    old_item = line_item(creatives=[(1, 1, 3), (2, 1, 3), (3, 1, 3)])
    new_item = line_item(
        creatives=[(1, 1, 3), (2, 1, 9), (2, 2, 6), (3, 0, 3), (4, 1, 1), (None, 1, 1)]
    )
    lines = [
        artifact_line_row("9", at(10), old_item),
        artifact_line_row("10", at(11), new_item),
        artifact_line_row("11", at(12), body=None),
    ]
    assert [
        (row[1], *row[5:])
        for row in plan("artifact_release_changes", artifact_lines=lines)
    ] == [
        ("10", 2, "changed", 0.25, 0.25),
        ("10", 3, "removed", 0.25, None),
        ("10", 4, "added", None, 0.5),
        ("11", 1, "removed", 0.25, None),
        ("11", 2, "removed", 0.25, None),
        ("11", 4, "removed", 0.5, None),
    ]


def test_audit_detects_all_six_defect_types(plan):
    line_items = [
        line_item(1, [], None),
        line_item(2, [(1, 0, 1), (2, 1, None)]),
        line_item(3, None, (1, -1)),
        line_item(4),
    ]
    lines = [
        artifact_line_row("1", at(10), *line_items),
        *[artifact_line_row("1", at(10), line_item(), campaign_id=2)] * 2,
    ]
    lines += [
        artifact_line_row("1", at(10), body=body)
        for body in (None, '{"campaign_id": "1"}', "{}", "{}")
    ]
    lines += [artifact_line_row("sound", at(11), line_item())]
    assert [row[4:] for row in plan("audit_artifacts", artifact_lines=lines)] == [
        ("bad_parameter", 1, 2, 1),
        ("bad_parameter", 1, 3, 1),
        ("empty", None, None, 2),
        ("no_creatives", 1, 1, 1),
        ("no_creatives", 1, 3, 1),
        ("no_default", 1, 1, 1),
        ("repeated_campaign", 2, None, 2),
        ("unreadable", None, None, 2),
    ]


# Synthetic suffixes that would close an enclosing JSON wrapper and continue as valid JSON.
JSON_INJECTION_FRAGMENTS = [
    '],"x":[1',
    '],"closed":true} junk',
    ',"x":null',
    '},"x":{"y":1',
    "}} junk",
    ',null],"x":[1',
]


def test_json_parsing_rejects_injected_fragments(plan):
    print_event = print_row("p", at(10))
    order_event = order_row(1, at(10), ds=day(1))
    artifact_line = artifact_line_row("1", at(10), line_item())
    log = [
        row | {"event_data": row["event_data"] + suffix}
        for row in (print_event, order_event)
        for suffix in JSON_INJECTION_FRAGMENTS
    ]
    assert plan("print_filter_funnel", ad_log=log) == [
        (DAY, "MLA", "bad_payload", len(JSON_INJECTION_FRAGMENTS), 1.0)
    ]
    assert {row[5:] for row in plan("extract_conversions", ad_log=log)} == {(None,) * 4}

    goal = json.dumps({"strategy": "conversion"})
    goals = [
        text
        for suffix in JSON_INJECTION_FRAGMENTS
        for text in (json.dumps(goal) + suffix, json.dumps(goal + suffix))
    ]
    campaigns = [
        {"campaign_id": 1, "campaign_type": "PROGRAMMATIC", "goal": text}
        for text in goals
    ]
    assert plan("campaign_strategies", campaigns=campaigns) == [(1, None)]

    lines = [
        artifact_line | {"body": artifact_line["body"] + suffix}
        for suffix in JSON_INJECTION_FRAGMENTS
    ]
    assert [row[4:] for row in plan("audit_artifacts", artifact_lines=lines)] == [
        ("unreadable", None, None, len(JSON_INJECTION_FRAGMENTS))
    ]


def test_fatigue_ranks_impressions_per_user_with_equal_rank_for_ties(plan):
    first_print = print_row("a", at(9))
    user_prints = [
        first_print,
        first_print,
        print_row("resent", at(12), id=first_print["id"]),
        print_row("b", at(10), {"campaign_id": 2}),
    ]
    user_prints += [print_row("c", at(10)), print_row("d", at(9, days=1))]
    other_prints = [print_row("e", at(11), user="8"), print_row("f", at(11), user=None)]
    clicks = [click_row("resent", at(13)), click_row("d", at(10, days=1))]
    assert plan("creative_fatigue", ad_log=user_prints + other_prints + clicks) == [
        ("MLA", 101, 1, 2, 1, 0.5, 1.0, 2, 1),
        ("MLA", 101, 2, 2, 0, 0.0, 0.0, 4, 1),
        ("MLA", 101, 4, 1, 1, 1.0, 2.0, 5, 2),
    ]
