"""Test fact table reports against hand-computed values, including null, tie and boundary cases."""

from datetime import date
from math import log, sqrt

import pytest

from adtally import Settings
from adtally.operators.lift import LiftThresholds
from tests.rows import AD, DAY, at, day, fact_row

KEY = ("MLA", *AD.values())


def approx(value):
    return pytest.approx(value, rel=1e-9)


def test_creative_daily_hour_span_ignores_invalid_hours(plan):
    rows = [
        fact_row(hour="03", strategy="conversion"),
        fact_row(hour="07", n_prints=None),
        fact_row(hour="24", n_prints=-4),
    ]
    rows += [
        fact_row(day(1), "7", strategy=None),
        fact_row(day(1), None, strategy=None),
        fact_row(day(2), creative_id=None),
    ]
    assert plan("creative_daily", hourly_counts=rows) == [
        (DAY, *KEY, "conversion", 6, 3, 0, 5),
        (day(1), *KEY, None, 20, 2, 0, None),
    ]


def test_multi_creative_coverage_requires_two_creatives_with_100_prints_on_same_day(
    plan,
):
    same_day_rows = [
        fact_row(n_prints=50),
        fact_row(n_prints=50),
        fact_row(n_prints=100, creative_id=2),
        fact_row(n_prints=99, creative_id=3),
    ]
    null_campaign_rows = [
        fact_row(n_prints=100, campaign_id=None, site="MLB", creative_id=creative_id)
        for creative_id in (1, 2)
    ]
    different_day_rows = [
        fact_row(day(i), n_prints=500, campaign_id=2, line_item_id=22, creative_id=i)
        for i in (1, 2)
    ]
    rows = [
        *same_day_rows,
        *null_campaign_rows,
        *different_day_rows,
        fact_row(n_prints=7, creative_id=None),
        fact_row(n_prints=None, line_item_id=None),
    ]
    assert plan("coverage_report", hourly_counts=rows) == [
        ("all", 2, 2, 1506),
        ("multi_creative", 1, 1, 400),
    ]
    assert plan("coverage_report", hourly_counts=[]) == [
        ("all", 0, 0, 0),
        ("multi_creative", 0, 0, 0),
    ]


def test_drilldown_computes_daily_shares_and_running_totals_across_gaps(plan):
    rows = [
        fact_row(DAY, "10", 30, 3),
        fact_row(DAY, "10", 10, 0, creative_id=102),
        fact_row(DAY, "10", 60, 0, creative_id=None),
    ]
    rows += [
        fact_row(day(2), "10", 0, 1),
        fact_row(day(3), "10", 10, None),
        fact_row(day(3), "10", 10, None),
    ]
    assert [row[3:] for row in plan("line_item_drilldown", hourly_counts=rows)] == [
        (101, DAY, 30, 3, 0.1, 0.75, 30, 3, 0.1),
        (101, day(2), 0, 1, None, None, 30, 4, 4 / 30),
        (101, day(3), 20, 0, 0.0, 1.0, 50, 4, 0.08),
        (102, DAY, 10, 0, 0.0, 0.25, 10, 0, 0.0),
    ]


def test_wide_pivot_selects_highest_traffic_or_requested_line_item(plan):
    rows = [
        fact_row(DAY, "10", 30, 3),
        fact_row(DAY, "10", 10, 0, creative_id=99),
        fact_row(day(1), "10", 0, 0),
    ]
    rows += [
        fact_row(DAY, "10", 4, 1, line_item_id=12),
        fact_row(DAY, "10", 1, 0, line_item_id=12, site=None),
    ]
    assert plan(
        "line_item_wide_pivot",
        hourly_counts=rows,
        columns=["ds", "prints_99", "ctr_99", "prints_101", "ctr_101"],
    ) == [
        (DAY, 10, 0.0, 30, 0.1),
        (day(1), None, None, 0, None),
    ]
    assert plan("line_item_wide_pivot", hourly_counts=rows, line_item_id=12) == [
        (12, DAY, 5, 0.2)
    ]
    assert plan("line_item_wide_pivot", hourly_counts=[]) == []


def test_summary_aggregates_creatives_and_distinguishes_null_keys_from_totals(plan):
    rows = [
        fact_row(DAY, "10", 30, 3),
        fact_row(DAY, "10", 10, 5, creative_id=102),
        fact_row(creative_id=None),
    ]
    rows += [fact_row(DAY, "10", None, 2, line_item_id=None)]
    assert [row[2:] for row in plan("creative_summary_totals", hourly_counts=rows)] == [
        (None, None, True, 0, 2, None),
        (None, 101, False, 0, 2, None),
        (11, None, True, 40, 8, 0.2),
        (11, 101, False, 30, 3, 0.1),
        (11, 102, False, 10, 5, 0.5),
    ]


def test_lift_ranking_breaks_ties_by_key_and_sorts_nulls_last(plan):
    def make_line_item_rows(line_item_id, clicks=(30, 0), **columns):
        return [
            fact_row(
                day(offset),
                "10",
                n_prints,
                n_clicks,
                line_item_id=line_item_id,
                creative_id=n_prints,
                **columns,
            )
            for offset in (0, 2)
            for n_prints, n_clicks in zip((300, 100), clicks)
        ]

    # CTRs of 10% and 0% give an unweighted mean of 5% and a pooled CTR of 7.5% (2.5% if swapped).
    rows = (
        make_line_item_rows(1, (0, 0))
        + make_line_item_rows(2, (0, 10))
        + make_line_item_rows(None)
        + make_line_item_rows(4)
        + make_line_item_rows(3, site="MLB")
    )
    assert plan("lift_ranking", hourly_counts=rows) == [
        (1, "MLA", 1, 4, "100,300", 3, 800, approx(20), approx(0.5)),
        (2, "MLA", 1, None, "100,300", 3, 800, approx(20), approx(0.5)),
        (3, "MLB", 1, 3, "100,300", 3, 800, approx(20), approx(0.5)),
        (4, "MLA", 1, 2, "100,300", 3, 800, approx(-20), approx(-0.5)),
        (5, "MLA", 1, 1, "100,300", 3, 800, 0, None),
    ]
    over_limit_rows = [
        row
        for line_item_id in range(1, 103)
        for row in make_line_item_rows(line_item_id)
    ]
    assert plan(
        "lift_ranking", hourly_counts=over_limit_rows, columns=["place", "line_item_id"]
    ) == [(n, n) for n in range(1, 101)]
    assert (
        plan("lift_ranking", hourly_counts=rows, floors=LiftThresholds(100, 2, 4)) == []
    )


def test_weeks_start_on_monday_and_null_keys_are_not_subtotals(plan):
    sunday = date(2024, 1, 14)
    monday = date(2024, 1, 15)
    rows = [
        fact_row(DAY, "10", 30, 3, 1),
        fact_row(sunday, "10", 10, None, 1, strategy=None, campaign_id=None),
        fact_row(monday, "10", 0),
    ]
    result = plan("weekly_strategy_performance", hourly_counts=rows)
    assert [row[1:] for row in result if row[0] == date(2024, 1, 8)] == [
        ("all", None, None, 1, 40, 3, 2, 0.075, 0.05),
        ("site", "MLA", None, 1, 40, 3, 2, 0.075, 0.05),
        ("site_strategy", "MLA", None, 0, 10, 0, 1, 0.0, 0.1),
        ("site_strategy", "MLA", "awareness", 1, 30, 3, 1, 0.1, 1 / 30),
        ("strategy", None, None, 0, 10, 0, 1, 0.0, 0.1),
        ("strategy", None, "awareness", 1, 30, 3, 1, 0.1, 1 / 30),
    ]
    assert [row[-2:] for row in result if row[0] == monday] == [(None, None)] * 4


def test_repaired_watermarks_end_at_latest_stored_hour(plan):
    rows = [fact_row(hour=hour) for hour in ("08", "10", "12", "12", "24")] + [
        fact_row(site="MLB"),
        fact_row(site="ZZZ"),
    ]
    stored_watermarks = [
        ("MLA", f"2024-01-10T{hour}") for hour in ("09", "09", "13", "9")
    ] + [("MLA", None)]
    stored_watermarks += [
        ("MLB", "2024-01-10T11"),
        ("MLC", "2024-01-10T10"),
        ("ZZZ", "2024-01-10T10"),
    ]
    watermark_rows = [
        {"site": site, "ds_hour": watermark} for site, watermark in stored_watermarks
    ]
    assert plan("repair_marks", hourly_counts=rows, ingest_marks=watermark_rows) == [
        ("MLA", "2024-01-10T09", "kept"),
        ("MLA", "2024-01-10T10", "added"),
        ("MLA", "2024-01-10T12", "added"),
        ("MLB", "2024-01-10T10", "added"),
    ]


def test_incomplete_window_falls_back_to_full_history(plan):
    # Only the last day has 500 prior prints. The day with more clicks than prints is excluded.
    rows = [
        fact_row(day(0), "10", 402, 40),
        fact_row(day(1), "10", 500, 501),
        fact_row(day(2), "10", 98, 19),
        fact_row(day(3), "10", 10, 2),
    ]

    def expected_log_loss(p):
        return approx(-(2 * log(p) + 8 * log(1 - p)) / 10)

    assert plan("window_days_backtest", hourly_counts=rows) == [
        ("MLA", 1, 1, 0, 10, expected_log_loss(20 / 100)),
        *(
            ("MLA", window_days, 1, 1, 10, expected_log_loss(60 / 502))
            for window_days in (3, 7, 14)
        ),
    ]


def test_ctr_shift_alert_requires_three_prior_days_100_prints_and_three_sigma(plan):
    def make_creative_history(
        creative_id, n_prints, n_clicks, baseline_offsets=(0, 1, 2)
    ):
        baseline_rows = [
            fact_row(day(offset), "10", 66, 13, creative_id=creative_id)
            for offset in baseline_offsets
        ]
        return [
            *baseline_rows,
            fact_row(day(3), "10", n_prints, n_clicks, creative_id=creative_id),
        ]

    # Beta(40, 160) predicts 20 clicks in 100 prints, with a standard deviation of 4.89.
    rows = (
        make_creative_history(1, 100, 35)
        + make_creative_history(2, 100, 34)
        + make_creative_history(3, 100, 5)
        + make_creative_history(4, 99, 90)
        + make_creative_history(5, 100, 90, (-1, 1, 2))
    )
    stddev = sqrt(100 * 0.2 * 0.8 * 300 / 201)
    assert [row[3:] for row in plan("ctr_shift_alerts", hourly_counts=rows)] == [
        (1, day(3), 100, 35, approx(0.2), approx(15 / stddev)),
        (3, day(3), 100, 5, approx(0.2), approx(-15 / stddev)),
    ]


def test_minimum_prints_sweep_lists_all_thresholds_with_inclusive_bounds(plan):
    rows = [
        fact_row(n_prints=500),
        fact_row(n_prints=100, creative_id=2),
        fact_row(n_prints=400, campaign_id=2),
    ]
    rows += [
        fact_row(n_prints=9000, line_item_id=None),
        fact_row(n_prints=None, site=None),
    ]
    assert plan("minimum_prints_sweep", hourly_counts=rows) == [
        *(
            (None, threshold, 1, 0, 1, 0, None)
            for threshold in (100, 500, 2000, 10_000)
        ),
        ("MLA", 100, 3, 3, 2, 2, 1.0),
        ("MLA", 500, 3, 1, 2, 1, 0.5),
        ("MLA", 2000, 3, 0, 2, 0, 0.0),
        ("MLA", 10_000, 3, 0, 2, 0, 0.0),
    ]


def test_time_to_eligibility_includes_idle_hours(plan):
    rows = [
        fact_row(DAY, "05", 0),
        fact_row(DAY, "22", 200),
        fact_row(DAY, "23", -50),
        fact_row(DAY, "24", 900),
    ]
    rows += [
        fact_row(day(1), "01", 150),
        fact_row(day(1), "01", 150),
        fact_row(day(1), "02", 5),
        fact_row(DAY, "10", 499, creative_id=102),
    ]
    assert [row[3:] for row in plan("time_to_eligibility", hourly_counts=rows)] == [
        (101, at(22), at(1, days=1), 4, 505),
        (102, at(10), None, None, 499),
    ]


def test_delivery_gaps_lie_between_observed_days_and_count_distinct_sibling_days(plan):
    rows = [
        fact_row(day(0)),
        fact_row(day(1), None, None),
        fact_row(day(5)),
        fact_row(day(7)),
    ]
    rows += [
        fact_row(day(offset), creative_id=sibling_id)
        for offset in (2, 3)
        for sibling_id in (102, 103)
    ]
    rows += [fact_row(day(6), line_item_id=12), fact_row(day(6), creative_id=None)]
    assert plan("delivery_gaps", hourly_counts=rows) == [
        (*KEY, day(2), day(4), 3, 2),
        (*KEY, day(6), day(6), 1, 0),
    ]


def test_leader_has_highest_ctr_with_ties_broken_by_lowest_id(plan):
    rows = [
        fact_row(day(-9), "10", 398, 49),
        fact_row(day(-3), "10", 100, 0),
        fact_row(DAY, "10", 7000, 0),
    ]
    rows += [
        fact_row(day(-4), "10", 698, 99, creative_id=102),
        fact_row(day(-1), "10", 300, 0, creative_id=102),
    ]
    rows += [
        fact_row(day(-1), "10", 600, 700, creative_id=103),
        fact_row(day(-1), "10", 600, 6, line_item_id=13),
    ]
    rows += [
        fact_row(day(-9), "10", 998, clicks, line_item_id=12, creative_id=clicks)
        for clicks in (9, 19)
    ]
    assert [
        row[2:] for row in plan("leader_traffic_share", hourly_counts=rows, today=DAY)
    ] == [
        (11, 2, 101, 0.1, 0.1, 400, 0.25),
        (12, 2, 19, 0.02, 0.01, 0, None),
    ]


def test_divider_backtest_scores_new_creative_against_pre_launch_default_prior(plan):
    # Before the launch: 10 prints and 2 clicks in 2 hours, so Beta(2, 5) at divider 1 and Beta(1.5, 3) at 2.
    rows = [
        fact_row(DAY, "10", 6, 2),
        fact_row(DAY, "11", 4, 0),
        fact_row(day(1), "10", 900, 900),
        fact_row(DAY, "10", 9, 9, creative_id=7),
    ]
    rows += [
        fact_row(day(1), "10", 2, 1, creative_id=102),
        fact_row(day(2), creative_id=102),
        fact_row(day(1), "10", 2, 3, creative_id=103),
    ]
    result = plan(
        "divider_backtest", hourly_counts=rows, settings=Settings(minimum_prints=10)
    )
    assert [row[:4] for row in result] == [
        ("MLA", divider, 1, 2) for divider in (0.5, 1, 2, 5, 10)
    ]
    assert [row[4] for row in result[1:3]] == [
        approx(-log(2 / 7 * 5 / 8) / 2),
        approx(-log(1.5 / 4.5 * 3 / 5.5) / 2),
    ]


def test_offending_values_are_reported_with_expected_bounds(plan):
    rows = [
        fact_row(DAY, "24", 600, 700),
        *[fact_row(day(-7), None, None, -3)] * 2,
        fact_row(day(-8), "10", -1, 0),
    ]
    result = plan("quality_offending_values", hourly_counts=rows, today=DAY)
    assert [(row[0], *row[2:]) for row in result if row[5]] == [
        ("artifact_data", "between", "alpha", "-5", 1, 1, None),
        ("init_data", "at_most_prints", "n_clicks", "-3|null", 2, None, None),
        ("init_data", "at_most_prints", "n_clicks", "700|600", 1, None, None),
        ("init_data", "at_most_prints", "n_conversions", "0|null", 2, None, None),
        ("init_data", "between", "int_hour", "24", 1, 0, 23),
        ("init_data", "between", "n_clicks", "-3", 2, 0, None),
        ("init_data", "not_null", "n_prints", "null", 2, None, None),
        ("init_data", "unique", "key", "2024-01-03|null|1|11|101", 2, None, None),
    ]
    assert [row[4] for row in result if not row[5]] == [None] * (25 + 13 - 7)


def test_only_a_passing_day_resolves_a_quality_incident(plan):
    def make_audit_row(offset, *success_flags):
        expectations = [
            {"type": "unique", "success": success, "args": None}
            for success in success_flags
        ]
        return {
            "execution_date": day(offset),
            "process": "init_data",
            "site": "MLA",
            "expectations": [*expectations, None],
        }

    audit_rows = [
        make_audit_row(0, True),
        make_audit_row(1, False),
        make_audit_row(1, True),
        make_audit_row(2, None),
        make_audit_row(5, False, False),
        make_audit_row(6, True),
        make_audit_row(7, True),
        make_audit_row(8, False),
    ]
    assert [row[3:] for row in plan("quality_incidents", quality_audit=audit_rows)] == [
        (None, day(1), day(5), 2, day(6)),
        (None, day(8), day(8), 1, None),
    ]
