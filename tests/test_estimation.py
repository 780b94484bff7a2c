"""Tests for Beta parameter estimation against hand-computed values."""

import pytest

from adtally.operators import estimation, hindsight, rollups
from adtally.settings import Settings
from tests.rows import DAY, day, fact_row, make_facts_df, collect_tuples


@pytest.fixture(scope="module")
def hourly(spark):
    conversion_creative = {
        "line_item_id": 21,
        "creative_id": 201,
        "strategy": "conversion",
    }
    new_creative = {"line_item_id": 31, "creative_id": 301, "strategy": None}
    return make_facts_df(
        spark,
        [
            fact_row(day(-4), "00", 400, 40),
            *(fact_row(day(offset), "10", 200, 10) for offset in (-3, -2, -1)),
            fact_row(DAY, "03", 100, 5),
            fact_row(day(-4), "00", 500, 25, creative_id=102),
            fact_row(day(-1), "10", 120, 6, creative_id=102),
            fact_row(day(-1), "11", 40, 2, creative_id=102, strategy=None),
            fact_row(day(-1), "12", 40, 2, creative_id=102, strategy="Awareness"),
            fact_row(DAY, "01", 100, 5, creative_id=102),
            fact_row(day(-1), "10", 499, 9, creative_id=103),
            fact_row(day(-2), "00", 300, 50, 3, **conversion_creative),
            fact_row(DAY, "01", 300, 50, 3, **conversion_creative),
            fact_row(DAY, "00", 250, 10, **new_creative),
            fact_row(DAY, "04", 250, 10, **new_creative),
        ],
    )


def test_posteriors_for_each_basis(hourly):
    assert collect_tuples(
        estimation.creative_posteriors(hourly, DAY),
        "creative_id",
        "basis",
        "alpha",
        "beta",
    ) == [
        (101, "window", 31, 571),
        (102, "history", 36, 666),
        (201, "conversion", 7, 595),
        (301, "none", 1, 1),
    ]


def test_window_and_threshold_are_configurable(hourly):
    posteriors_df = estimation.creative_posteriors(
        hourly, DAY, Settings(window_days=1, minimum_prints=499)
    )
    assert collect_tuples(
        posteriors_df.filter("line_item_id = 11"),
        "creative_id",
        "basis",
        "alpha",
        "beta",
    ) == [
        (101, "window", 11, 191),
        (102, "window", 11, 191),
        (103, "window", 10, 491),
    ]


@pytest.mark.parametrize(
    ("divider", "expected"),
    [
        (1, [(11, 1.575, 9.925), (21, 1.12, 12.88), (31, 5, 97)]),
        (2, [(11, 1.2875, 5.4625), (21, 1.06, 6.94), (31, 3, 49)]),
    ],
)
def test_defaults_use_hourly_average_of_eligible_creatives(hourly, divider, expected):
    defaults_df = estimation.compute_line_item_defaults(
        rollups.aggregate_creative_totals(hourly),
        Settings(divider=divider, epsilon=0.1),
    )
    actual = collect_tuples(defaults_df, "line_item_id", "alpha", "beta", "epsilon")
    assert actual == [pytest.approx((*row, 0.1)) for row in expected]


def test_creative_click_history_spans_campaigns(spark):
    rows = [
        fact_row(day(-3), n_prints=100, campaign_id=2),
        fact_row(day(-2), n_prints=300),
        fact_row(day(-1), n_prints=300),
    ]
    posteriors_df = estimation.creative_posteriors(make_facts_df(spark, rows), DAY)
    assert collect_tuples(posteriors_df, "campaign_id", "basis", "alpha", "beta") == [
        (1, "window", 4, 698)
    ]


def test_posterior_history_matches_daily_point_in_time_estimates(hourly):
    settings = Settings(window_days=2, minimum_prints=300)
    columns = ("creative_id", "basis", "alpha", "beta")
    expected = []
    for as_of_date in map(day, range(-3, 2)):
        posteriors_df = estimation.creative_posteriors(
            hourly.filter(hourly.ds < as_of_date), as_of_date, settings
        )
        expected += [
            (as_of_date, *row) for row in collect_tuples(posteriors_df, *columns)
        ]
    assert (
        collect_tuples(
            hindsight.compute_posterior_history(hourly, settings), "as_of", *columns
        )
        == expected
    )
