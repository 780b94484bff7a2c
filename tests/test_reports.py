"""Tests for CTR lift, time series pivots and sketch-based approximations."""

import pytest

from adtally.operators import lift, reach, series
from adtally.plans import diagnostics, reports
from tests.rows import day, fact_row, make_facts_df, collect_tuples
from tests.sql import create_duckdb_connection


def competing_creative_rows(*offsets):
    return [
        row
        for offset in offsets
        for row in (
            fact_row(day(offset), "10", 100, 1, creative_id=99),
            fact_row(day(offset), "10", 300, 15, creative_id=100),
        )
    ]


def run_lift_report(spark, rows, **kwargs):
    daily_df = lift.aggregate_line_item_days(make_facts_df(spark, rows), **kwargs)
    return lift.compute_ctr_lift(
        lift.build_creative_set_cohorts(daily_df),
        kwargs.get("floors", lift.DEFAULT_LIFT_THRESHOLDS),
    )


def test_lift_compares_pooled_ctr_to_unweighted_mean(spark):
    (row,) = run_lift_report(spark, competing_creative_rows(1, 2, 3)).collect()
    assert row.creative_ids == "99,100"
    assert (row.avg_ctr_by_creative, row.ctr_by_line_item) == pytest.approx((3, 4))
    assert (
        row.baseline_clicks,
        row.additional_clicks,
        row.relative_increment,
    ) == pytest.approx((36, 12, 1 / 3))


@pytest.mark.parametrize(
    ("arguments", "n_cohorts"),
    [
        ({"end": day(3)}, 0),
        ({"start": day(2)}, 0),
        ({"start": day(2), "floors": lift.LiftThresholds(days=2)}, 1),
        ({"floors": lift.LiftThresholds(daily_prints=101)}, 0),
        ({"floors": lift.LiftThresholds(creatives=3)}, 0),
    ],
)
def test_date_range_and_thresholds_filter_cohorts(spark, arguments, n_cohorts):
    (summary,) = lift.summarize_lift(
        run_lift_report(spark, competing_creative_rows(1, 2, 3), **arguments)
    ).collect()
    assert summary.n_cohorts == n_cohorts
    assert (summary.relative_increment is None) == (n_cohorts == 0)


def test_missing_day_splits_streak_but_not_cohort(spark):
    rows = competing_creative_rows(1, 2, 3, 5, 6, 7, 8, 10)
    assert collect_tuples(run_lift_report(spark, rows), "n_days") == [(10,)]
    streaks_df = lift.compute_lift_by_streak(
        lift.aggregate_line_item_days(make_facts_df(spark, rows))
    )
    assert collect_tuples(streaks_df, "min_ds", "n_days") == [(day(1), 3), (day(5), 4)]


def test_pivots_leave_missing_cells_null(spark):
    daily_df = series.build_ctr_series(
        make_facts_df(
            spark,
            [
                *competing_creative_rows(1),
                fact_row(day(2), n_prints=0, creative_id=100),
            ],
        )
    )
    wide_df = series.pivot_to_columns(daily_df)
    assert collect_tuples(wide_df, "ds", "prints_99", "prints_100") == [
        (day(1), 100, 300),
        (day(2), None, 0),
    ]
    assert collect_tuples(
        series.pivot_to_arrays(daily_df), "ds", "creative_ids", "prints", "ctrs"
    ) == [
        (day(1), [99, 100], [100, 300], [0.01, 0.05]),
        (day(2), [99, 100], [None, 0], [None, None]),
    ]


def assert_estimates_close(actual, exact, n_approx_cols):
    """Assert that the last ``n_approx_cols`` columns are within 5% or 2, and all others match exactly."""
    actual_by_key, exact_by_key = (
        {row[:-n_approx_cols]: row[-n_approx_cols:] for row in rows}
        for rows in (actual, exact)
    )
    assert len(actual) == len(exact) > 0
    assert actual_by_key == {
        key: pytest.approx(values, rel=0.05, abs=2)
        for key, values in exact_by_key.items()
    }


@pytest.fixture(params=["large_sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_reach_approximates_exact_count(spark, data_dir):
    exact = create_duckdb_connection(data_dir, "clean_prints").sql("""
        SELECT site, campaign_id, ds, count(*), count(DISTINCT user_id)
        FROM clean_prints WHERE campaign_id IS NOT NULL GROUP BY site, campaign_id, ROLLUP (ds)
    """)
    assert_estimates_close(
        collect_tuples(reports.approx_campaign_reach(spark, data_dir)),
        exact.fetchall(),
        1,
    )


def test_high_cardinality_reach_is_accurate_and_ignores_duplicates_and_order(spark):
    users_df = spark.range(50_000).selectExpr(
        "'MLA' AS site", "1 AS campaign_id", "id % 2 AS ds", "string(id) AS user_id"
    )
    baseline = collect_tuples(reach.estimate_campaign_reach(users_df), "ds", "reach")
    assert baseline == collect_tuples(
        reach.estimate_campaign_reach(users_df.union(users_df).repartition(3)),
        "ds",
        "reach",
    )
    assert_estimates_close(baseline, [(None, 50_000), (0, 25_000), (1, 25_000)], 1)


def test_rolling_coverage_approximates_exact_counts(spark, data_dir):
    exact = create_duckdb_connection(data_dir, "known_sites").sql("""
        WITH served AS (FROM hourly_counts SEMI JOIN known_sites USING (site) WHERE n_prints > 0)
        SELECT site, last_day, sum(n_prints), count(DISTINCT COLUMNS('_id$'))
        FROM (SELECT DISTINCT site, ds AS last_day FROM served) JOIN served USING (site)
        WHERE last_day - ds BETWEEN 0 AND 6 GROUP BY ALL
    """)
    assert_estimates_close(
        collect_tuples(reports.approx_rolling_coverage(spark, data_dir)),
        exact.fetchall(),
        3,
    )


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = create_duckdb_connection(data_dir, "print_click_pairs").sql("""
        SELECT site, list(delay)
        FROM (SELECT site, id, min(delay_ms) / 1000 AS delay FROM print_click_pairs GROUP BY ALL)
        WHERE delay IS NOT NULL GROUP BY site
    """)
    delays_by_site = dict(exact.fetchall())
    actual = diagnostics.click_delay_quantiles(spark, data_dir).collect()
    assert {row.site: row.n_delays for row in actual} == {
        site: len(values) for site, values in delays_by_site.items()
    }
    for row in actual:
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (
                sum(delay < value for delay in delays_by_site[row.site])
                <= (quantile + 0.005) * row.n_delays
            )
            assert (
                sum(delay <= value for delay in delays_by_site[row.site])
                >= (quantile - 0.005) * row.n_delays
            )
