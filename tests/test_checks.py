"""Tests that each data quality check passes on valid data and fails on the defect it targets."""

import pytest
from pyspark.sql import functions as F

from adtally import schemas
from adtally.jobs import auditing
from adtally.operators import checks, suites
from adtally.sources.inputs import read_input
from tests.rows import (
    AD,
    DAY,
    at,
    day,
    fact_row,
    make_facts_df,
    make_df,
    make_log_df,
    print_row,
    collect_tuples,
)


def get_failed_checks(results_df):
    return {
        f"{row.check_type}:{row.column_name}"
        for row in results_df.collect()
        if not row.success
    }


def make_estimates_df(spark, *row_overrides):
    rows = [
        {"site": "MLA", **AD, "alpha": 1.0, "beta": 9.0} | overrides
        for overrides in row_overrides
    ]
    return make_df(
        spark, f"{schemas.CREATIVE_KEY_DDL}, alpha DOUBLE, beta DOUBLE", rows
    )


def test_valid_data_passes_all_checks(spark):
    hourly_df = make_facts_df(
        spark,
        [fact_row(), fact_row(hour="11", n_clicks=10), fact_row(day(-8), n_prints=-1)],
    )
    assert (
        collect_tuples(suites.check_facts(hourly_df, DAY), "element_count", "success")
        == [(2, True)] * 25
    )
    assert (
        collect_tuples(suites.check_estimates(make_estimates_df(spark, {})), "success")
        == [(True,)] * 13
    )


def test_each_defect_fails_expected_checks(spark):
    defects = [
        ({}, []),
        ({"campaign_id": None}, ["not_null:campaign_id"]),
        ({"site": "XYZ"}, ["in_set:site"]),
        ({"site": None}, ["not_null:site"]),
        ({"n_clicks": -1}, ["between:n_clicks"]),
        ({"hour": "24"}, ["between:int_hour"]),
        ({"n_clicks": 11}, ["at_most_prints:n_clicks"]),
        (
            {"n_conversions": None},
            ["at_most_prints:n_conversions", "not_null:n_conversions"],
        ),
    ]
    rows = [
        fact_row(creative_id=i, **overrides) for i, (overrides, _) in enumerate(defects)
    ]
    hourly_df = make_facts_df(spark, [*rows, fact_row(), fact_row(n_clicks=2)])
    expected = [reasons for _, reasons in defects] + [["unique:key"]] * 2
    assert [
        reasons
        for _, reasons in collect_tuples(
            suites.with_failed_checks(hourly_df), "creative_id", "reasons"
        )
    ] == expected
    assert get_failed_checks(suites.check_facts(hourly_df, DAY)) == {
        reason for reasons in expected for reason in reasons
    }


def test_invalid_parameters_fail_estimate_checks(spark):
    invalid_df = make_estimates_df(
        spark, {"alpha": 0.5}, {"beta": None}, {"beta": float("nan"), "creative_id": 5}
    )
    assert get_failed_checks(suites.check_estimates(invalid_df)) == {
        "between:alpha",
        "between:beta",
        "not_null:beta",
        "unique:key",
    }


@pytest.mark.parametrize(
    ("column", "expected"),
    [
        (
            "n_clicks",
            {
                "type:n_clicks",
                "not_null:n_clicks",
                "between:n_clicks",
                "at_most_prints:n_clicks",
            },
        ),
        ("hour", {"type:hour", "type:int_hour", "between:int_hour", "unique:key"}),
        ("site", {"type:site", "not_null:site", "in_set:site"}),
        ("ds", {"unique:key"}),
    ],
)
def test_missing_column_fails_checks_without_raising(spark, column, expected):
    assert (
        get_failed_checks(
            suites.check_facts(make_facts_df(spark, [fact_row()]).drop(column), DAY)
        )
        == expected
    )


def test_wrong_column_type_fails_checks_without_raising(spark):
    hourly_df = make_facts_df(spark, [fact_row()]).withColumns(
        {"n_clicks": F.lit("many"), "strategy": F.lit(3)}
    )
    expected = {
        "type:n_clicks",
        "between:n_clicks",
        "at_most_prints:n_clicks",
        "type:strategy",
    }
    assert get_failed_checks(suites.check_facts(hourly_df, DAY)) == expected
    assert get_failed_checks(
        suites.check_estimates(
            make_estimates_df(spark, {}).withColumn("alpha", F.lit(2))
        )
    ) == {"type:alpha"}


def test_log_checks_report_smallest_unexpected_values(spark):
    log_df = make_log_df(
        spark, [print_row("p", at(10), site=f"X{i % 25:02d}") for i in range(50)]
    )
    results_df = suites.check_log(log_df.drop("user"))
    assert get_failed_checks(results_df) == {"exists:user.user_id", "in_set:site"}
    site_result = results_df.filter("column_name = 'site'").first()
    assert (site_result.unexpected_count, site_result.examples) == (
        50,
        [f"X{i:02d}" for i in range(20)],
    )


def test_empty_table_passes_unless_column_is_missing(spark):
    suite = [checks.not_null("site"), checks.unique(["site"]), checks.exists("absent")]
    results_df = checks.run_checks(make_facts_df(spark, []), suite)
    assert collect_tuples(
        results_df, "check_type", "element_count", "unexpected_percent", "success"
    ) == [
        ("exists", 0, None, False),
        ("not_null", 0, None, True),
        ("unique", 0, None, True),
    ]
    summary = checks.summarize(results_df).first()
    assert (summary.success, *summary.success_statistics) == (
        False,
        3,
        2,
        1,
        pytest.approx(200 / 3),
    )


def test_union_of_valid_and_quarantined_rows_equals_input(spark, messy_dir, warehouse):
    hourly_df = read_input(spark, messy_dir, "hourly_counts")
    auditing.quarantine_bad_facts(hourly_df, warehouse)
    valid_df = warehouse.sound_facts.read()
    assert collect_tuples(
        valid_df.union(warehouse.quarantine.read().drop("reasons"))
    ) == collect_tuples(hourly_df)
    assert not valid_df.isEmpty()
    assert not get_failed_checks(suites.check_facts(valid_df, DAY))
