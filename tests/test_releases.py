"""Tests for release retention, rollback and calibration, using hand-computed expected results."""

import json
from unittest.mock import patch

import pytest

from adtally import schemas
from adtally.jobs import maintenance, publishing
from adtally.operators.artifacts import find_defects
from adtally.settings import PRODUCTION
from adtally.sources.tables import Table
from tests.rows import (
    DAY,
    at,
    campaign_row,
    click_row,
    list_data_files,
    day,
    make_df,
    print_row,
    collect_tuples,
)

NAME = PRODUCTION.artifact_name


def make_campaign_json(campaign_id=1, creatives=((101, 2, 8),), default=(1, 3)):
    entries = [
        dict(zip(("creative_id", "alpha", "beta"), creative)) for creative in creatives
    ]
    line_item = {
        "line_item": 11,
        "creatives": entries,
        "default": default and dict(zip(("alpha", "beta"), default)),
    }
    return json.dumps({"campaign_id": campaign_id, "line_items": [line_item]})


def release_rows(version, published_at, *bodies, site="MLA", name=NAME):
    release_key = {
        "artifact_name": name,
        "version": version,
        "site": site,
        "published_at": published_at,
    }
    return [release_key | {"body": body} for body in bodies]


# As of day 30, the latest release was published on day 7 at noon, so releases up to and including day 0 at noon expire.
RETENTION_ROWS = [
    *release_rows("expired", at(12, days=-1), "{}", site="MLB"),
    *release_rows("expired", at(12), "{}", None, name=""),
    *release_rows("kept", at(12, seconds=0.000001), None, None),
    *release_rows("latest", at(12, days=7), "cut {", name="a/b"),
    *release_rows("future", at(12, days=99), "{}"),
]


def test_expires_releases_a_week_older_than_latest_without_rewriting_other_files(
    spark, warehouse
):
    table = warehouse.artifact_lines
    table.write(make_df(spark, schemas.ARTIFACT_LINES, RETENTION_ROWS))
    files_before = list_data_files(table)
    maintenance.expire_releases(table, at(0, days=-5))
    assert list_data_files(table) == files_before
    for _ in range(2):
        maintenance.expire_releases(table, at(0, days=30))
        assert collect_tuples(table.read()) == collect_tuples(
            make_df(spark, schemas.ARTIFACT_LINES, RETENTION_ROWS[3:])
        )
        assert list_data_files(table) < files_before


def test_interrupted_expiry_completes_on_retry(spark, warehouse):
    table = warehouse.artifact_lines
    table.write(make_df(spark, schemas.ARTIFACT_LINES, RETENTION_ROWS))
    with patch.object(Table, "replace", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        maintenance.expire_releases(table, at(0, days=30))
    maintenance.expire_releases(table, at(0, days=30))
    assert collect_tuples(table.read(), "version") == [
        ("future",),
        ("kept",),
        ("kept",),
        ("latest",),
    ]


def test_defective_campaigns_roll_back_to_latest_valid_unexpired_version(plan):
    lines = [
        *release_rows("0.0.7", at(12), make_campaign_json(4)),
        *release_rows(
            "0.0.8",
            at(12, seconds=1),
            make_campaign_json(2, [(101, 5, 5)]),
            make_campaign_json(3, [(101, 6, 6)]),
            make_campaign_json(9),
        ),
        *release_rows(
            "0.0.9",
            at(12, days=3),
            make_campaign_json(2, [(101, 7, 7)]),
            make_campaign_json(3, default=None),
        ),
        *release_rows(
            "0.0.10",
            at(12, days=7),
            make_campaign_json(1),
            make_campaign_json(2),
            make_campaign_json(2),
            make_campaign_json(3, []),
            make_campaign_json(4, [(101, 0, 1)]),
            "{",
        ),
        *release_rows("0.0.11", at(12, days=8), make_campaign_json(5), name="test"),
        *release_rows("0.0.1", at(12), make_campaign_json(6), site="MLB"),
        *release_rows("0.0.2", at(13), None, site="MLB"),
    ]
    columns = ["campaign_id", "action", "source_version", "alpha"]
    assert plan("rollback_broken_campaigns", columns, artifact_lines=lines) == [
        (1, "kept", "0.0.10", 2),
        (2, "restored", "0.0.9", 7),
        (3, "restored", "0.0.8", 6),
        (4, "dropped", None, None),
    ]


def test_rollback_publishes_valid_release_and_preserves_history(spark, warehouse):
    store = warehouse.artifacts
    for version, hour, body in (
        ("0.0.1", 10, make_campaign_json()),
        ("0.0.2", 11, make_campaign_json(default=None)),
    ):
        lines_df = make_df(
            spark,
            f"{schemas.ARTIFACT_LINES}, campaign_id BIGINT",
            release_rows(version, at(hour), body),
        )
        store.publish(NAME, lines_df, lines_df, at(hour))
    lines_before = collect_tuples(store.lines(NAME))
    actions_df = publishing.roll_back(store.lines(NAME), store)
    assert collect_tuples(actions_df, "action", "source_version", "version") == [
        ("restored", "0.0.1", "0.0.3-MLA-Production")
    ]
    assert collect_tuples(store.lines(NAME))[:2] == lines_before
    assert collect_tuples(find_defects(store.lines(NAME)), "version") == [("0.0.2",)]


def test_calibration_compares_active_release_predictions_with_observed_clicks(plan):
    lines = [
        *release_rows(
            "1",
            at(9),
            make_campaign_json(
                1, [(101, 1, 1), (101, 2, 8), (101, 9, 0), (103, -1, 1)]
            ),
            make_campaign_json(2),
        ),
        *release_rows("2", at(9, days=20), make_campaign_json(1, [(101, 1, 1)])),
    ]
    matched_impressions = [
        print_row("clicked", at(10)),
        print_row("passed", at(11)),
        print_row("next day", at(11, days=1)),
    ]
    excluded_impressions = [
        print_row("before", at(8)),
        print_row("expired", at(9, days=7)),
        print_row("unusable", at(10), {"creative_id": 103}),
        print_row("for orders", at(10), {"campaign_id": 2}),
    ]
    log = [
        *matched_impressions,
        matched_impressions[0],
        print_row("new", at(10), {"creative_id": 102}),
        *excluded_impressions,
        click_row("clicked", at(12)),
    ]
    columns = ["ds", "basis", "n_prints", "n_clicks", "expected_clicks", "brier_score"]
    campaigns = [campaign_row(2, "conversion")]
    assert plan(
        "release_calibration",
        columns,
        ad_log=log,
        artifact_lines=lines,
        campaigns=campaigns,
    ) == [
        (DAY, "default", 1, 0, 0.25, 0.0625),
        (DAY, "own", 2, 1, 0.4, pytest.approx((0.8**2 + 0.2**2) / 2)),
        (day(1), "own", 1, 0, 0.2, pytest.approx(0.04)),
    ]
