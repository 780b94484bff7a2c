"""Tests for backfill, incremental ingestion, revision and maintenance jobs."""

import uuid
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from adtally import schemas
from adtally.jobs import maintenance
from adtally.jobs.ingestion import IngestionJob, set_up_click_history
from adtally.jobs.revision import RevisionJob
from adtally.operators import marks
from adtally.plans.ingestion import backfill_hourly_facts
from adtally.settings import Settings
from adtally.sources.inputs import read_input
from adtally.sources.tables import Table
from tests.rows import (
    DAY,
    make_arrow_table,
    at,
    campaign_row,
    make_campaigns_df,
    click_row,
    list_data_files,
    day,
    fact_row,
    make_facts_df,
    make_log_df,
    make_ingest_marks_df,
    print_row,
    find_rewritten_partitions,
    collect_tuples,
)

MORNING_EVENTS = [print_row(f"p{hour}", at(hour, 30)) for hour in (10, 11, 12)]
AFTERNOON_EVENTS = [print_row("p13", at(13, 30)), click_row("p10", at(13, 10))]
WEEK_EVENTS = [
    print_row(f"d{offset}-{hour}", at(hour, days=offset))
    for offset in range(6)
    for hour in (10, 11)
]


def counts(table):
    return collect_tuples(table.read(), "hour", "n_prints", "n_clicks")


def get_days_with_clicks(table):
    return [ds for (ds,) in collect_tuples(table.read().filter("n_clicks > 0"), "ds")]


@pytest.fixture
def ingestion(spark, warehouse):
    return IngestionJob(warehouse.facts, warehouse.marks, make_campaigns_df(spark))


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that appends rows to the log as a new Parquet file and returns the log path."""

    def append_log_file(rows):
        (tmp_path / "log").mkdir(exist_ok=True)
        table = (
            make_arrow_table(schemas.AD_LOG, rows) if isinstance(rows, list) else rows
        )
        pq.write_table(table, tmp_path / "log" / f"{uuid.uuid4().hex}.parquet")
        return str(tmp_path / "log")

    return append_log_file


def test_incremental_load_ingests_late_clicks_and_is_idempotent(
    spark, warehouse, ingestion
):
    ingestion.increment(make_log_df(spark, MORNING_EVENTS), DAY)
    assert counts(warehouse.facts) == [("10", 1, 0), ("11", 1, 0)]
    for _ in range(2):
        ingestion.increment(make_log_df(spark, MORNING_EVENTS + AFTERNOON_EVENTS), DAY)
        assert counts(warehouse.facts) == [("10", 1, 1), ("11", 1, 0), ("12", 1, 0)]
        assert collect_tuples(warehouse.marks.read(), "ds_hour") == [
            (f"2024-01-10T{hour}",) for hour in (10, 11, 12)
        ]


def test_watermarks_are_not_recorded_when_fact_write_fails(spark, warehouse, ingestion):
    with patch.object(
        Table, "overwrite_partitions", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        ingestion.increment(make_log_df(spark, MORNING_EVENTS), DAY)
    assert warehouse.marks.read().isEmpty()


def test_incremental_load_rewrites_only_partitions_from_start_date(
    spark, warehouse, ingestion
):
    warehouse.facts.write(
        make_facts_df(
            spark,
            [fact_row(day(-2)), fact_row(day(-1)), fact_row(), fact_row(site="ZZZ")],
        )
    )
    warehouse.marks.write(make_ingest_marks_df(spark, [("MLA", "2024-01-10T09")]))
    files_before = list_data_files(warehouse.facts)
    ingestion.increment(make_log_df(spark, MORNING_EVENTS), DAY)
    assert find_rewritten_partitions(warehouse.facts, files_before) == [
        "ds=2024-01-09/site=MLA",
        "ds=2024-01-10/site=MLA",
    ]


def test_longer_click_window_moves_start_date_earlier(spark):
    settings = Settings(sites=("MLA", "MLB"), click_window=3 * 86_400, lookback_days=5)
    watermarks_df = marks.resolve_watermarks(
        make_ingest_marks_df(spark, [("MLA", "2024-01-10T09")]), DAY, settings
    )
    assert collect_tuples(watermarks_df, "site", "cold_start", "start_ds") == [
        ("MLA", False, day(-3)),
        ("MLB", True, day(-5)),
    ]


def test_backfill_overwrites_table_and_sets_watermark_to_open_hour(
    spark, warehouse, ingestion
):
    warehouse.facts.write(make_facts_df(spark, [fact_row(day(-30))]))
    available_by_site = ingestion.backfill(
        make_log_df(spark, [*MORNING_EVENTS, print_row("old", at(9, days=-1))]),
        start=DAY,
    )
    assert (available_by_site["MLA"], available_by_site["MLB"]) == (3, 0)
    assert counts(warehouse.facts) == [("10", 1, 0), ("11", 1, 0)]
    assert collect_tuples(warehouse.marks.read()) == [("MLA", "2024-01-10T12")]


def test_click_history_keeps_click_for_late_arriving_impression(spark, warehouse):
    late_events = [click_row("late", at(8)), print_row("late", at(7), ds=day(5))]
    set_up_click_history(
        make_log_df(spark, WEEK_EVENTS + late_events), warehouse, day(5)
    )
    assert get_days_with_clicks(warehouse.click_facts) == [day(5)]
    assert collect_tuples(warehouse.click_marks.read()) == [("MLA", "2024-01-15T11")]


def test_revision_rewrites_only_partitions_affected_by_new_events(
    spark, warehouse, land
):
    revision_job = RevisionJob(warehouse, make_campaigns_df(spark))
    revision_job.catch_up(land(WEEK_EVENTS))
    log_path = land(
        [click_row("d1-10", at(12, days=1), ds=day(6)), print_row("new", at(9, days=6))]
    )
    files_before = list_data_files(warehouse.facts)
    revision_job.catch_up(log_path)
    assert find_rewritten_partitions(warehouse.facts, files_before) == [
        "ds=2024-01-11/site=MLA",
        "ds=2024-01-15/site=MLA",
    ]
    assert get_days_with_clicks(warehouse.facts) == [day(1)]
    assert warehouse.facts.read().count() == len(WEEK_EVENTS)

    files_before = list_data_files(warehouse.facts)
    watermarks_before = collect_tuples(warehouse.marks.read())
    revision_job.catch_up(log_path)
    revision_job.catch_up(land(WEEK_EVENTS))
    assert (
        list_data_files(warehouse.facts),
        collect_tuples(warehouse.marks.read()),
    ) == (files_before, watermarks_before)


@pytest.mark.parametrize(
    "stop",
    [
        (Table, "overwrite_partitions"),
        (Table, "append"),
        (IngestionJob, "record_marks"),
    ],
)
def test_interrupted_revision_recovers_on_retry(spark, warehouse, land, stop):
    revision_job = RevisionJob(warehouse, make_campaigns_df(spark))
    log_path = land(MORNING_EVENTS + AFTERNOON_EVENTS)
    with patch.object(*stop, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        revision_job.catch_up(log_path)
    revision_job.catch_up(log_path)
    assert counts(warehouse.facts) == [("10", 1, 1), ("11", 1, 0), ("12", 1, 0)]
    assert collect_tuples(warehouse.marks.read(), "ds_hour") == [
        (f"2024-01-10T{hour}",) for hour in (10, 11, 12)
    ]


def test_retry_after_fact_write_records_watermarks_without_reprocessing_log(
    spark, warehouse, land
):
    revision_job = RevisionJob(warehouse, make_campaigns_df(spark))
    log_path = land(MORNING_EVENTS + AFTERNOON_EVENTS)
    with patch.object(
        IngestionJob, "record_marks", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        revision_job.catch_up(log_path)
    with patch.object(RevisionJob, "update_facts") as mock_update_facts:
        revision_job.catch_up(log_path)
        watermark_files = list_data_files(warehouse.marks)
        revision_job.catch_up(log_path)
    assert (
        not mock_update_facts.called
        and list_data_files(warehouse.marks) == watermark_files
    )
    assert collect_tuples(warehouse.marks.read(), "ds_hour") == [
        (f"2024-01-10T{hour}",) for hour in (10, 11, 12)
    ]


def test_revision_reads_partitioned_log_after_backfill(spark, warehouse, ingestion):
    ingestion.backfill(make_log_df(spark, WEEK_EVENTS))
    warehouse.log.write(
        make_log_df(
            spark, [*WEEK_EVENTS, click_row("d1-10", at(12, days=1), ds=day(6))]
        )
    )
    RevisionJob(warehouse, make_campaigns_df(spark)).catch_up(warehouse.log.path)
    assert get_days_with_clicks(warehouse.facts) == [day(1)]


def test_revision_counts_late_events_in_old_partitions(spark, warehouse, land):
    RevisionJob(warehouse, make_campaigns_df(spark)).catch_up(
        land([*WEEK_EVENTS, click_row("old", at(9, days=-400))])
    )
    late_events = [
        click_row("d1-10", at(12, days=1), ds=day(-400)),
        print_row("old", at(9, days=-30)),
    ]
    RevisionJob(warehouse, make_campaigns_df(spark)).catch_up(land(late_events))
    assert get_days_with_clicks(warehouse.facts) == [day(-30), day(1)]


def test_missing_index_is_rebuilt_from_ledger(spark, warehouse, land):
    RevisionJob(warehouse, make_campaigns_df(spark)).catch_up(land(WEEK_EVENTS))
    warehouse.print_days = replace(
        warehouse.print_days, path=f"{warehouse.root}/elsewhere"
    )
    RevisionJob(warehouse, make_campaigns_df(spark)).catch_up(
        land([click_row("d1-10", at(10, days=2, seconds=0.999))])
    )
    assert get_days_with_clicks(warehouse.facts) == [day(1)]


def test_new_site_ingests_files_already_processed_for_other_sites(
    spark, warehouse, land
):
    log_path = land(
        [*MORNING_EVENTS, *(row | {"site": "MLB"} for row in MORNING_EVENTS)]
    )
    for sites in (("MLA",), ("MLA", "MLB")):
        RevisionJob(
            warehouse, make_campaigns_df(spark), Settings(sites=sites)
        ).catch_up(log_path)
        assert collect_tuples(warehouse.facts.read(), "site", "hour") == [
            (site, hour) for site in sites for hour in ("10", "11")
        ]


def test_catch_up_in_arrival_order_matches_backfill(spark, warehouse, land, sample_dir):
    log_table = pq.read_table(f"{sample_dir}/ad_log.parquet")
    revision_job = RevisionJob(warehouse, read_input(spark, sample_dir, "campaigns"))
    batch_size = len(log_table) // 4 + 1
    for batch_index in range(4):
        log_path = land(log_table.slice(batch_index * batch_size, batch_size))
        if batch_index == 2:
            with patch.object(
                Table, "append", side_effect=InterruptedError
            ), pytest.raises(InterruptedError):
                revision_job.catch_up(log_path)
        revision_job.catch_up(log_path)
    assert collect_tuples(warehouse.facts.read()) == collect_tuples(
        backfill_hourly_facts(spark, sample_dir)
    )


def test_repairs_rewrite_only_changed_partitions_and_are_idempotent(spark, warehouse):
    rows = [
        fact_row(day(0)),
        fact_row(day(1)),
        fact_row(day(1), n_clicks=3),
        fact_row(day(2), campaign_id=2),
    ]
    warehouse.facts.write(make_facts_df(spark, rows))
    campaigns_df = make_campaigns_df(
        spark, [campaign_row(1), campaign_row(2, "conversion")]
    )
    for expected_partitions in (
        ["ds=2024-01-11/site=MLA", "ds=2024-01-12/site=MLA"],
        [],
    ):
        files_before = list_data_files(warehouse.facts)
        maintenance.deduplicate_hourly_facts(warehouse)
        maintenance.restate_strategy(warehouse, campaigns_df)
        assert (
            find_rewritten_partitions(warehouse.facts, files_before)
            == expected_partitions
        )
    assert collect_tuples(warehouse.facts.read(), "ds", "n_clicks", "strategy") == [
        (day(0), 1, "awareness"),
        (day(1), 3, "awareness"),
        (day(2), 1, "conversion"),
    ]


def test_rewind_drops_emptied_partition(spark, warehouse):
    warehouse.facts.write(
        make_facts_df(
            spark,
            [
                fact_row(day(-1), "23"),
                fact_row(DAY, "00"),
                fact_row(DAY, "00"),
                fact_row(site="ZZZ"),
            ],
        )
    )
    warehouse.marks.write(
        make_ingest_marks_df(
            spark, [("MLA", "2024-01-09T23"), *[("MLA", "2024-01-10T00")] * 2]
        )
    )
    files_before = list_data_files(warehouse.facts)
    maintenance.rewind_open_hour(warehouse)
    assert find_rewritten_partitions(warehouse.facts, files_before) == [
        "ds=2024-01-10/site=MLA"
    ]
    assert list_data_files(warehouse.facts) < files_before
    assert collect_tuples(warehouse.marks.read()) == [("MLA", "2024-01-09T23")]


def test_rewind_scans_back_only_to_latest_valid_hour_per_site(spark, warehouse):
    invalid_hour_rows = [
        fact_row(day(1), "24"),
        fact_row(day(2), None),
        fact_row(day(2), None, site="MLC"),
    ]
    old_rows = [fact_row(day(-5)), fact_row(day(-5), site="MLB")]
    warehouse.facts.write(
        make_facts_df(
            spark,
            [
                *old_rows,
                fact_row(hour="09"),
                fact_row(),
                fact_row(day(-3), site="MLB"),
                *invalid_hour_rows,
            ],
        )
    )
    # Corrupt the oldest day's partitions so that the test fails if they are read.
    for file in Path(warehouse.facts.path).glob(f"ds={day(-5)}/*/part-*"):
        file.write_bytes(b"not Parquet")
    files_before = list_data_files(warehouse.facts)
    maintenance.rewind_open_hour(warehouse)
    assert find_rewritten_partitions(warehouse.facts, files_before) == [
        "ds=2024-01-07/site=MLB",
        "ds=2024-01-10/site=MLA",
    ]
    assert collect_tuples(warehouse.facts.read(ds=[day(-3), DAY]), "site", "hour") == [
        ("MLA", "09")
    ]
