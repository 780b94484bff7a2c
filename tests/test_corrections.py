"""Tests that late-arriving rows update only the affected results, and only through the corrections table."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from adtally.plans.definitions import build_sql_definition
from adtally.schemas import COUNTS
from adtally.sources import files
from adtally.sources.inputs import read_log
from adtally.streaming import changes
from adtally.streaming.attribution import Attribution, HourlyClicks
from adtally.streaming.counts import CorrectedCounts
from adtally.streaming.replay import replay
from adtally.streaming.windows import HourlyConversions, SiteHealth
from tests.rows import (
    AD,
    at,
    click_row,
    day,
    sort_rows,
    order_row,
    print_row,
    collect_tuples,
)
from tests.sql import assert_same_rows, create_duckdb_connection
from tests.test_scale import get_shuffle_row_counts


def collect_tz_aware_tuples(df, *columns):
    """Collect sorted tuples like ``collect_tuples``, but with timezone-aware timestamps."""
    return sort_rows(row.values() for row in df.select(*columns).toArrow().to_pylist())


def list_published_files(job):
    return {
        *Path(job.folder).glob("output/**/part-*"),
        *Path(job.folder).glob("corrections/**/part-*"),
    }


def test_late_click_reattributes_one_print_and_writes_one_correction(place, deliver):
    job = HourlyClicks(**place)
    original_attribute_clicks = changes.attribute_nearby_clicks
    reattributed_prints = []

    def spy_attribute_clicks(prints_df, *args, **kwargs):
        reattributed_prints.extend(
            collect_tuples(prints_df, "site", "print_id", "sign")
        )
        return original_attribute_clicks(prints_df, *args, **kwargs)

    job.tick(at(0, days=28))
    deliver(
        job,
        [
            print_row(f"p{hour}", at(hour), site=site)
            for hour in range(24)
            for site in ("MLA", "MLB")
        ],
    )
    files_before = list_published_files(job)
    with patch.object(changes, "attribute_nearby_clicks", spy_attribute_clicks):
        deliver(job, [click_row("p10", at(23), ds=day(28))])
    assert reattributed_prints == [("MLA", "p10", -1), ("MLA", "p10", 1)]
    deliver(
        job,
        [
            click_row("p10", at(22), ds=day(28)),
            click_row("p11", at(12), user="another", ds=day(28)),
        ],
    )
    assert collect_tz_aware_tuples(
        job.corrections(), "window_start", "site", "n_prints", "n_clicks"
    ) == [(at(10), "MLA", 0, 1)]
    assert collect_tuples(job.first_output(), "n_prints", "n_clicks") == [(1, 0)] * 48
    assert files_before < list_published_files(job)


def test_late_row_lookup_reads_only_affected_hours(place, deliver):
    job = Attribution(**place)
    original_recall = Attribution._recall
    loaded_print_ids = []

    def spy_recall(job, **time_ranges):
        history_df = original_recall(job, **time_ranges)
        loaded_print_ids.append(
            [
                print_id
                for (print_id,) in collect_tuples(
                    history_df.filter("kind = 'print'"), "print_id"
                )
            ]
        )
        return history_df

    # The earliest and latest prints a click at noon the next day can match, plus a print an hour outside each bound.
    earliest_ts = at(11, 59, seconds=59.5)
    latest_ts = at(13, days=1)
    click_ts = at(12, days=1)
    print_times = {
        "before": earliest_ts - timedelta(hours=1),
        "first": earliest_ts,
        "last": latest_ts,
        "after": latest_ts + timedelta(hours=1),
    }
    job.close()
    deliver(
        job,
        [
            *(print_row(*item) for item in print_times.items()),
            click_row("late", click_ts),
        ],
    )
    with patch.object(Attribution, "_recall", spy_recall):
        deliver(job, [click_row(print_id, click_ts) for print_id in print_times])
        deliver(job, [print_row("late", earliest_ts)])
    assert loaded_print_ids == [["first", "last"], ["first", "late"]]
    assert collect_tz_aware_tuples(job.output().filter("target = 1"), "ts") == [
        (earliest_ts,),
        (earliest_ts,),
        (latest_ts,),
    ]


def test_label_is_retracted_only_when_no_duplicate_print_retains_it(place, deliver):
    job = Attribution(**place)
    job.close()
    deliver(job, [print_row(print_id, at(10), id="twin") for print_id in "ab"])
    deliver(job, [click_row("a", at(11))])
    assert collect_tuples(job.corrections(), "target", "weight") == [(1, 1)]
    deliver(job, [click_row("b", at(11)), print_row("a", at(10), id="twin")])
    assert collect_tuples(job.corrections(), "target", "weight") == [(0, -1), (1, 1)]
    assert (
        collect_tuples(job.first_output(), "target"),
        collect_tuples(job.output(), "target"),
    ) == ([(0,)], [(1,)])


def test_open_windows_stay_in_state_store_and_clock_skew_does_not_make_orders_late(
    spark, place, deliver
):
    job = HourlyConversions(**place)
    deliver(job, [order_row("closes", at(10)), order_row("future", at(10, days=400))])
    deliver(
        job,
        [
            order_row("closes", at(10, 30)),
            order_row("too", at(10, 40)),
            order_row("open", at(12)),
        ],
    )
    state_dfs = (
        spark.read.load(f"{job.folder}/windows", "statestore", operatorId=operator_id)
        for operator_id in (0, 1)
    )
    order_keys_df = next(
        keys_df
        for df in state_dfs
        if "order_id" in (keys_df := df.select("key.*")).columns
    )
    assert collect_tuples(order_keys_df.dropna(subset="order_id"), "order_id") == [
        ("future",),
        ("open",),
    ]
    assert collect_tz_aware_tuples(
        job.first_output(), "window_start", "n_conversions"
    ) == [(at(10), 2)]

    job.close()
    deliver(
        job,
        [
            order_row(order_id, at(10, 50), ds=day(10))
            for order_id in ("closes", "late")
        ],
    )
    expected_first_output = [(at(10), 2), (at(12), 1), (at(10, days=400), 1)]
    assert (
        collect_tz_aware_tuples(job.first_output(), "window_start", "n_conversions")
        == expected_first_output
    )
    assert collect_tz_aware_tuples(
        job.corrections(), "window_start", "n_conversions"
    ) == [(at(10), 1)]


def test_alert_fires_minutes_after_window_end_and_late_row_counts_once_per_window(
    place, deliver
):
    job = SiteHealth(window_hours=2, **place)
    deliver(
        job,
        [
            *(print_row("p", at(10, 30), agent="bot") for _ in range(20)),
            print_row("p", at(11, 6)),
        ],
    )
    assert collect_tz_aware_tuples(
        job.first_output(), "window_start", "n_rows", "alert"
    ) == [(at(9), 20, True)]
    job.close()
    deliver(job, [print_row("p", at(10, 45))])
    assert collect_tz_aware_tuples(
        job.corrections(), "window_start", "n_rows", "n_kept"
    ) == [(at(9), 1, 1)]
    assert collect_tz_aware_tuples(job.output(), "window_start", "n_rows") == [
        (at(9), 21),
        (at(10), 22),
        (at(11), 1),
    ]


def test_counts_are_published_with_one_hour_lag_and_corrected_after_restart(
    place, deliver
):
    job = CorrectedCounts(**place)
    original_move = files.move
    other_ad = AD | {"creative_id": 102}
    columns = "delivery", "window_start", "site", "creative_id", *COUNTS

    def fail_between_table_commits(spark, source, target):
        if "/output/" in target:
            raise RuntimeError("stopped for the test")
        original_move(spark, source, target)

    print_event = print_row("a", at(10))
    deliver(
        job,
        [
            print_event,
            order_row(1, at(10)),
            print_row("b", at(11)),
            print_row("c", at(8), site="MLB"),
        ],
    )
    files_before = list_published_files(job)
    late_rows = [
        print_event,
        click_row("a", at(12)),
        click_row("b", at(12)),
        order_row(1, at(10, 5)),
        order_row(2, at(10, 5)),
    ]
    late_rows += [order_row(None, at(10), [other_ad]), print_row("d", at(9, days=1))]
    with patch.object(files, "move", fail_between_table_commits), pytest.raises(
        StreamingQueryException
    ):
        deliver(job, [row | {"ds": day(1)} for row in late_rows])
    deliver(job)
    assert collect_tz_aware_tuples(job.first_output(), *columns) == [
        (day(0), at(10), "MLA", 101, 1, 0, 1),
        (day(1), at(10), "MLA", 102, 0, 0, 0),
        (day(1), at(11), "MLA", 101, 1, 1, 0),
    ]
    assert collect_tz_aware_tuples(job.corrections(), *columns) == [
        (day(1), at(10), "MLA", 101, 0, 1, 1)
    ]
    assert files_before < list_published_files(job)


@pytest.mark.parametrize(
    ("job_type", "definition"),
    [
        (HourlyClicks, "stream_hourly_ctr"),
        (HourlyConversions, "stream_hourly_conversions"),
    ],
)
def test_corrected_output_matches_batch_result_with_zero_allowed_lateness(
    spark, messy_dir, job_type, definition
):
    job = replay(
        read_log(spark, messy_dir),
        job_type,
        lateness=timedelta(0),
        max_jump=timedelta(days=3),
    )
    assert_same_rows(
        job.output().toArrow(),
        create_duckdb_connection(messy_dir)
        .sql(build_sql_definition(definition))
        .to_arrow_table(),
    )
    groups = collect_tuples(job.first_output().drop(*COUNTS))
    assert len(groups) == len(set(groups)) and not job.corrections().isEmpty()


def test_small_batch_does_not_shuffle_unaffected_groups(place, deliver):
    job = CorrectedCounts(**place)
    original_publish = CorrectedCounts._publish
    shuffle_row_counts = []

    def spy_publish(job, df, batch_id):
        shuffle_row_counts.extend(get_shuffle_row_counts(df))
        original_publish(job, df, batch_id)

    deliver(
        job,
        [
            print_row("held", at(11)),
            *(print_row(f"p{n}", at(10), {"creative_id": n}) for n in range(200)),
        ],
    )
    with patch.object(CorrectedCounts, "_publish", spy_publish):
        deliver(
            job,
            [
                click_row("p1", at(12)),
                *(print_row("late", at(10), {"creative_id": n}) for n in (2, 200)),
            ],
        )
    assert max(shuffle_row_counts) < 10
    assert collect_tuples(job.corrections(), "creative_id", *COUNTS) == [
        (1, 0, 1, 0),
        (2, 1, 0, 0),
    ]
    assert collect_tuples(job.first_output(), "creative_id", "n_prints") == [
        (n, 1) for n in range(201)
    ]
