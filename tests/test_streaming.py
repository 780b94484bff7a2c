"""Tests for streaming output timing and exactly-once recovery from failed batches."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from adtally import Settings, schemas
from adtally.operators.estimation import creative_posteriors
from adtally.sources.tables import Table
from adtally.streaming.attribution import Attribution, HourlyClicks
from adtally.streaming.cleaning import CleanEvents
from adtally.streaming.job import StreamJob
from adtally.streaming.progress import Progress
from adtally.streaming.replay import replay
from adtally.streaming.upserts import CreativePosteriors, FactUpserts
from adtally.streaming.windows import HourlyConversions, SiteHealth
from tests.rows import (
    DAY,
    at,
    make_campaigns_df,
    click_row,
    day,
    fact_row,
    make_facts_df,
    make_log_df,
    order_row,
    print_row,
    collect_tuples,
)

HOUR = timedelta(hours=1)


def fail_after(method_name):
    """Patch a ``Table`` method to raise after it completes, leaving the batch uncommitted."""
    original = getattr(Table, method_name)

    def call_then_raise(*args):
        original(*args)
        raise RuntimeError("stopped for the test")

    return patch.object(Table, method_name, call_then_raise)


def test_print_is_emitted_only_after_attribution_window_closes(place, deliver):
    job = Attribution(lateness=HOUR, **place)
    early_clicks = [click_row("early", at(9)), click_row("too early", at(8, 59))]
    deliver(job, early_clicks)
    deliver(
        job,
        [
            print_row(print_id, at(10), id=print_id)
            for print_id in ("early", "too early", "late")
        ],
    )
    deliver(
        job,
        [
            click_row("late", at(10, days=1)),
            print_row("next day", at(10, days=1), id="next day"),
        ],
    )
    assert job.output().isEmpty()
    job.tick(at(13, days=1))
    deliver(job)
    assert collect_tuples(job.output(), "id", "target") == [
        ("early", 1),
        ("late", 1),
        ("too early", 0),
    ]


def test_replayed_batch_does_not_duplicate_hourly_counts(place, deliver):
    job = HourlyClicks(**place)
    job.close()
    with fail_after("overwrite_partitions"), pytest.raises(StreamingQueryException):
        deliver(
            job,
            [
                print_row("a", at(10)),
                print_row("b", at(10, 59)),
                click_row("a", at(11)),
            ],
        )
    with patch.object(
        StreamJob, "_leave_note", side_effect=RuntimeError
    ), pytest.raises(StreamingQueryException):
        deliver(job)
    deliver(job)
    assert collect_tuples(job.output(), "n_prints", "n_clicks") == [(2, 1)]


def test_deduplicates_redeliveries_across_restarts_but_keeps_resends(place, deliver):
    job = CleanEvents(**place)
    print_event = print_row("a", at(10))
    with fail_after("append"), pytest.raises(StreamingQueryException):
        deliver(job, [print_event, print_event, order_row(1, at(10))])
    deliver(
        job,
        [
            print_event,
            print_row("a", at(11), id=print_event["id"]),
            click_row("a", at(11)),
        ],
    )
    assert collect_tuples(job.output(), "kind") == [
        ("click",),
        ("conversion",),
        ("print",),
        ("print",),
    ]
    assert len(list(Path(job.folder).glob("output/kind=*/ds=2024-01-10"))) == 3


def test_hourly_conversions_are_emitted_once_and_corrected_for_late_rows(
    place, deliver, caplog
):
    job = HourlyConversions(lateness=HOUR, **place)
    deliver(job, [order_row(1, at(10)), order_row(9, at(11, 30))])
    assert job.output().isEmpty()
    deliver(
        job,
        [order_row("1", at(10, 40)), order_row(2, at(10, 50)), order_row(9, at(13))],
    )
    initial_output = collect_tuples(job.output())
    assert ([row[-1] for row in initial_output], job.late_rows()) == ([2, 1], 0)
    deliver(job, [order_row(3, at(10, 55), ds=day(10))])
    deliver(
        job,
        [order_row(3, at(10, 56), ds=day(10)), order_row(4, at(10, 57), ds=day(10))],
    )
    assert collect_tuples(job.first_output()) == initial_output
    assert ([row[-1] for row in collect_tuples(job.output())], job.late_rows()) == (
        [4, 1],
        3,
    )
    assert "2 late rows" in caplog.text


@pytest.mark.parametrize("alone", [False, True], ids=["among others", "alone"])
def test_far_future_timestamp_does_not_close_windows(place, deliver, alone):
    job = Attribution(**place)
    future_event = print_row("future", at(10, days=400), id="future")
    print_event = print_row("a", at(10), id="a")
    for rows in (
        [[print_event], [future_event]] if alone else [[print_event, future_event]]
    ):
        deliver(job, rows)
    deliver(job, [click_row("a", at(10, 5))])
    assert job.output().isEmpty()
    job.close()
    deliver(job)
    assert (collect_tuples(job.first_output(), "id", "target"), job.late_rows()) == (
        [("a", 1), ("future", 0)],
        0,
    )


def get_last_closed_hour(*hours):
    """Process one row per given hour, in order, and return the last closed hour with two hours of allowed lateness."""
    progress = Progress()
    for hour in hours:
        progress = progress.after({hour * 3600: 1}, [], wait=7200, max_jump=86_400)
    return progress.closed_until


def test_watermark_recovers_from_first_batch_of_bad_timestamps():
    assert get_last_closed_hour(9000, 10) < 10
    assert get_last_closed_hour(9000, 10, 13) == 10


def test_watermark_is_monotonic_and_advances_after_long_gap():
    assert get_last_closed_hour(10, 13, 500) == get_last_closed_hour(10, 13, 5) == 10
    assert get_last_closed_hour(10, 13, 500, 900) == 497


def test_print_and_click_arriving_ten_days_late_are_counted(place, deliver):
    job = HourlyClicks(**place)
    job.tick(at(10, days=10))
    deliver(job, [print_row("a", at(10)), click_row("b", at(11))])
    with fail_after("overwrite_partitions"), pytest.raises(StreamingQueryException):
        deliver(job, [print_row("b", at(10, 30), ds=day(10))])
    deliver(job, [click_row("a", at(9, days=1), ds=day(10))])
    assert collect_tuples(job.first_output(), "n_prints", "n_clicks") == [(1, 0)]
    assert (collect_tuples(job.output(), "n_prints", "n_clicks"), job.late_rows()) == (
        [(2, 2)],
        2,
    )


def test_alert_requires_minimum_volume_and_low_pass_rate(spark):
    def traffic_rows(site, n_humans, n_bots):
        return [
            print_row("p", at(10), site=site, agent=agent)
            for agent in ["Browser"] * n_humans + ["bot"] * n_bots
        ]

    log_df = make_log_df(
        spark,
        traffic_rows("MLA", 15, 5)
        + traffic_rows("MLB", 14, 6)
        + traffic_rows("MLC", 0, 19),
    )
    windows = collect_tuples(
        replay(log_df, SiteHealth, window_hours=2).output(), "site", "n_bots", "alert"
    )
    assert windows == sorted(
        [("MLA", 5, False), ("MLB", 6, True), ("MLC", 19, False)] * 2
    )


def test_fact_upserts_apply_late_events_and_are_idempotent(spark, place, deliver):
    job = FactUpserts(campaigns=make_campaigns_df(spark), **place)
    deliver(job, [print_row("a", at(10)), click_row("b", at(11)), order_row(1, at(11))])
    assert collect_tuples(job.output(), "hour", *schemas.COUNTS) == [("10", 1, 0, 0)]
    with fail_after("append"), pytest.raises(StreamingQueryException):
        deliver(job, [print_row("b", at(11)), click_row("a", at(12), ds=day(9))])
    deliver(job)
    assert collect_tuples(job.output(), "hour", *schemas.COUNTS) == [
        ("10", 1, 1, 0),
        ("11", 1, 1, 1),
    ]


def test_posteriors_update_from_facts_without_double_counting_replays(place, deliver):
    job = CreativePosteriors(today=DAY, settings=Settings(window_days=2), **place)

    def deliver_and_collect(*rows):
        deliver(job, rows, schemas.HOURLY_COUNTS)
        return collect_tuples(job.output(), "basis", "alpha", "beta")

    assert deliver_and_collect(
        fact_row(day(-5), n_prints=400), fact_row(day(-1), n_prints=100)
    ) == [("history", 3, 499)]
    with fail_after("overwrite_partitions"), pytest.raises(StreamingQueryException):
        deliver_and_collect(fact_row(day(-2), n_prints=50, campaign_id=2))
    assert deliver_and_collect() == [("window", 3, 149)]
    assert deliver_and_collect(fact_row(n_prints=-1)) == []


def test_posteriors_advance_to_later_date_without_new_rows(spark, place, deliver):
    rows = [
        fact_row(day(-days_ago), "10", 1000, 50 - days_ago * id_, creative_id=id_)
        for days_ago in range(7)
        for id_ in (1, 2)
    ]
    deliver(CreativePosteriors(today=DAY, **place), rows, schemas.HOURLY_COUNTS)
    for today in (day(1), day(3)):
        job = CreativePosteriors(today=today, **place)
        deliver(job, schema=schemas.HOURLY_COUNTS)
        assert collect_tuples(job.output()) == collect_tuples(
            creative_posteriors(make_facts_df(spark, rows), today)
        )
    with pytest.raises(ValueError, match="no longer kept"):
        deliver(CreativePosteriors(today=DAY, **place), schema=schemas.HOURLY_COUNTS)


def test_small_batch_writes_only_updated_creatives_until_compaction(
    spark, place, deliver
):
    job = CreativePosteriors(today=DAY, compact_every=2, **place)
    batches = [
        [fact_row(day(-1), n_prints=600, creative_id=id_) for id_ in range(size)]
        for size in (30, 1, 2)
    ]
    for rows in batches:
        deliver(job, rows, schemas.HOURLY_COUNTS)
    assert collect_tuples(
        spark.read.parquet(f"{job.folder}/output").groupBy("batch").count()
    ) == [(0, 30), (1, 1), (2, 30)]
    assert collect_tuples(job.output()) == collect_tuples(
        creative_posteriors(make_facts_df(spark, sum(batches, [])), DAY)
    )


def test_replay_runs_multiple_batches_with_live_stream_settings(spark):
    rows = [order_row(offset, at(10, days=offset)) for offset in range(6)] + [
        order_row(9, at(10, days=-30), ds=day(5))
    ]
    job = replay(make_log_df(spark, rows), HourlyConversions)
    assert (job.lateness, job.late_rows()) == (HourlyConversions.lateness, 1)
    assert len(list(Path(job.folder).glob("checkpoint/commits/[0-9]"))) == 3
    assert job.output().count() == len(rows)
