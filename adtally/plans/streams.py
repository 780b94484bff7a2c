"""Plans that replay a table through a streaming job, with a restart between deliveries, and return its output."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.plans.common import FACTS_TODAY
from adtally.schemas import COUNTS, CREATIVE_KEY
from adtally.settings import DEFAULTS, Settings
from adtally.sources.inputs import read_input, read_log
from adtally.streaming.attribution import Attribution, HourlyClicks
from adtally.streaming.cleaning import CleanEvents
from adtally.streaming.counts import CorrectedCounts
from adtally.streaming.replay import replay
from adtally.streaming.upserts import CreativePosteriors, FactUpserts
from adtally.streaming.windows import HourlyConversions, SiteHealth

# Watermark options for final results: hourly windows stay open for rows three days late, in multi-day deliveries.
_LATE_DATA_OPTIONS = {"lateness": timedelta(days=4), "max_jump": timedelta(days=2)}


def stream_clean_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned, deduplicated prints, clicks and conversions, each with its print or order ID."""
    events = replay(read_log(spark, data_dir), CleanEvents, settings=settings).output()
    return events.selectExpr(
        "kind", "id", "ds", "site", "ts", "coalesce(print_id, order_id) AS ref"
    )


def stream_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each impression with its final attribution result, emitted once its clicks can no longer arrive."""
    return replay(
        read_log(spark, data_dir), Attribution, settings=settings, **_LATE_DATA_OPTIONS
    ).output()


def stream_hourly_ctr(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each creative's prints and clicked prints per event-time hour, emitted once the window closes."""
    return replay(
        read_log(spark, data_dir), HourlyClicks, settings=settings, **_LATE_DATA_OPTIONS
    ).output()


def stream_hourly_conversions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each creative's distinct orders per event-time hour, emitted once the window closes."""
    return replay(
        read_log(spark, data_dir),
        HourlyConversions,
        settings=settings,
        **_LATE_DATA_OPTIONS,
    ).output()


def stream_late_corrections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the initial hourly counts published after each daily delivery, and their later signed corrections."""
    job = replay(
        read_log(spark, data_dir), CorrectedCounts, deliveries=None, settings=settings
    )
    initial_counts = job.first_output().withColumn("entry", F.lit("first"))
    corrections = job.corrections()
    entries = initial_counts.union(corrections.withColumn("entry", F.lit("correction")))
    return entries.select("delivery", "entry", "window_start", *CREATIVE_KEY, *COUNTS)


def stream_site_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each site's impressions over sliding windows, with an alert where too few pass the filters."""
    return replay(read_log(spark, data_dir), SiteHealth, settings=settings).output()


def stream_fact_upserts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the hourly facts maintained by streaming upserts, with earlier hours updated for late events."""
    log = read_log(spark, data_dir)
    campaigns = read_input(spark, data_dir, "campaigns")
    return replay(log, FactUpserts, campaigns=campaigns, settings=settings).output()


def stream_creative_posteriors(
    spark: SparkSession,
    data_dir: str,
    today: date = FACTS_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the Beta parameters updated incrementally from a stream of facts, without rereading history."""
    hourly_counts = read_input(spark, data_dir, "hourly_counts")
    return replay(
        hourly_counts, CreativePosteriors, today=today, settings=settings
    ).output()
