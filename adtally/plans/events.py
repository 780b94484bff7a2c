"""Plans that parse, filter and attribute events from the raw log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.frames import filter_date_range
from adtally.operators import attribution, events, facts
from adtally.plans.common import LOG_TODAY, create_scratch_warehouse
from adtally.schemas import IDS
from adtally.settings import DEFAULTS, Settings
from adtally.sources.inputs import read_input, read_log
from adtally.sources.tables import build_scope_predicate


def scan_log_partitions(
    spark: SparkSession,
    data_dir: str,
    today: date = LOG_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the log partitioned by day and site, then aggregate the week before ``today`` with partition pruning."""
    week_start = today - timedelta(days=settings.lookback_days)
    log_table = create_scratch_warehouse(spark, data_dir, "ad_log").log
    recent_log = filter_date_range(
        log_table.read(
            build_scope_predicate(dict.fromkeys(settings.sites, week_start))
        ),
        None,
        today,
    )
    return recent_log.groupBy("ds", "site", "event").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT id) AS n_events"),
        F.expr("count(DISTINCT `user`.user_id) AS n_users"),
    )


def parse_ad_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each log row's timestamp, local hour, user, user agent and payload fields into typed columns."""
    base_columns = ("id", "ds", "site", "event", "path", "user_id", "user_agent")
    parsed_columns = (
        "ts",
        "hour",
        "print_id",
        "click_id",
        "content_source",
        "valid",
        *IDS,
    )
    return events.parse_log(read_log(spark, data_dir), settings).select(
        *base_columns, *parsed_columns
    )


def clean_prints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid, programmatic, non-bot impressions with a parseable timestamp."""
    return events.select_prints(read_log(spark, data_dir), settings)


def clean_clicks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid clicks, each with the id of the print it refers to."""
    return events.select_clicks(read_log(spark, data_dir), settings)


def extract_conversions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract reported orders, attributing each to the first ad it lists."""
    return events.select_conversions(read_log(spark, data_dir), settings)


def campaign_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each programmatic campaign's strategy, which determines whether it optimizes for clicks or orders."""
    return facts.campaign_strategies(read_input(spark, data_dir, "campaigns"))


def attribute_clicks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate impressions and flag those clicked within the click window."""
    prints = clean_prints(spark, data_dir, settings)
    clicks = clean_clicks(spark, data_dir, settings)
    return attribution.attribute_clicks(prints, clicks, settings.click_window)


def hourly_ctr(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count prints and clicked prints per creative and hour, up to the log's last event."""
    prints = clean_prints(spark, data_dir, settings)
    clicks = clean_clicks(spark, data_dir, settings)
    return facts.aggregate_hourly_clicks(prints, clicks, settings.click_window)


def hourly_conversions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct orders per creative and hour, including hours in which the creative had no prints."""
    return facts.aggregate_hourly_conversions(
        extract_conversions(spark, data_dir, settings)
    )


def hourly_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build hourly facts from the full log, including the latest hour, without storing them."""
    return facts.hourly_facts(
        clean_prints(spark, data_dir, settings),
        clean_clicks(spark, data_dir, settings),
        extract_conversions(spark, data_dir, settings),
        read_input(spark, data_dir, "campaigns"),
        settings.click_window,
    )


def site_activity_gate(
    spark: SparkSession,
    data_dir: str,
    today: date = LOG_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count each site's valid prints over the last week. The production run skips sites that have none."""
    recent_log = filter_date_range(
        read_log(spark, data_dir), today - timedelta(days=settings.lookback_days), None
    )
    return facts.compute_site_activity(recent_log, settings)
