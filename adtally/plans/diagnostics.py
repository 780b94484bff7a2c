"""Diagnostic plans that show how logged events are filtered and attributed when building the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import events, fatigue, orders, traffic
from adtally.plans.events import clean_clicks, clean_prints, extract_conversions
from adtally.settings import DEFAULTS, Settings
from adtally.sources.inputs import read_log


def bot_traffic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows each bot keyword filters out per day and site, to help spot false positives."""
    return traffic.count_bot_traffic(read_log(spark, data_dir), settings.robot_words)


def print_filter_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the logged impressions kept or dropped by each filter, per day and site."""
    return traffic.build_print_funnel(read_log(spark, data_dir), settings)


def heavy_user_agents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find user agents with at least 1% of a site's valid impressions, as candidates for the bot list."""
    log = read_log(spark, data_dir)
    return traffic.heavy_user_agents(
        events.select_prints(log, settings, extra=["user_agent"])
    )


def click_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count attributed clicks, and unattributed clicks by reason, per day and site."""
    prints = clean_prints(spark, data_dir, settings)
    clicks = clean_clicks(spark, data_dir, settings)
    return traffic.click_outcomes(clicks, prints, settings.click_window)


def click_window_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each campaign's CTR for click windows from one minute to three days."""
    prints = clean_prints(spark, data_dir, settings)
    clicks = clean_clicks(spark, data_dir, settings)
    return traffic.click_window_sweep(prints, clicks)


def click_delay_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute click delay quantiles per site, to tune the click window and how long hours stay open for late data."""
    prints = clean_prints(spark, data_dir, settings)
    clicks = clean_clicks(spark, data_dir, settings)
    return traffic.click_delay_quantiles(prints, clicks)


def conversion_leakage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the orders per creative that the hourly facts double-count or miss."""
    conversions = extract_conversions(spark, data_dir, settings)
    prints = clean_prints(spark, data_dir, settings)
    return orders.conversion_leakage(conversions, prints)


def conversion_touch_credit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each creative's orders under first-touch, last-touch and multi-touch attribution of the listed ads."""
    return orders.compute_touch_attribution(
        events.select_order_events(read_log(spark, data_dir), settings)
    )


def creative_fatigue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each creative's CTR by user exposure count, and the traffic a frequency cap would retain."""
    prints = clean_prints(spark, data_dir, settings)
    clicks = clean_clicks(spark, data_dir, settings)
    return fatigue.creative_fatigue(prints, clicks, settings.click_window)
