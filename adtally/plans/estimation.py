"""Plans that estimate Beta parameters from the stored facts and evaluate the estimates on historical data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import estimation, hindsight, rollups
from adtally.plans.common import FACTS_TODAY
from adtally.settings import DEFAULTS, Settings
from adtally.sources.inputs import read_input


def creative_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creative's lifetime counts, strategy and time span in hours."""
    return rollups.aggregate_creative_totals(
        read_input(spark, data_dir, "hourly_counts")
    )


def creative_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creative's daily counts, strategy and time span in hours."""
    return rollups.creative_daily(read_input(spark, data_dir, "hourly_counts"))


def eligible_creatives(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return totals for the creatives with enough history to get their own parameters."""
    return estimation.filter_eligible_creatives(
        creative_totals(spark, data_dir), settings.minimum_prints
    )


def trailing_counts(
    spark: SparkSession,
    data_dir: str,
    today: date = FACTS_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sum prints and clicks for each CTR estimate over the trailing window, or all history if the window has a gap."""
    return estimation.compute_trailing_counts(
        read_input(spark, data_dir, "hourly_counts"), today, settings.window_days
    )


def creative_posteriors(
    spark: SparkSession,
    data_dir: str,
    today: date = FACTS_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate Beta parameters for each eligible creative's CTR or conversion rate, depending on its strategy."""
    return estimation.creative_posteriors(
        read_input(spark, data_dir, "hourly_counts"), today, settings
    )


def line_item_defaults(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the default Beta parameters for each line item's new creatives."""
    return estimation.compute_line_item_defaults(
        creative_totals(spark, data_dir), settings
    )


def posterior_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct each creative's parameters as of the start of each past day."""
    return hindsight.compute_posterior_history(
        read_input(spark, data_dir, "hourly_counts"), settings
    )


def window_days_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest next-day click predictions for windows of 1, 3, 7 and 14 days, to tune ``window_days``."""
    hourly = read_input(spark, data_dir, "hourly_counts")
    return hindsight.backtest_windows(hourly, minimum_prints=settings.minimum_prints)


def minimum_prints_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the traffic covered by creative-level parameters at four thresholds, to tune ``minimum_prints``."""
    return hindsight.minimum_prints_sweep(read_input(spark, data_dir, "hourly_counts"))


def time_to_eligibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the hours each creative ran on its line item's default before qualifying for its own parameters."""
    return hindsight.time_to_eligibility(
        read_input(spark, data_dir, "hourly_counts"), settings
    )


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each creative's missing days, which make its estimate fall back from the trailing window to all history."""
    return hindsight.delivery_gaps(read_input(spark, data_dir, "hourly_counts"))


def ctr_shift_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the days on which a creative's clicks deviated sharply from the prediction."""
    return hindsight.detect_ctr_shifts(
        read_input(spark, data_dir, "hourly_counts"), settings.window_days
    )
