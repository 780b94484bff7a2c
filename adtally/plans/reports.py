"""Plans that report on lift and performance, and that reconcile two sources of counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.frames import filter_date_range
from adtally.operators import lift, reach, reconciliation, series
from adtally.operators.lift import DEFAULT_LIFT_THRESHOLDS, LiftThresholds
from adtally.plans.common import FACTS_TODAY
from adtally.plans.events import clean_prints
from adtally.settings import DEFAULTS, Settings
from adtally.sources.inputs import read_input, read_log


def creative_days(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date = FACTS_TODAY,
    floors: LiftThresholds = DEFAULT_LIFT_THRESHOLDS,
) -> DataFrame:
    """Aggregate the facts per creative and day, keeping rows that meet the lift report's print threshold."""
    return lift.aggregate_creative_days(
        read_input(spark, data_dir, "hourly_counts"), start, end, floors
    )


def line_item_days(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date = FACTS_TODAY,
    floors: LiftThresholds = DEFAULT_LIFT_THRESHOLDS,
) -> DataFrame:
    """Compute each line item's daily pooled CTR and the unweighted mean of its creatives' CTRs."""
    return lift.aggregate_line_item_days(
        read_input(spark, data_dir, "hourly_counts"), start, end, floors
    )


def creative_set_cohorts(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date = FACTS_TODAY,
    floors: LiftThresholds = DEFAULT_LIFT_THRESHOLDS,
) -> DataFrame:
    """Return every creative set that a line item ran, including those with too few days for the lift report."""
    return lift.build_creative_set_cohorts(
        line_item_days(spark, data_dir, start, end, floors)
    )


def ctr_lift_report(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date = FACTS_TODAY,
    floors: LiftThresholds = DEFAULT_LIFT_THRESHOLDS,
) -> DataFrame:
    """Compute each creative set's incremental clicks over a baseline of evenly split traffic."""
    return lift.compute_ctr_lift(
        creative_set_cohorts(spark, data_dir, start, end, floors), floors
    )


def lift_summary(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date = FACTS_TODAY,
    floors: LiftThresholds = DEFAULT_LIFT_THRESHOLDS,
) -> DataFrame:
    """Summarize the lift report in one row: total incremental clicks and their ratio to the baseline."""
    return lift.summarize_lift(ctr_lift_report(spark, data_dir, start, end, floors))


def lift_ranking(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date = FACTS_TODAY,
    floors: LiftThresholds = DEFAULT_LIFT_THRESHOLDS,
) -> DataFrame:
    """Return the top 100 creative sets by relative lift."""
    return lift.lift_ranking(ctr_lift_report(spark, data_dir, start, end, floors))


def lift_by_spell(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date = FACTS_TODAY,
    floors: LiftThresholds = DEFAULT_LIFT_THRESHOLDS,
) -> DataFrame:
    """Compute lift per streak of consecutive days, so that separate runs of a creative set are not merged."""
    return lift.compute_lift_by_streak(
        line_item_days(spark, data_dir, start, end, floors), floors
    )


def coverage_report(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    floors: LiftThresholds = DEFAULT_LIFT_THRESHOLDS,
) -> DataFrame:
    """Report total traffic and how much of it had multiple candidate creatives."""
    return lift.compute_coverage(
        read_input(spark, data_dir, "hourly_counts"), start, floors
    )


def ctr_series(
    spark: SparkSession, data_dir: str, start: date | None = None
) -> DataFrame:
    """Return each creative's daily prints, clicks and CTR."""
    return series.build_ctr_series(read_input(spark, data_dir, "hourly_counts"), start)


def line_item_drilldown(
    spark: SparkSession, data_dir: str, start: date | None = None
) -> DataFrame:
    """Return each creative's daily CTR, share of the line item's prints and cumulative CTR."""
    return series.with_cumulative_ctr(
        series.with_print_share(ctr_series(spark, data_dir, start))
    )


def creative_pivot(
    spark: SparkSession, data_dir: str, start: date | None = None
) -> DataFrame:
    """Pivot each line item's daily prints and CTRs into arrays with one element per creative."""
    return series.pivot_to_arrays(ctr_series(spark, data_dir, start))


def line_item_wide_pivot(
    spark: SparkSession,
    data_dir: str,
    line_item_id: int | None = None,
    start: date | None = None,
) -> DataFrame:
    """Pivot one line item (default: highest traffic) to a row per day with print and CTR columns per creative."""
    return series.pivot_to_columns(ctr_series(spark, data_dir, start), line_item_id)


def creative_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each line item's creatives over all days, with a total row."""
    return series.summarize_creatives(read_input(spark, data_dir, "hourly_counts"))


def weekly_strategy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly CTR and conversion rate by site and strategy, with subtotals."""
    return series.weekly_strategy_performance(
        read_input(spark, data_dir, "hourly_counts")
    )


def approx_campaign_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct users that each campaign reached, per day and overall."""
    return reach.estimate_campaign_reach(clean_prints(spark, data_dir, settings))


def approx_rolling_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each site's distinct campaign, line item and creative counts over a trailing 7-day window."""
    return reach.estimate_rolling_coverage(
        read_input(spark, data_dir, "hourly_counts"), sites=settings.sites
    )


def recount_raw(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recount the raw log using the legacy system's rules, to get the expected contents of the legacy table."""
    return reconciliation.recount(
        filter_date_range(read_log(spark, data_dir), start, end), settings
    )


def reconcile_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile the recount with the legacy hourly counts, showing mismatches and keys missing from either side."""
    legacy_counts = filter_date_range(
        read_input(spark, data_dir, "legacy_hourly"), start, end, "cday"
    )
    return reconciliation.reconcile(
        recount_raw(spark, data_dir, start, end, settings), legacy_counts
    )


def reconcile_creative_ctr(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each creative's CTR between the recount and the legacy system, over the hours present in both."""
    return reconciliation.compare_ctr(
        reconcile_hourly_counts(spark, data_dir, start, end, settings)
    )
