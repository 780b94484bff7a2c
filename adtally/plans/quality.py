"""Plans that run data quality checks on the log, the facts and the estimates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.jobs import auditing
from adtally.operators import suites
from adtally.plans.common import FACTS_TODAY, create_scratch_warehouse
from adtally.plans.estimation import creative_posteriors
from adtally.settings import DEFAULTS, Settings
from adtally.sources.inputs import read_with_inferred_schema, read_input


def recent_facts(
    spark: SparkSession,
    data_dir: str,
    today: date = FACTS_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the last week of facts as used by the input checks, for debugging a failed check."""
    return suites.select_recent_facts(
        read_with_inferred_schema(spark, data_dir, "hourly_counts"),
        today,
        settings.lookback_days,
    )


def input_quality_suite(
    spark: SparkSession,
    data_dir: str,
    today: date = FACTS_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the 25 input checks on each site's last week of facts, and return the results."""
    return suites.check_facts(
        read_with_inferred_schema(spark, data_dir, "hourly_counts"), today, settings
    )


def output_quality_suite(
    spark: SparkSession,
    data_dir: str,
    today: date = FACTS_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the 13 output checks on each site's estimates, and return the results."""
    return suites.check_estimates(creative_posteriors(spark, data_dir, today, settings))


def quality_offending_values(
    spark: SparkSession,
    data_dir: str,
    today: date = FACTS_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the values that fail each input and output check per site, with their counts and the check's bounds."""
    hourly_counts = read_with_inferred_schema(spark, data_dir, "hourly_counts")
    return suites.find_offending_values(
        hourly_counts,
        creative_posteriors(spark, data_dir, today, settings),
        today,
        settings,
    )


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each check started failing on a site, for how many days, and whether it has recovered."""
    return suites.find_incidents(read_input(spark, data_dir, "quality_audit"))


def log_quality_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that the raw log has users, known sites and paths, and valid timestamps, and report offending values."""
    return suites.check_log(
        read_with_inferred_schema(spark, data_dir, "ad_log"), settings
    )


def record_quality_audit(
    spark: SparkSession,
    data_dir: str,
    today: date = FACTS_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append today's check results to the audit table, and return every recorded run with its failed checks."""
    warehouse = create_scratch_warehouse(spark, data_dir, "quality_audit")
    hourly_counts = read_with_inferred_schema(spark, data_dir, "hourly_counts")
    auditing.record_audit(
        hourly_counts,
        creative_posteriors(spark, data_dir, today, settings),
        warehouse,
        today,
        settings,
    )
    return suites.flatten_audit_history(warehouse.audit.read())


def quarantine_bad_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split all facts into valid and quarantined rows, and return the quarantined rows with their failure reasons."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    auditing.quarantine_bad_facts(
        read_input(spark, data_dir, "hourly_counts"), warehouse, settings
    )
    return warehouse.quarantine.read()
