"""Data quality check suites for the raw log, the hourly facts and the estimates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegralType, StringType

from adtally.functions.frames import create_sites_df
from adtally.functions.literals import in_predicate
from adtally.operators import checks
from adtally.operators.checks import VERDICT_COLUMNS, Check
from adtally.schemas import COUNTS, IDS
from adtally.settings import DEFAULTS, TRACKED_PATHS, Settings

# Process names that identify the input and output suites in the audit table.
INPUT_PROCESS = "init_data"
OUTPUT_PROCESS = "artifact_data"

# Expected format of the tracker's timestamps.
TIMESTAMP_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}.\d{3}-\d{4}"


def build_log_suite(settings: Settings = DEFAULTS) -> list[Check]:
    """Build the 4 checks for the raw log."""
    return [
        checks.exists("user.user_id"),
        checks.in_set("site", settings.sites),
        checks.in_set("path", TRACKED_PATHS),
        checks.matches("server_timestamp", TIMESTAMP_PATTERN),
    ]


def build_input_suite(settings: Settings = DEFAULTS) -> list[Check]:
    """Build the 25 checks for one site's hourly facts, which must include ``int_hour``."""
    return [
        *(
            checks.has_type(column, StringType)
            for column in ("hour", "site", "strategy")
        ),
        *(
            checks.has_type(column, IntegralType)
            for column in ("int_hour", *IDS, *COUNTS)
        ),
        *(checks.not_null(column) for column in ("site", *IDS, *COUNTS)),
        checks.in_set("site", settings.sites),
        *(checks.between(column, low=0) for column in COUNTS),
        checks.between("int_hour", 0, 23),
        *(
            checks.at_most(column, "n_prints")
            for column in ("n_clicks", "n_conversions")
        ),
        checks.unique(("ds", "hour", *IDS)),
    ]


def build_output_suite() -> list[Check]:
    """Build the 13 checks for one site's estimated parameters."""
    parameters = ("alpha", "beta")
    return [
        *(checks.has_type(column, IntegralType) for column in IDS),
        *(checks.has_type(column, DoubleType) for column in parameters),
        *(checks.not_null(column) for column in (*IDS, *parameters)),
        *(checks.between(column, low=1) for column in parameters),
        checks.unique(IDS),
    ]


def with_int_hour(hourly: DataFrame) -> DataFrame:
    """Add ``int_hour``, the hour cast to an integer (null if invalid). No-op if there is no ``hour`` column."""
    if "hour" not in hourly.columns:
        return hourly
    return hourly.withColumn("int_hour", F.expr("try_cast(string(hour) AS INT)"))


def select_recent_facts(
    hourly: DataFrame, today: date, lookback_days: int = DEFAULTS.lookback_days
) -> DataFrame:
    """Select the facts to validate, from ``lookback_days`` before ``today`` onward, and add ``int_hour``."""
    if "ds" not in hourly.columns:
        return with_int_hour(hourly)
    date_expr = (
        "ds"
        if isinstance(hourly.schema["ds"].dataType, DateType)
        else "try_cast(string(ds) AS DATE)"
    )
    return with_int_hour(
        hourly.filter(F.expr(date_expr) >= today - timedelta(days=lookback_days))
    )


def check_log(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Run the :func:`build_log_suite` checks on the full log, including examples of offending values."""
    suite = build_log_suite(settings)
    return checks.with_examples(checks.run_checks(log, suite), log, suite).selectExpr(
        "check_type",
        "column_name",
        "element_count",
        "missing_count",
        "unexpected_count",
        "missing_percent",
        "unexpected_percent AS unexpected_percent_total",
        "unexpected_percent_nonmissing",
        "examples",
        "success",
    )


def check_facts(
    hourly: DataFrame,
    today: date,
    settings: Settings = DEFAULTS,
    extra_sites: Sequence[str] = (),
) -> DataFrame:
    """Run the :func:`build_input_suite` checks for each site that has recent facts or is in ``extra_sites``."""
    return _check_by_site(
        select_recent_facts(hourly, today, settings.lookback_days),
        build_input_suite(settings),
        extra_sites,
    )


def check_estimates(
    posteriors: DataFrame, extra_sites: Sequence[str] = ()
) -> DataFrame:
    """Run the :func:`build_output_suite` checks for each site that has estimates or is in ``extra_sites``."""
    return _check_by_site(posteriors, build_output_suite(), extra_sites)


def build_audit_rows(
    hourly: DataFrame,
    posteriors: DataFrame,
    today: date,
    settings: Settings = DEFAULTS,
    extra_sites: Sequence[str] = (),
) -> DataFrame:
    """Build one audit row per suite and configured site that has data to check or is in ``extra_sites``."""
    input_results = check_facts(hourly, today, settings, extra_sites).withColumn(
        "process", F.lit(INPUT_PROCESS)
    )
    output_results = check_estimates(posteriors, extra_sites).withColumn(
        "process", F.lit(OUTPUT_PROCESS)
    )
    results = input_results.unionByName(output_results).filter(
        in_predicate("site", settings.sites)
    )
    return checks.summarize(results, by=["site", "process"]).withColumn(
        "execution_date", F.lit(today)
    )


def find_offending_values(
    hourly: DataFrame, posteriors: DataFrame, today: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the values that fail each input and output check per site, tagged with the suite's ``process``."""
    recent_facts = select_recent_facts(hourly, today, settings.lookback_days)
    input_violations, output_violations = (
        checks.count_offending_values(df, suite, ["site"]).select(
            F.lit(process).alias("process"), "*"
        )
        for process, df, suite in (
            (INPUT_PROCESS, recent_facts, build_input_suite(settings)),
            (OUTPUT_PROCESS, posteriors, build_output_suite()),
        )
    )
    return input_violations.union(output_violations)


def find_incidents(audit: DataFrame) -> DataFrame:
    """Group consecutive failing days into incidents per site and check, with the date it next passed, if any.

    A day fails if any of its results failed. Days without a result neither count toward an incident nor end it.
    """
    check_key = ("site", "process", "check_type", "column_name")
    latest_first = Window.partitionBy(*check_key).orderBy(F.desc("execution_date"))
    return (
        audit.selectExpr("site", "process", "execution_date", "inline(expectations)")
        .filter("success IS NOT NULL")
        .withColumnsRenamed({"type": "check_type", "args": "column_name"})
        .groupBy(*check_key, "execution_date")
        .agg(F.expr("bool_and(success) AS passed"))
        .withColumn(
            "resolved_date",
            F.min(F.expr("IF(passed, execution_date, NULL)")).over(latest_first),
        )
        .filter("NOT passed")
        .groupBy(*check_key, "resolved_date")
        .agg(
            F.expr("min(execution_date) AS first_date"),
            F.expr("max(execution_date) AS last_date"),
            F.expr("count(*) AS n_days"),
        )
        .select(*check_key, "first_date", "last_date", "n_days", "resolved_date")
    )


def flatten_audit_history(audit: DataFrame) -> DataFrame:
    """Flatten the audit table into each run's statistics and its ``failed_checks`` as sorted ``type:args`` strings."""
    failed_checks = """sort_array(transform(
        filter(expectations, verdict -> NOT verdict.success),
        verdict -> coalesce(verdict.type, '') || ':' || coalesce(verdict.args, '')
    )) AS failed_checks"""
    return audit.selectExpr(
        "execution_date",
        "process",
        "site",
        "success",
        "success_statistics.*",
        failed_checks,
    )


def with_failed_checks(hourly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``reasons``, listing the :func:`build_input_suite` checks that each fact row fails."""
    return checks.with_failure_reasons(
        with_int_hour(hourly), build_input_suite(settings), by=["site"]
    ).drop("int_hour")


def _check_by_site(
    df: DataFrame, suite: Sequence[Check], extra_sites: Sequence[str]
) -> DataFrame:
    sites = create_sites_df(df.sparkSession, extra_sites) if extra_sites else None
    return checks.run_checks(df, suite, ["site"], sites).select(
        "site", *VERDICT_COLUMNS
    )
