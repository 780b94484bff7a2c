"""Plans for publishing bidder parameters and analyzing the published artifacts."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.frames import filter_date_range, lookup_join
from adtally.jobs import maintenance, publishing
from adtally.operators import artifacts, estimation, serving
from adtally.plans.common import FACTS_TODAY, LOG_TODAY, create_scratch_warehouse
from adtally.plans.estimation import creative_posteriors, line_item_defaults
from adtally.plans.events import campaign_strategies, clean_clicks, clean_prints
from adtally.settings import DEFAULTS, PRODUCTION, Settings
from adtally.sources.inputs import read_input, read_log
from adtally.sources.scratch import staged

# UTC hours of the two simulated same-day runs.
RUN_HOURS = (18, 22)


def publish_beta_parameters(
    spark: SparkSession,
    data_dir: str,
    today: date = LOG_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the production pipeline from ingestion to publishing and return the published creative entries."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "hourly_counts", "ingest_marks", "quality_audit"
    )
    log = read_log(spark, data_dir)
    campaigns = read_input(spark, data_dir, "campaigns")
    publishing.publish_parameters(log, campaigns, warehouse, today, settings)
    return artifacts.explode_creative_entries(
        warehouse.artifacts.lines(settings.artifact_name), keep=["site"]
    )


def publish_numbered_releases(
    spark: SparkSession,
    data_dir: str,
    today: date = FACTS_TODAY,
    settings: Settings = PRODUCTION,
) -> DataFrame:
    """Simulate two versioned runs on the same day and return the creative entries of the new releases.

    The evening run reads the facts before ``today``. The night run reads all facts, fails after half of the sites
    and is retried. Version numbers continue from ``artifact_lines``. An empty release yields one row with null
    entry columns.
    """
    store = create_scratch_warehouse(spark, data_dir).artifacts
    name = settings.artifact_name
    hourly_counts = read_input(spark, data_dir, "hourly_counts")
    existing_lines = read_input(spark, data_dir, "artifact_lines")

    def run(facts: DataFrame, hour: int, n_sites: int = len(settings.sites)) -> int:
        run_time = datetime.combine(today, time(hour), UTC)
        run_settings = replace(settings, sites=settings.sites[:n_sites])
        version = store.begin_run(name, run_time.isoformat(), elsewhere=existing_lines)
        with staged(
            estimation.compute_creative_estimates(facts, today, settings), "estimates"
        ) as estimates:
            trees = artifacts.nest_parameters(
                estimates, estimation.compute_line_item_defaults(estimates, settings)
            )
            publishing.publish_documents(
                trees, run_settings.sites, store, version, run_settings, run_time
            )
        return version

    evening_hour, night_hour = RUN_HOURS
    store.finish_run(
        name, run(filter_date_range(hourly_counts, None, today), evening_hour)
    )
    run(hourly_counts, night_hour, n_sites=ceil(len(settings.sites) / 2))
    store.finish_run(name, run(hourly_counts, night_hour))

    lines = store.lines(name)
    release_key = ["site", "version", "published_at"]
    empty_releases = lines.filter("body IS NULL").select(*release_key)
    return artifacts.explode_creative_entries(lines, keep=release_key).unionByName(
        empty_releases, allowMissingColumns=True
    )


def nest_artifact(
    spark: SparkSession,
    data_dir: str,
    today: date = FACTS_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the estimates in the bidder's nested schema (campaign, line item, creative) and read them back."""
    trees_table = create_scratch_warehouse(spark, data_dir).trees
    trees_table.write(_build_parameter_trees(spark, data_dir, today, settings))
    return trees_table.read()


def site_artifact_documents(
    spark: SparkSession,
    data_dir: str,
    today: date = LOG_TODAY,
    estimated_on: date = FACTS_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Republish from stored facts without ingesting, and return each site's document, state and entry counts."""
    store = create_scratch_warehouse(spark, data_dir).artifacts
    name = settings.artifact_name
    active_sites = publishing.active_sites(read_log(spark, data_dir), today, settings)
    publishing.publish_documents(
        _build_parameter_trees(spark, data_dir, estimated_on, settings),
        active_sites,
        store,
        str(today),
        settings,
    )
    state_expr = f"CASE document WHEN '[{artifacts.IDLE_LINE}]' THEN 'idle' WHEN '[]' THEN 'empty' ELSE 'published' END"
    return (
        store.documents(name)
        .join(
            artifacts.count_release_entries(store.lines(name), keys=["site"]),
            "site",
            "left",
        )
        .selectExpr(
            "site",
            f"{state_expr} AS state",
            "n_campaigns",
            "n_line_items",
            "n_creatives",
            "document",
        )
        .fillna(0)
    )


def promote_artifact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each site's latest test release to production and return the promoted creative entries."""
    store = create_scratch_warehouse(spark, data_dir).artifacts
    promotions = publishing.promote(
        read_input(spark, data_dir, "artifact_lines"), store
    )
    promoted_lines = (
        store.lines(PRODUCTION.artifact_name).drop("site").join(promotions, "version")
    )
    return artifacts.explode_creative_entries(
        promoted_lines, keep=["site", "source_version"]
    )


def rollback_broken_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish repaired production releases and return their creative entries plus one row per dropped campaign."""
    store = create_scratch_warehouse(spark, data_dir).artifacts
    metadata_cols = ("site", "action", "source_version")
    actions = publishing.roll_back(read_input(spark, data_dir, "artifact_lines"), store)
    parsed_lines = artifacts.parse_lines(
        store.lines(PRODUCTION.artifact_name).drop("site")
    )
    entries = artifacts.flatten_parameters(
        lookup_join(parsed_lines, actions, ["version", "campaign_id"], "inner"),
        metadata_cols,
    )
    dropped_campaigns = actions.filter("action = 'dropped'").select(
        *metadata_cols, "campaign_id"
    )
    return entries.unionByName(dropped_campaigns, allowMissingColumns=True)


def expire_releases(
    spark: SparkSession, data_dir: str, today: date = LOG_TODAY
) -> DataFrame:
    """Delete releases that have expired by the end of ``today`` (UTC) and return the remaining artifact lines."""
    lines_table = create_scratch_warehouse(
        spark, data_dir, "artifact_lines"
    ).artifact_lines
    maintenance.expire_releases(
        lines_table, datetime.combine(today + timedelta(days=1), time(), UTC)
    )
    return lines_table.read()


def read_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creative entries of all published releases."""
    return artifacts.explode_creative_entries(
        read_input(spark, data_dir, "artifact_lines")
    )


def audit_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find defects in the published releases that would break a bidder."""
    return artifacts.find_defects(read_input(spark, data_dir, "artifact_lines"))


def artifact_release_changes(
    spark: SparkSession, data_dir: str, name: str = PRODUCTION.artifact_name
) -> DataFrame:
    """Return the creatives added, removed or re-estimated in each production release."""
    return artifacts.diff_releases(_read_artifact_lines(spark, data_dir, name))


def served_parameter_mix(
    spark: SparkSession,
    data_dir: str,
    name: str = PRODUCTION.artifact_name,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the impressions served with creative-level parameters, default parameters or no parameters."""
    return serving.served_parameter_mix(
        clean_prints(spark, data_dir, settings),
        _read_artifact_lines(spark, data_dir, name),
    )


def release_calibration(
    spark: SparkSession,
    data_dir: str,
    name: str = PRODUCTION.artifact_name,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare predicted and observed clicks for each production release, by release age in days."""
    prints = clean_prints(spark, data_dir, settings)
    clicks = clean_clicks(spark, data_dir, settings)
    lines = _read_artifact_lines(spark, data_dir, name)
    strategies = campaign_strategies(spark, data_dir)
    return serving.release_calibration(
        prints, clicks, lines, strategies, settings.click_window
    )


def _build_parameter_trees(
    spark: SparkSession, data_dir: str, today: date, settings: Settings
) -> DataFrame:
    posteriors = creative_posteriors(spark, data_dir, today, settings)
    return artifacts.nest_parameters(
        posteriors, line_item_defaults(spark, data_dir, settings)
    )


def _read_artifact_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_input(spark, data_dir, "artifact_lines").filter(
        F.col("artifact_name") == name
    )
