"""Run the production publishing job, and import, promote and roll back its artifacts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.frames import filter_date_range, lookup_join, create_literal_df
from adtally.jobs.auditing import record_audit
from adtally.jobs.ingestion import IngestionJob
from adtally.operators import artifacts
from adtally.operators.estimation import (
    compute_creative_estimates,
    compute_line_item_defaults,
)
from adtally.operators.facts import compute_site_activity
from adtally.operators.serving import ARTIFACT_LIFETIME_HOURS
from adtally.schemas import RELEASE_KEY
from adtally.settings import DEFAULTS, PRODUCTION, Settings
from adtally.sources import files
from adtally.sources.artifacts import ArtifactStore, describe_files, split_files
from adtally.sources.scratch import materialize, scratch_folder, staged, written_to
from adtally.sources.tables import build_scope_predicate
from adtally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class ChecksFailedError(RuntimeError):
    """Raised when data quality checks fail in strict mode. Nothing is published."""


@dataclass(frozen=True)
class PublishResult:
    """Result of a production run: the published version, the active sites and the failed (site, suite) pairs."""

    version: str
    active_sites: tuple[str, ...]
    failed_suites: tuple[tuple[str, str], ...]


def publish_parameters(
    log: DataFrame,
    campaigns: DataFrame,
    warehouse: Warehouse,
    today: date,
    settings: Settings = DEFAULTS,
    version: str | None = None,
    strict: bool = False,
    earlier_clicks: bool = False,
) -> PublishResult:
    """Ingest, validate, estimate and publish for all of ``settings.sites`` in a single run.

    Sites without recent prints skip ingestion and publish ``[{}]``. Failed checks are always recorded, but block
    publishing only if ``strict`` is set. For ``earlier_clicks``, see :meth:`IngestionJob.update_facts`.

    Unless ``version`` is given, each run is versioned by its run number, e.g. ``0.0.7-MLA-Test``. Watermarks are
    recorded after the files are written, so an interrupted run restarts with the same watermarks and run number.
    """
    store = warehouse.artifacts
    artifact_name = settings.artifact_name
    active_site_ids = active_sites(log, today, settings)
    logger.info("Active sites: %s", ", ".join(active_site_ids) or "none")
    if active_site_ids:
        ingestion = IngestionJob(
            warehouse.facts,
            warehouse.marks,
            campaigns,
            replace(settings, sites=active_site_ids),
        )
        recomputed_scope = ingestion.update_facts(log, today, earlier_clicks)

    hourly_facts = warehouse.facts.read(
        build_scope_predicate(dict.fromkeys(active_site_ids))
    )
    with staged(
        compute_creative_estimates(hourly_facts, today, settings), "estimates"
    ) as estimates:
        failures = tuple(
            record_audit(
                hourly_facts,
                estimates,
                warehouse,
                today,
                settings,
                also_for=active_site_ids,
            )
        )
        if failures and strict:
            raise ChecksFailedError(f"failed check suites: {failures}")
        nested_params = artifacts.nest_parameters(
            estimates, compute_line_item_defaults(estimates, settings)
        )
        run_number = store.begin_run(artifact_name, version or today.isoformat())
        publish_documents(
            nested_params, active_site_ids, store, version or run_number, settings
        )

    if active_site_ids:
        ingestion.record_marks(recomputed_scope)
    store.finish_run(artifact_name, run_number)
    return PublishResult(version or f"0.0.{run_number}", active_site_ids, failures)


def active_sites(
    log: DataFrame, today: date, settings: Settings = DEFAULTS
) -> tuple[str, ...]:
    """Return the sites with a valid print in the last ``lookback_days``.

    A single print makes a site active, so earlier days are scanned only for sites with no prints today.
    """
    inactive_sites = settings.sites
    for start, end in (
        (today, None),
        (today - timedelta(days=settings.lookback_days), today),
    ):
        if inactive_sites:
            activity = compute_site_activity(
                filter_date_range(log, start, end),
                replace(settings, sites=inactive_sites),
            )
            inactive_sites = tuple(
                row.site for row in activity.filter("NOT active").collect()
            )
    return tuple(site for site in settings.sites if site not in inactive_sites)


def publish_documents(
    nested_params: DataFrame,
    active_site_ids: Sequence[str],
    store: ArtifactStore,
    version: str | int,
    settings: Settings = DEFAULTS,
    published_at: datetime | None = None,
) -> None:
    """Write each site's parameter file for the bidder: its campaigns if the site is active, otherwise ``[{}]``.

    ``version`` is either a label shared by all sites or a run number.
    """
    site_versions = [
        (
            site,
            (
                version
                if isinstance(version, str)
                else f"0.0.{version}-{site}-{settings.stage}"
            ),
        )
        for site in settings.sites
    ]
    releases = create_literal_df(
        nested_params.sparkSession, "site STRING, version STRING", site_versions
    )
    inactive_site_ids = [site for site in settings.sites if site not in active_site_ids]
    store.publish(
        settings.artifact_name,
        releases,
        artifacts.build_site_lines(nested_params, active_site_ids, inactive_site_ids),
        published_at,
    )


def import_folder(folder: str, warehouse: Warehouse) -> DataFrame:
    """Import a folder's ``<name>/site=<site>/version=<version>/*.json`` files using :func:`import_files`."""
    spark = warehouse.imported.spark
    return import_files(
        describe_files(
            spark, files.matching(spark, f"{folder}/*/site=*/version=*/*.json")
        ),
        warehouse,
    )


def import_files(file_metadata: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Import the array elements of externally written parameter files, given each ``file`` and its release key.

    A file that is not a single JSON array is recorded as rejected, and none of its content is imported. Files already
    seen with the same timestamp are skipped. Returns :func:`artifacts.build_import_report` for all imports to date.
    """
    table = warehouse.imported
    seen_files = table.read().select("file", "published_at").distinct()
    with scratch_folder(table.spark, "import") as folder:
        new_files = written_to(
            file_metadata.join(seen_files, seen_files.columns, "left_anti"),
            f"{folder}/new-files",
        )
        table.append(split_files(new_files, folder))
    return artifacts.build_import_report(table.read())


def promote(
    lines: DataFrame,
    store: ArtifactStore,
    source: str = DEFAULTS.artifact_name,
    target: str = PRODUCTION.artifact_name,
    stage: str = PRODUCTION.stage,
) -> DataFrame:
    """Publish the parseable ``lines`` of each site's latest ``source`` release as a new version of ``target``.

    The new files are read back and verified against the expected content. Returns the ``site``,
    ``source_version`` and new ``version`` of each promotion.
    """
    latest_releases = artifacts.get_latest_releases(
        lines.filter(F.col("artifact_name") == source)
    )
    used_versions = lines.select("site", "version").union(store.versions(target))
    versioned = latest_releases.join(
        artifacts.get_next_versions(used_versions, stage).withColumnRenamed(
            "version", "new_version"
        ),
        "site",
    )
    source_releases = materialize(versioned, "promotions")
    promotions = source_releases.selectExpr(
        "site", "version AS source_version", "new_version AS version"
    )
    source_lines = artifacts.parse_lines(
        lookup_join(lines, source_releases, RELEASE_KEY, "inner")
    ).filter("readable")
    store.publish(target, promotions, source_lines)

    target_lines = artifacts.parse_lines(
        store.lines(target).join(promotions.select("version"), "version")
    ).filter("readable")
    content_cols = ("campaign_id", "line_items")
    if not _have_same_rows(
        source_lines.select("new_version", *content_cols),
        target_lines.select("version", *content_cols),
    ):
        raise OSError(f"the promoted files of {target} differ from their source")
    return promotions


def roll_back(
    lines: DataFrame,
    store: ArtifactStore,
    settings: Settings = PRODUCTION,
    lifetime_hours: int = ARTIFACT_LIFETIME_HOURS,
) -> DataFrame:
    """Republish each site's latest release as a new version, restoring or dropping every invalid campaign.

    ``lines`` holds the previous releases, which are not modified. Returns one row per campaign, with the new
    ``version`` and the ``action`` and ``source_version`` from :func:`artifacts.get_latest_valid_campaigns`.
    """
    artifact_name = settings.artifact_name
    artifact_lines = lines.filter(F.col("artifact_name") == artifact_name)
    next_versions = artifacts.get_next_versions(
        lines.select("site", "version").union(store.versions(artifact_name)),
        settings.stage,
    )
    with (
        staged(
            next_versions.join(artifact_lines.select("site").distinct(), "site"),
            "versions",
        ) as releases,
        staged(
            artifacts.get_latest_valid_campaigns(artifact_lines, lifetime_hours),
            "campaigns",
        ) as campaigns,
    ):
        store.publish(artifact_name, releases, campaigns.filter("action != 'dropped'"))
        return materialize(
            lookup_join(campaigns.drop("body"), releases, ["site"]), "rollback"
        )


def _have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    weighted = left.withColumn("weight", F.lit(1)).union(
        right.withColumn("weight", F.lit(-1))
    )
    return (
        weighted.groupBy(*left.columns)
        .agg(F.sum("weight").alias("surplus"))
        .filter("surplus != 0")
        .isEmpty()
    )
