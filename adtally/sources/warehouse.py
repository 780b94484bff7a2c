"""Warehouse tables managed by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from adtally import schemas
from adtally.sources.artifacts import ArtifactStore
from adtally.sources.index import KeyIndex
from adtally.sources.tables import ReleaseTable, SiteTable, Table


class Warehouse:
    """Job-managed tables under a single root directory.

    Table names match those of the input tables, so the root can also serve as the data directory for any report.

    Attributes:
        log: The raw log, partitioned by day and site.
        facts, marks: The hourly facts and their per-hour completion markers.
        click_facts, click_marks: Facts and completion markers for the legacy clicks-only history.
        events: The ledger of clean events used to revise facts.
        print_days, first_clicks: Indexes on the ledger, keyed by print id.
        log_files, newest_days: The log files ingested into the ledger, and the latest print date per site and run.
        sound_facts, quarantine: The facts that pass and fail input validation, respectively.
        audit: The results of past data quality runs.
        trees: The bidder's parameter trees as JSON Lines, partitioned by site.
        artifacts: The files published for the bidder.
        artifact_lines: The published files as a table, used by the release reports.
        imported: Records imported from other writers' files, and the files that were rejected.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        def table_path(name: str) -> str:
            return f"{root}/{name}.parquet"

        self.root = root
        self.log = SiteTable(
            spark, table_path("ad_log"), schemas.AD_LOG, sort_by=("event", "path")
        )
        self.facts = SiteTable(
            spark, table_path("hourly_counts"), schemas.HOURLY_COUNTS
        )
        self.marks = Table(spark, table_path("ingest_marks"), schemas.INGEST_MARKS)
        self.click_facts = SiteTable(
            spark, table_path("hourly_clicks"), schemas.HOURLY_CLICKS
        )
        self.click_marks = Table(spark, table_path("click_marks"), schemas.INGEST_MARKS)
        self.events = Table(
            spark,
            table_path("clean_events"),
            schemas.EVENTS,
            partition_by=("kind", "ds"),
            sort_by=("site",),
        )
        index_schema = "site STRING, print_id STRING, ds DATE, ts TIMESTAMP"
        index_key = ("site", "print_id")
        self.print_days = KeyIndex(
            spark, f"{root}/print_index", index_schema, index_key
        )
        # A click counts no matter how long it precedes its print, so lookups in this index cover all days. Click volume
        # is low enough to allow the large merges that keep the segment count logarithmic.
        self.first_clicks = KeyIndex(
            spark,
            f"{root}/click_index",
            f"{index_schema}, user_id STRING",
            index_key,
            max_appends=8**6,
            overview_days=8,
        )
        self.log_files = Table(
            spark,
            table_path("log_files"),
            "path STRING, length BIGINT, modified TIMESTAMP, site STRING",
        )
        self.newest_days = Table(
            spark, table_path("newest_days"), "site STRING, ds DATE"
        )
        self.sound_facts = SiteTable(
            spark, table_path("sound_counts"), schemas.HOURLY_COUNTS
        )
        self.quarantine = Table(
            spark,
            table_path("quarantine"),
            f"{schemas.HOURLY_COUNTS}, reasons ARRAY<STRING>",
        )
        self.audit = Table(spark, table_path("quality_audit"), schemas.QUALITY_AUDIT)
        self.trees = SiteTable(
            spark,
            f"{root}/parameter_trees",
            f"site STRING, {schemas.CAMPAIGN_TREE}",
            ("site",),
            file_format="json",
        )
        self.artifacts = ArtifactStore(spark, f"{root}/artifacts")
        self.artifact_lines = ReleaseTable(
            spark, table_path("artifact_lines"), schemas.ARTIFACT_LINES
        )
        self.imported = Table(
            spark,
            table_path("imported_lines"),
            f"{schemas.ARTIFACT_LINES}, file STRING, accepted BOOLEAN",
        )
