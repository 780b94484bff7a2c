"""Plans that backfill, update and repair the stored log, the hourly facts and their watermarks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.clock import hour_number
from adtally.functions.frames import filter_date_range, lookup_join, sums
from adtally.jobs import maintenance
from adtally.jobs.ingestion import IngestionJob, set_up_click_history
from adtally.jobs.revision import RevisionJob
from adtally.operators import events, facts, marks, rollups
from adtally.plans.common import LOG_TODAY, create_scratch_warehouse
from adtally.settings import DEFAULTS, Settings
from adtally.sources.compaction import compact
from adtally.sources.deliveries import deliver_by_day
from adtally.sources.inputs import read_input, read_log
from adtally.sources.scratch import scratch_folder, written_to

# Dates of the simulated scheduled runs that precede the run over the full log.
RUN_DAYS = (date(2024, 3, 2), date(2024, 3, 6))


def backfill_hourly_facts(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the fact table and its watermarks from the log, and return the table. The latest hour is excluded."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    job = IngestionJob(
        warehouse.facts,
        warehouse.marks,
        read_input(spark, data_dir, "campaigns"),
        settings,
    )
    job.backfill(read_log(spark, data_dir), start)
    return warehouse.facts.read()


def backfill_click_history(
    spark: SparkSession,
    data_dir: str,
    today: date = LOG_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the clicks-only history from the log, and return its totals per creative."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    set_up_click_history(read_log(spark, data_dir), warehouse, today, settings=settings)
    return rollups.aggregate_creative_totals(warehouse.click_facts.read())


def backfill_daily_fast(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count daily prints and clicks per creative, skipping the attribution join to keep long date ranges cheap."""
    return facts.aggregate_daily_counts_fast(
        filter_date_range(read_log(spark, data_dir), start, end), settings
    )


def ingest_hourly_increment(
    spark: SparkSession,
    data_dir: str,
    today: date = LOG_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load facts incrementally from each site's watermark, and return the full table."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "hourly_counts", "ingest_marks"
    )
    job = IngestionJob(
        warehouse.facts,
        warehouse.marks,
        read_input(spark, data_dir, "campaigns"),
        settings,
    )
    job.increment(read_log(spark, data_dir), today)
    return warehouse.facts.read()


def ingest_runs_with_restart(
    spark: SparkSession,
    data_dir: str,
    run_days: Sequence[date] = RUN_DAYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Simulate scheduled runs with a failure, and return the final facts, which must match a backfill.

    Each run in ``run_days`` reads the log partitions before that date. The last of these stops before committing
    its watermarks and is restarted. One more run then reads the full log, and a final run finds no new data.
    """
    job = RevisionJob(
        create_scratch_warehouse(spark, data_dir),
        read_input(spark, data_dir, "campaigns"),
        settings,
    )
    with scratch_folder(spark, "landing") as landing_dir:
        for run_number, _ in enumerate(
            deliver_by_day(read_log(spark, data_dir), run_days, landing_dir), start=1
        ):
            if run_number == len(run_days):
                job.take_in(landing_dir)
            job.catch_up(landing_dir)
        job.catch_up(landing_dir)
    return job.warehouse.facts.read()


def resolve_marks(
    spark: SparkSession,
    data_dir: str,
    today: date = LOG_TODAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the hour from which each site's ingestion resumes, and the first day to recompute."""
    return marks.resolve_watermarks(
        read_input(spark, data_dir, "ingest_marks"), today, settings
    )


def advance_marks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stored hours after each site's latest watermark, which the next run would record."""
    watermarks = read_input(spark, data_dir, "ingest_marks")
    hourly = read_input(spark, data_dir, "hourly_counts")
    return marks.get_unrecorded_hours(watermarks, hourly, settings.sites)


def rebuild_marks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive one watermark per site from the facts alone, to recover a lost watermark table."""
    return marks.get_latest_hours(
        read_input(spark, data_dir, "hourly_counts"), settings.sites
    )


def repair_marks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the stored watermarks with the facts, and return them labeled as kept or added."""
    warehouse = create_scratch_warehouse(spark, data_dir, "ingest_marks")
    return maintenance.repair_marks(
        warehouse, read_input(spark, data_dir, "hourly_counts"), settings.sites
    )


def rewind_open_hour(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Delete each site's latest hour and watermark, and summarize the remaining facts per site and day."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "hourly_counts", "ingest_marks"
    )
    maintenance.rewind_open_hour(warehouse, settings.sites)
    last_hour = F.max(F.when(F.isnotnull(hour_number()), F.col("hour"))).alias(
        "last_hour"
    )
    daily = (
        warehouse.facts.read()
        .groupBy("site", "ds")
        .agg(F.expr("count(*) AS n_rows"), *sums("n_prints"), last_hour)
    )
    return daily.join(
        marks.get_latest_watermarks(warehouse.marks.read()), "site", "left"
    )


def repair_repeated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored hourly facts, and return the full table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "hourly_counts")
    maintenance.deduplicate_hourly_facts(warehouse)
    return warehouse.facts.read()


def restate_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the campaigns' current strategies into the stored facts, and return the full table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "hourly_counts")
    maintenance.restate_strategy(warehouse, read_input(spark, data_dir, "campaigns"))
    return warehouse.facts.read()


def compact_log_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append the log in four six-hour batches, compact it, and return size statistics per day and site.

    Rows without a parseable timestamp are appended as a fifth batch.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    keys = ("ds", "site")
    timestamped_log = events.with_event_time(
        read_log(spark, data_dir), settings.utc_offset_hours
    )
    for hour_bucket in (0, 1, 2, 3, None):
        warehouse.log.append(
            timestamped_log.filter(F.expr("int(hour) DIV 6").eqNullSafe(hour_bucket))
        )

    def aggregate_partitions(*metrics: str) -> DataFrame:
        return (
            warehouse.log.read()
            .withColumn("file", F.input_file_name())
            .groupBy(*keys)
            .agg(*map(F.expr, metrics))
        )

    before = written_to(
        aggregate_partitions("count(DISTINCT file) AS files_before"),
        f"{warehouse.root}/files_before",
    )
    compact(warehouse.log)
    after = aggregate_partitions(
        "count(*) AS n_rows",
        "count(DISTINCT id) AS n_events",
        "coalesce(sum(octet_length(event_data)), 0) AS payload_bytes",
        "count(DISTINCT file) AS files_after",
    )
    return lookup_join(after, before, keys).selectExpr(
        "* EXCEPT (files_after)", "files_after"
    )
