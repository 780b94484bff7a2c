"""Table repair and maintenance jobs. Only affected partitions are rewritten, and an interruption loses no data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import HOUR_SECONDS
from adtally.functions.literals import in_predicate
from adtally.operators import corrections, marks
from adtally.operators.facts import campaign_strategies
from adtally.operators.serving import ARTIFACT_LIFETIME_HOURS
from adtally.settings import SITES
from adtally.sources.scratch import materialize
from adtally.sources.tables import Table, build_scope_predicate
from adtally.sources.warehouse import Warehouse


def deduplicate_hourly_facts(warehouse: Warehouse) -> None:
    """Remove duplicates caused by overlapping appends, keeping one row per key."""
    facts = warehouse.facts
    facts.recover()
    scope = facts.scope_holding(corrections.find_duplicate_hours(facts.read()))
    facts.rewrite(corrections.deduplicate_hours(facts.read(scope)), scope)


def restate_strategy(warehouse: Warehouse, campaigns: DataFrame) -> None:
    """Update the stored facts with each campaign's current strategy, if it has one."""
    facts = warehouse.facts
    facts.recover()
    strategies = campaign_strategies(campaigns)
    scope = facts.scope_holding(
        corrections.with_current_strategy(facts.read(), strategies).filter("changed")
    )
    facts.rewrite(
        corrections.with_current_strategy(facts.read(scope), strategies), scope
    )


def rewind_open_hour(warehouse: Warehouse, sites: Sequence[str] = SITES) -> None:
    """Delete each site's latest watermark and latest hour of facts, so that the next run reprocesses that hour.

    Not idempotent: each call rewinds one more hour. The watermark is deleted first, because a watermark that
    lags the facts only causes extra reprocessing.
    """
    warehouse.facts.recover()
    warehouse.marks.delete_where(
        "array_contains(latest, array(site, ds_hour))",
        latest=lambda df: _collect_rows_as_list(
            marks.get_latest_watermarks(df.filter(in_predicate("site", sites))).dropna()
        ),
    )
    warehouse.facts.delete_where(
        "array_contains(newest, array(site, concat(ds, 'T', hour)))",
        build_scope_predicate(_find_latest_days(warehouse.facts, sites)),
        newest=lambda df: _collect_rows_as_list(marks.get_latest_hours(df, sites)),
    )


def expire_releases(
    artifact_lines: Table, now: datetime, lifetime_hours: int = ARTIFACT_LIFETIME_HOURS
) -> None:
    """Delete artifact lines published at least ``lifetime_hours`` before the latest publication as of ``now``.

    Using that cutoff means a pause in publishing never empties the table, future-dated lines neither expire nor
    cause others to expire, and the operation is idempotent.
    """
    if lifetime_hours < 1 or now.tzinfo is None:
        raise ValueError(
            "lifetime_hours must be positive, and now must have a time zone"
        )
    artifact_lines.delete_where(
        f"unix_micros(published_at) <= unix_micros(latest) - {lifetime_hours * HOUR_SECONDS} * 1000000L",
        latest=lambda df: df.filter(F.col("published_at") <= now).agg(
            F.max("published_at")
        ),
    )


def repair_marks(
    warehouse: Warehouse, hourly_facts: DataFrame, sites: Sequence[str] = SITES
) -> DataFrame:
    """Reconcile the stored watermarks with ``hourly_facts`` and return them with their ``origin``.

    Watermarks for sites not in ``sites`` are dropped.
    """
    warehouse.marks.recover()
    repaired = materialize(
        marks.repair_marks(warehouse.marks.read(), hourly_facts, sites),
        "repaired-marks",
    )
    warehouse.marks.rewrite(repaired)
    return repaired


def _find_latest_days(facts: Table, sites: Sequence[str]) -> dict[str, date]:
    """Find each site's latest date with a valid hour, scanning partitions newest first in batches of doubling size."""
    partitions_by_site = (
        facts.partitions(site=sites).filter("ds IS NOT NULL").groupBy("site")
    )
    pending = dict(
        partitions_by_site.agg(F.sort_array(F.collect_list("ds"), asc=False)).collect()
    )
    latest_days, step = {}, 1
    while pending:
        batch = facts.read(
            build_scope_predicate(
                {site: days[:step][-1] for site, days in pending.items()}
            )
        )
        latest_days |= {
            site: date.fromisoformat(ds_hour[:10])
            for site, ds_hour in marks.get_latest_hours(batch, sites).collect()
        }
        pending = {
            site: days[step:]
            for site, days in pending.items()
            if site not in latest_days and days[step:]
        }
        step *= 2
    return latest_days


def _collect_rows_as_list(df: DataFrame) -> DataFrame:
    """Aggregate a small DataFrame (one row per site) into a single array containing one array per row."""
    return df.agg(F.collect_list(F.array(*df.columns)))
