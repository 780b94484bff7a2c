"""Hourly fact ingestion from the log: an initial backfill, then incremental loads from each site's watermark."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from adtally.functions.frames import filter_date_range
from adtally.operators import marks
from adtally.operators.events import select_clicks, select_conversions, select_prints
from adtally.operators.facts import aggregate_hourly_clicks, hourly_facts
from adtally.settings import DEFAULTS, Settings
from adtally.sources.scratch import staged
from adtally.sources.tables import Table, build_scope_predicate
from adtally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionJob:
    """Keeps a fact table and its watermarks up to date. Without ``campaigns``, it counts only prints and clicks.

    Whole days are recomputed and overwritten, never appended to, and watermarks are written after the facts.
    A run interrupted at any point can therefore be recovered by rerunning it.
    """

    facts: Table
    marks: Table
    campaigns: DataFrame | None
    settings: Settings = DEFAULTS

    def backfill(self, log: DataFrame, start: date | None = None) -> dict[str, int]:
        """Overwrite the facts using the log from ``start`` onward, and set each site's watermark to its open hour.

        The open (latest) hour is excluded from the facts. Returns the number of prints available per site.
        """
        self._recover()
        log = filter_date_range(log, start, None)
        with staged(self._count(log, log), "backfill") as hourly_facts:
            prints_by_site = dict.fromkeys(self.settings.sites, 0) | dict(
                hourly_facts.groupBy("site").sum("n_prints").collect()
            )
            logger.info(
                "Backfilling %s with these prints per site: %s",
                self.facts.path,
                prints_by_site,
            )
            self.facts.write(marks.exclude_open_hour(hourly_facts, self.settings.sites))
            self.marks.write(marks.get_latest_hours(hourly_facts, self.settings.sites))
        return prints_by_site

    def increment(
        self, log: DataFrame, today: date, earlier_clicks: bool = False
    ) -> None:
        """Update the facts incrementally and record watermarks for the new hours."""
        self.record_marks(self.update_facts(log, today, earlier_clicks))

    def update_facts(
        self, log: DataFrame, today: date, earlier_clicks: bool = False
    ) -> str:
        """Recompute each site's facts from its restart date onward and return the overwritten partitions' predicate.

        Only those days of the log are read. A print that arrives days late can have a click logged
        before the restart date; set ``earlier_clicks`` to scan all of ``log`` for such clicks.
        """
        self._recover()
        restart_points = marks.resolve_watermarks(
            self.marks.read(), today, self.settings
        )
        scope = build_scope_predicate(
            {row.site: row.start_ds for row in restart_points.collect()}
        )
        logger.info("Recomputing %s where %s", self.facts.path, scope)
        recent_log = log.filter(scope)
        with staged(
            self._count(recent_log, log if earlier_clicks else recent_log), "increment"
        ) as hourly_facts:
            self.facts.replace(
                marks.exclude_open_hour(hourly_facts, self.settings.sites), scope
            )
        return scope

    def record_marks(self, scope: str) -> None:
        """Append watermarks for the stored hours in ``scope`` that are after their site's latest watermark."""
        self.marks.append(
            marks.get_unrecorded_hours(
                self.marks.read(), self.facts.read(scope), self.settings.sites
            )
        )

    def _count(self, log: DataFrame, click_log: DataFrame) -> DataFrame:
        prints = select_prints(log, self.settings)
        clicks = select_clicks(click_log, self.settings)
        if self.campaigns is None:
            return aggregate_hourly_clicks(prints, clicks, self.settings.click_window)
        conversions = select_conversions(log, self.settings)
        return hourly_facts(
            prints, clicks, conversions, self.campaigns, self.settings.click_window
        )

    def _recover(self) -> None:
        self.facts.recover()
        self.marks.recover()


def set_up_click_history(
    log: DataFrame,
    warehouse: Warehouse,
    today: date,
    start: date | None = None,
    settings: Settings = DEFAULTS,
) -> dict[str, int]:
    """Backfill the clicks-only facts, then ingest data that arrived meanwhile. Returns the print count per site."""
    log = filter_date_range(log, start, None)
    job = IngestionJob(warehouse.click_facts, warehouse.click_marks, None, settings)
    prints_by_site = job.backfill(log)
    job.increment(log, today, earlier_clicks=True)
    return prints_by_site
