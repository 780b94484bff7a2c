"""Incrementally update facts so they match a full backfill, even with late or out-of-order events.

New input is detected by file arrival: a manifest lists the log files already ingested for each site. Their cleaned
events are appended to a narrow events table and to two indexes keyed by print id: the days of each print, and each
user's first click on it. Each run can therefore recompute only the affected days, without scanning other history.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally import schemas
from adtally.functions.frames import lookup_join
from adtally.functions.literals import or_predicate, literal, in_predicate
from adtally.jobs.ingestion import IngestionJob
from adtally.operators import marks
from adtally.operators.attribution import get_delay_limit_ms
from adtally.operators.events import select_events
from adtally.operators.facts import hourly_facts
from adtally.session import run_concurrently, small_tasks
from adtally.settings import DEFAULTS, Settings
from adtally.sources.inputs import list_files, read_files
from adtally.sources.scratch import staged
from adtally.sources.tables import build_scope_predicate
from adtally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_DaysBySite = Mapping[str, Sequence[date]]


@dataclass(frozen=True)
class RevisionJob:
    """Incrementally updates a warehouse's facts. The first run has no manifest, so it ingests the entire log.

    Missing indexes are rebuilt from the events table.
    """

    warehouse: Warehouse
    campaigns: DataFrame
    settings: Settings = DEFAULTS

    def catch_up(self, log_path: str) -> None:
        """Run one scheduled update: ingest new or modified log files, then record watermarks for the stored hours.

        If a run is interrupted between the two steps, the next run completes it without rereading those files.
        """
        self._record_marks(only_if_behind=not self.take_in(log_path))

    def take_in(self, log_path: str) -> bool:
        """Update the facts from new or modified log files, and return whether any were found.

        Files count as new until the manifest is written in the last step, so an interrupted run is safe to retry.
        """
        spark = self.campaigns.sparkSession
        manifest = self.warehouse.log_files
        site_files = list_files(spark, log_path).withColumn(
            "site", F.explode(F.lit(list(self.settings.sites)))
        )
        with staged(site_files.subtract(manifest.read()), "arrivals") as new_files:
            if paths := [
                row.path for row in new_files.select("path").distinct().collect()
            ]:
                logger.info("Taking in %d files of %s", len(paths), log_path)
                self.update_facts(read_files(spark, log_path, paths, schemas.AD_LOG))
                manifest.append(new_files)
        return bool(paths)

    def update_facts(self, log: DataFrame) -> None:
        """Ingest the events in ``log`` that are not yet in the events table, regardless of their date partition."""
        log_events = select_events(log, self.settings)
        existing_events = self.warehouse.events.read(
            ds=[row.ds for row in log.select("ds").distinct().collect()]
        )
        join_keys = (*(column for column in log_events.columns if column != "id"), "id")
        self.absorb(
            lookup_join(log_events, existing_events, join_keys, "left_anti"),
            hold_back=True,
        )

    def absorb(self, events: DataFrame, hold_back: bool) -> None:
        """Update the facts from new cleaned events, excluding each site's latest hour if ``hold_back`` is set.

        The events table is written last and duplicate index rows are harmless, so an interrupted run is safe to retry.
        """
        warehouse = self.warehouse
        spark = self.warehouse.facts.spark
        warehouse.facts.recover()
        if warehouse.events.exists() and not (
            warehouse.print_days.exists() and warehouse.first_clicks.exists()
        ):
            run_concurrently(spark, *self._index_steps(warehouse.events.read()))
        with small_tasks(spark), staged(events, "events", spark) as new_events:
            if new_events.isEmpty():
                return
            prints = new_events.filter("kind = 'print'")
            clicks = new_events.filter("kind = 'click'")
            window_start_sql = (
                f"unix_millis(ts) - {get_delay_limit_ms(self.settings.click_window)}"
            )
            affected_days = self._affected(
                new_events,
                warehouse.print_days.matching(clicks, since_ms=window_start_sql),
                hold_back,
            )
            logger.info(
                "Revising %d partitions of %s",
                sum(map(len, affected_days.values())),
                warehouse.facts.path,
            )
            facts = self._recount(new_events, affected_days, hold_back)
            run_concurrently(
                spark,
                lambda: warehouse.facts.overwrite_partitions(facts),
                *self._index_steps(new_events),
            )
            if hold_back:
                warehouse.newest_days.append(
                    prints.groupBy("site").agg(F.max("ds").alias("ds"))
                )
            warehouse.events.append(new_events)

    def _index_steps(self, events: DataFrame) -> list[Callable[[], None]]:
        key_cols = "site", "print_id", "ds"
        # Print ids are almost always unique, so deduplicating prints would cost two shuffles for no benefit.
        prints = events.filter("kind = 'print'").select(*key_cols, "ts")
        clicks = (
            events.filter("kind = 'click'")
            .groupBy(*key_cols, "user_id")
            .agg(F.min("ts").alias("ts"))
        )
        return [
            lambda: self.warehouse.print_days.append(prints),
            lambda: self.warehouse.first_clicks.append(clicks),
        ]

    def _affected(
        self, new_events: DataFrame, clicked_prints: DataFrame, hold_back: bool
    ) -> _DaysBySite:
        """Return each site's days with new prints or conversions, newly clicked prints, or a held-back hour."""
        partitions = (
            new_events.filter("kind != 'click'")
            .select("site", "ds")
            .union(clicked_prints.select("site", "ds"))
        )
        if hold_back:
            latest_days = (
                self.warehouse.newest_days.read().groupBy("site").agg(F.max("ds"))
            )
            partitions = partitions.union(
                latest_days.join(
                    new_events.select("site").distinct(), "site", "left_semi"
                )
            )
        return dict(
            partitions.distinct().groupBy("site").agg(F.collect_list("ds")).collect()
        )

    def _recount(
        self, new_events: DataFrame, days: _DaysBySite, hold_back: bool
    ) -> DataFrame:
        existing_events = self.warehouse.events.read(
            kind=["print", "conversion"], ds=set().union(*days.values())
        )
        partition_filter = or_predicate(
            f"site = {literal(site)} AND {in_predicate('ds', days[site])}"
            for site in days
        )
        events = existing_events.unionByName(new_events).filter(partition_filter)
        prints = events.filter("kind = 'print'")
        earlier_clicks = self.warehouse.first_clicks.matching(prints)
        return hourly_facts(
            (
                marks.exclude_open_hour(prints, self.settings.sites)
                if hold_back
                else prints
            ),
            earlier_clicks.union(
                new_events.filter("kind = 'click'").select(earlier_clicks.columns)
            ),
            events.filter("kind = 'conversion'"),
            self.campaigns,
            self.settings.click_window,
            stored=True,
        )

    def _record_marks(self, only_if_behind: bool) -> None:
        facts = self.warehouse.facts
        watermarks = self.warehouse.marks
        sites = self.settings.sites
        watermarks.recover()
        latest = marks.get_latest_watermarks(
            watermarks.read().filter(in_predicate("site", sites))
        ).collect()
        start_dates = dict.fromkeys(sites) | {
            site: date.fromisoformat(watermark[:10])
            for site, watermark in latest
            if watermark
        }
        scope = build_scope_predicate(start_dates)
        if not (
            only_if_behind
            and marks.get_unrecorded_hours(
                watermarks.read(), facts.read(scope), sites
            ).isEmpty()
        ):
            IngestionJob(facts, watermarks, self.campaigns, self.settings).record_marks(
                scope
            )
