"""Streaming attribution of clicks to prints.

A stream-stream join would hold a day of prints in state, with all prints that share an id under one key, and pair them
with every click. Instead, each hour waits for its click window to close and then uses the skew-resistant batch lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import HOUR_SECONDS
from adtally.operators.attribution import attribute_nearby_clicks
from adtally.operators.events import select_prints_and_clicks
from adtally.schemas import CREATIVE_KEY_DDL
from adtally.sources.scratch import scratch_folder
from adtally.streaming.changes import (
    IS_DUE,
    aggregate_hourly_attributions,
    get_attribution_spans,
    compute_attribution_changes,
)
from adtally.streaming.hours import HourlyJob, BatchContext
from adtally.streaming.journal import CORRECTIONS, OUTPUT


@dataclass(frozen=True, kw_only=True)
class ClickWindowJob(HourlyJob):
    """An hourly job that also waits for the click window before closing an hour.

    Attributes:
        max_early: Maximum number of seconds a click may precede its print and still be attributed.
    """

    max_early: int = HOUR_SECONDS

    _entry_schema = f"id STRING, print_id STRING, user_id STRING, {CREATIVE_KEY_DDL}"

    def _results(self, attributions: DataFrame) -> DataFrame:
        """Convert weighted attributions to output rows, each with a ``ts`` within its hour."""
        return attributions

    @property
    def _wait(self) -> int:
        return super()._wait + self.settings.click_window + 1

    def _entries(self, stream: DataFrame) -> DataFrame:
        return select_prints_and_clicks(stream, self.settings)

    def _advance(self, context: BatchContext) -> None:
        closing_spans = (
            [(context.closed_before + 1, context.closed_now)]
            if context.closed_now > context.closed_before
            else []
        )
        if not closing_spans and not context.late_hours:
            return
        window_bounds = self.settings.click_window, self.max_early
        spans = get_attribution_spans(
            closing_spans + context.late_hours.get("print", []),
            context.late_hours.get("click", []),
            *window_bounds,
        )
        entries = context.marked(self._recall(**spans))
        was_closed = F.unix_seconds("ts") < (context.closed_before + 1) * HOUR_SECONDS
        with scratch_folder(self.spark, "verdicts") as folder:
            if context.late_hours:
                attributions = compute_attribution_changes(
                    entries, *window_bounds, folder
                )
            else:
                prints = entries.filter(f"kind = 'print' AND {IS_DUE}")
                clicks = entries.filter("kind = 'click'")
                attributions = attribute_nearby_clicks(
                    prints, clicks, *window_bounds, stored=True
                ).selectExpr("*", "1L AS weight")
            destination = F.when(was_closed, CORRECTIONS).otherwise(OUTPUT)
            self._publish(
                self._results(attributions).withColumn("destination", destination),
                context.batch_id,
            )


class Attribution(ClickWindowJob):
    """Appends each distinct print with its ``target``. A correction's ``weight`` inserts or retracts such a row."""

    _group_schema = f"id STRING, ts TIMESTAMP, {CREATIVE_KEY_DDL}, target INT"
    _counts = ("weight",)

    def output(self) -> DataFrame:
        """Return the published prints with their current attributions."""
        return super().output().filter("weight > 0").drop("weight")


class HourlyClicks(ClickWindowJob):
    """Appends hourly counts of prints and clicked prints for each creative."""

    _group_schema = f"window_start TIMESTAMP, {CREATIVE_KEY_DDL}"
    _counts = ("n_prints", "n_clicks")

    def _results(self, attributions: DataFrame) -> DataFrame:
        return (
            aggregate_hourly_attributions(attributions)
            .filter("n_prints != 0 OR n_clicks != 0")
            .selectExpr("*", "window_start AS ts")
        )
