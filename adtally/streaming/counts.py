"""Hourly counts that are published early and corrected as late data arrives."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import HOUR_SECONDS
from adtally.functions.frames import prefilter_by_keys, sums
from adtally.operators.events import select_events
from adtally.schemas import COUNTS, CREATIVE_KEY_DDL, CREATIVE_KEY
from adtally.sources.scratch import scratch_folder
from adtally.streaming.changes import (
    IS_LATE,
    WAS_PUBLISHED,
    get_attribution_spans,
    compute_conversion_changes,
    build_signed_attributions,
)
from adtally.streaming.journal import CORRECTIONS, OUTPUT, WINDOW_START, JournalledJob

_GROUP_KEY = ("window_start", *CREATIVE_KEY)

# Sentinel earlier than the hour of any valid timestamp.
_MIN_EPOCH_HOUR = -(10**9)


@dataclass(frozen=True, kw_only=True)
class CorrectedCounts(JournalledJob):
    """Publishes hourly print, clicked print and order counts per creative, keeping only each site's latest hour open.

    Every group is written to the output exactly once, even if its first row arrives long after its hour. Most clicks
    then follow as corrections. Each published row has the latest ``ds`` of its batch in the ``delivery`` column.

    Attributes:
        max_early: Maximum number of seconds a click may precede its print and still be attributed.
    """

    max_early: int = HOUR_SECONDS

    _entry_schema = f"id STRING, ds DATE, print_id STRING, user_id STRING, order_id STRING, {CREATIVE_KEY_DDL}"
    _group_schema = f"window_start TIMESTAMP, {CREATIVE_KEY_DDL}"
    _counts = COUNTS
    _label_schema = ("delivery DATE",)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return select_events(stream, self.settings)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if self._note(batch_id):
            return
        # Safe to collect: the row count is bounded by the number of sites and distinct hours.
        by_hour = self._record(batch, batch_id).groupBy("site", "kind", "epoch_hour")
        batch_hours = by_hour.agg(F.max("ds").alias("ds")).collect()
        previous_open_hours = self._note(batch_id - 1).get("held_back", {})
        open_hours = dict(previous_open_hours)
        for site, kind, hour, _ in batch_hours:
            if kind != "click":
                open_hours[site] = max(hour, open_hours.get(site, _MIN_EPOCH_HOUR))
        if batch_hours:
            window_bounds = self.settings.click_window, self.max_early
            affected_spans = [
                (hour, hour)
                for site, hour in previous_open_hours.items()
                if hour < open_hours[site]
            ]
            affected_spans += [
                (hour, hour) for _, kind, hour, _ in batch_hours if kind != "click"
            ]
            spans = get_attribution_spans(
                affected_spans,
                [(hour, hour) for _, kind, hour, _ in batch_hours if kind == "click"],
                *window_bounds,
            )
            closed_hour_columns = {
                "closed_before": _get_last_closed_hour(previous_open_hours),
                "closed_now": _get_last_closed_hour(open_hours),
            }
            entries = self._recall_days(spans["click"]).withColumns(closed_hour_columns)
            entries = entries.withColumn("is_new", F.col("batch") == batch_id)
            delivery_date = F.lit(max(row.ds for row in batch_hours))
            with scratch_folder(self.spark, "verdicts") as folder:
                changes = _route_changes(
                    entries, build_signed_attributions(entries, *window_bounds, folder)
                )
                self._publish(changes.withColumn("delivery", delivery_date), batch_id)
        self._leave_note(batch_id, {"held_back": open_hours})


def _get_last_closed_hour(open_hours: Mapping[str, int]) -> Column:
    by_site = (
        F.when(F.col("site") == site, hour - 1) for site, hour in open_hours.items()
    )
    return F.coalesce(*by_site, F.lit(_MIN_EPOCH_HOUR))


def _route_changes(entries: DataFrame, attributions: DataFrame) -> DataFrame:
    """Aggregate changes per group, routing unpublished groups to the output and the rest to corrections.

    A reattributed print implies its group was already published, so only late prints and orders need a journal lookup.
    """
    delta_exprs = (
        "sign AS n_prints",
        "sign * target AS n_clicks",
        "IF(sign < 0, true, NULL) AS published",
    )
    changes = attributions.selectExpr(WINDOW_START, *CREATIVE_KEY, *delta_exprs)
    changes = changes.unionByName(
        compute_conversion_changes(entries), allowMissingColumns=True
    )
    prints_and_orders = entries.filter("kind != 'click'")
    published = prefilter_by_keys(
        prints_and_orders.filter(WAS_PUBLISHED),
        prints_and_orders.filter(IS_LATE),
        ("epoch_hour", *CREATIVE_KEY),
    )
    published = published.selectExpr(WINDOW_START, *CREATIVE_KEY, "true AS published")
    return (
        changes.unionByName(published, allowMissingColumns=True)
        .groupBy(*_GROUP_KEY)
        .agg(
            *sums(*COUNTS),
            F.expr(
                f"IF(count(published) = 0, '{OUTPUT}', '{CORRECTIONS}') AS destination"
            ),
        )
        .filter(
            " OR ".join(
                [f"destination = '{OUTPUT}'", *(f"{column} != 0" for column in COUNTS)]
            )
        )
    )
