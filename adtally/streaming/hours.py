"""Jobs that publish each hour once the stream's event time has passed it."""

from __future__ import annotations

import logging
from abc import abstractmethod
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.streaming.journal import JournalledJob, HourSpan
from adtally.streaming.progress import Progress

logger = logging.getLogger(__name__)

# In epoch seconds: well beyond the maximum log timestamp (year 9999) plus any allowed lateness.
_MAX_TIME = 10**12


class BatchContext(NamedTuple):
    """A micro-batch, the last closed hour before and after it, and the hours of its late rows by event kind."""

    batch_id: int
    entries: DataFrame
    closed_before: int
    closed_now: int
    late_hours: dict[str, list[HourSpan]]

    def marked(self, entries: DataFrame) -> DataFrame:
        """Add the columns required by :mod:`~adtally.streaming.changes` to journal entries."""
        closed_hour_exprs = (
            f"{self.closed_before}L AS closed_before",
            f"{self.closed_now}L AS closed_now",
        )
        return entries.selectExpr(
            "*", f"batch = {self.batch_id} AS is_new", *closed_hour_exprs
        )


@dataclass(frozen=True, kw_only=True)
class HourlyJob(JournalledJob):
    """A job with hourly results. Its thresholds only determine which rows become corrections, never the totals.

    Attributes:
        lateness: How long an hour stays open for late-arriving rows.
        max_jump: How far a row's timestamp may be ahead of the stream and still close hours. For batches that span
            more than this, hours close up to two batches later.
    """

    lateness: timedelta = timedelta(hours=1)
    max_jump: timedelta = timedelta(hours=3)

    def tick(self, now: datetime) -> None:
        """Advance event time to ``now`` on an idle stream."""
        self._write_tick(int(now.timestamp()))

    def close(self) -> None:
        """Signal the end of the stream, so the next run flushes all open hours."""
        self._write_tick(_MAX_TIME)

    def late_rows(self) -> int:
        """Return how many rows arrived after an hour they affect had closed. All are counted in :meth:`output`."""
        return Progress(**self._latest_note()).n_late

    @abstractmethod
    def _entries(self, stream: DataFrame) -> DataFrame:
        """Select the rows to write to the journal, with ``kind`` and ``ts`` columns."""

    @abstractmethod
    def _advance(self, context: BatchContext) -> None:
        """Publish the hours closed by a batch and the corrections caused by its late rows."""

    @property
    def _wait(self) -> int:
        """Delay in seconds between the end of an hour and when it closes."""
        return ceil(self.lateness.total_seconds())

    def _prepare(self, stream: DataFrame) -> DataFrame:
        ticks = self._ticks().selectExpr(
            "'tick' AS kind", "timestamp_seconds(tick) AS ts"
        )
        return self._entries(stream).unionByName(ticks, allowMissingColumns=True)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if self._note(batch_id):
            return
        entries = self._record(batch, batch_id)
        previous_progress = Progress(**self._note(batch_id - 1))
        is_late = f"kind != 'tick' AND first_hour <= {previous_progress.closed_until}"
        hourly_stats = entries.groupBy(
            F.expr("kind = 'tick' AS is_tick"), "epoch_hour"
        ).agg(
            F.expr("max(unix_seconds(ts)) AS second"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({is_late}) AS n_late"),
            F.expr(f"collect_set(kind) FILTER (WHERE {is_late}) AS late_kinds"),
        )
        # Safe to collect: the row count is bounded by the number of distinct hours.
        hourly_stats = hourly_stats.collect()
        row_counts = {row.second: row.n_rows for row in hourly_stats if not row.is_tick}
        ticks = [row.second for row in hourly_stats if row.is_tick]
        progress = previous_progress.after(
            row_counts, ticks, self._wait, int(self.max_jump.total_seconds())
        )
        late_hours: dict[str, list[HourSpan]] = {}
        for row in hourly_stats:
            for kind in row.late_kinds:
                late_hours.setdefault(kind, []).append((row.epoch_hour, row.epoch_hour))
        self._advance(
            BatchContext(
                batch_id,
                entries,
                previous_progress.closed_until,
                progress.closed_until,
                late_hours,
            )
        )
        if n_late := sum(row.n_late for row in hourly_stats):
            logger.warning("%s took in %d late rows", self.folder, n_late)
        self._leave_note(
            batch_id,
            asdict(replace(progress, n_late=previous_progress.n_late + n_late)),
        )
