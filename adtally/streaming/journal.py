"""Jobs that publish each result once and then emit signed corrections, so late data is never dropped.

Results go to the ``output`` table and later changes to the ``corrections`` table; both are append-only. To compute
the effect of a late row, each job stores its input rows in a journal partitioned by day.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Collection
from typing import ClassVar

from pyspark.sql import DataFrame

from adtally.functions.clock import HOUR_SECONDS
from adtally.functions.frames import sums
from adtally.functions.literals import or_predicate, in_predicate
from adtally.session import unsorted_writes
from adtally.sources import files
from adtally.sources.tables import Table
from adtally.streaming.job import StreamJob

OUTPUT, CORRECTIONS = "output", "corrections"

# An inclusive (first, last) range of hours since the epoch.
HourSpan = tuple[int, int]

WINDOW_START = f"timestamp_seconds(floor(unix_seconds(ts) / {HOUR_SECONDS}) * {HOUR_SECONDS}) AS window_start"


class JournalledJob(StreamJob):
    """Publishes groups with additive ``_counts``. Journal entries have ``kind``, ``ts`` and ``_entry_schema`` columns."""

    _entry_schema: ClassVar[str]
    _group_schema: ClassVar[str]
    _counts: ClassVar[tuple[str, ...]]
    _label_schema: ClassVar[tuple[str, ...]] = ()

    def output(self) -> DataFrame:
        """Return each published group's current totals: its initial counts plus its corrections."""
        published = self._published(OUTPUT, labelled=False).union(
            self._published(CORRECTIONS, labelled=False)
        )
        return published.groupBy(*published.drop(*self._counts).columns).agg(
            *sums(*self._counts)
        )

    def first_output(self) -> DataFrame:
        """Return one row per group, as originally published."""
        return self._published(OUTPUT)

    def corrections(self) -> DataFrame:
        """Return the signed changes that later rows made to the published counts."""
        return self._published(CORRECTIONS)

    def _record(self, entries: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to the journal and read it back with each entry's ``epoch_hour`` and earliest affected hour.

        Each batch overwrites its own journal partitions, so retries are idempotent.
        """
        lookback_expr = f"IF(kind = 'click', {self.settings.click_window + 1}, 0)"
        self._journal.overwrite_partitions(
            entries.selectExpr(
                "*",
                f"floor(unix_seconds(ts) / {HOUR_SECONDS}) AS epoch_hour",
                f"floor((unix_seconds(ts) - {lookback_expr}) / {HOUR_SECONDS}) AS first_hour",
                "floor(epoch_hour / 24) AS epoch_day",
                f"{batch_id} AS batch",
            )
        )
        return self._journal.read(batch=[batch_id])

    def _recall(self, **spans_by_kind: Collection[HourSpan]) -> DataFrame:
        """Read the entries in each kind's hour spans. Files are sorted by kind and hour, which enables data skipping."""
        stored_hours = [
            24 * day + hour
            for day in sorted(map(int, self._journal.top_partitions()))
            for hour in range(24)
        ]
        hours_by_kind = {
            kind: {
                hour
                for first, last in spans
                for hour in stored_hours[
                    bisect(stored_hours, first - 1) : bisect(stored_hours, last)
                ]
            }
            for kind, spans in spans_by_kind.items()
        }
        entries = self._journal.read(
            epoch_day={hour // 24 for hour in set().union(*hours_by_kind.values())}
        )
        return entries.filter(
            or_predicate(
                f"kind = '{kind}' AND {in_predicate('epoch_hour', hours_by_kind[kind])}"
                for kind in hours_by_kind
            )
        )

    def _recall_days(self, spans: Collection[HourSpan]) -> DataFrame:
        """Read all entries in the day partitions that overlap any of ``spans``."""
        days = map(int, self._journal.top_partitions())
        matching_days = [
            day
            for day in days
            if any(first // 24 <= day <= last // 24 for first, last in spans)
        ]
        return self._journal.read(epoch_day=matching_days)

    def _publish(self, df: DataFrame, batch_id: int) -> None:
        """Append each row to its ``destination`` table. A batch commits to each table once, by a directory rename."""
        with files.TemporaryFolder(
            self.spark, f"{self.folder}/staging", "batch"
        ) as staging:
            with unsorted_writes(self.spark, len((OUTPUT, CORRECTIONS))):
                df.write.partitionBy("destination").parquet(f"{staging}/rows")
            for partition_path in files.matching(
                self.spark, f"{staging}/rows/destination=*"
            ):
                target_path = f"{self.folder}/{partition_path.rpartition('=')[2]}/batch={batch_id}"
                if not files.exists(self.spark, target_path):
                    files.move(self.spark, partition_path, target_path)

    def _published(self, name: str, labelled: bool = True) -> DataFrame:
        columns = self._group_schema, *(f"{column} BIGINT" for column in self._counts)
        labels = self._label_schema if labelled else ()
        return Table(
            self.spark, f"{self.folder}/{name}", ", ".join([*columns, *labels])
        ).read()

    @property
    def _journal(self) -> Table:
        time_columns = (
            "ts TIMESTAMP, epoch_hour BIGINT, first_hour BIGINT, epoch_day BIGINT"
        )
        schema = f"kind STRING, {self._entry_schema}, {time_columns}, batch BIGINT"
        return Table(
            self.spark,
            f"{self.folder}/journal",
            schema,
            ("epoch_day", "batch"),
            ("kind", "epoch_hour"),
        )
