"""Event-time window aggregations backed by Spark's streaming state.

Each job runs two queries. The first parses the input, turns late rows into corrections, and forwards on-time rows to
the second, a watermarked window aggregation that appends each window once. The second query never receives a row
behind its watermark, so no rows are dropped.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from adtally.functions.clock import HOUR_SECONDS
from adtally.functions.frames import create_literal_df, sums
from adtally.functions.literals import in_predicate
from adtally.operators.events import HAS_TIMESTAMP, select_conversions
from adtally.operators.traffic import classify_logged_prints
from adtally.schemas import CREATIVE_KEY_DDL, CREATIVE_KEY
from adtally.sources.inputs import read_landing_stream
from adtally.streaming.changes import compute_conversion_changes
from adtally.streaming.hours import HourlyJob, BatchContext
from adtally.streaming.journal import CORRECTIONS, OUTPUT

_ON_TIME = "on_time"

# Whether a row's `window` was still open when the row arrived.
_WAS_OPEN = f"unix_seconds(window.end) > (closed_before + 1) * {HOUR_SECONDS}"


class WindowedJob(HourlyJob):
    """A job whose windows span a whole number of hours and start every hour, on the hour."""

    window_hours = 1

    @abstractmethod
    def _windows(self, hourly_counts: DataFrame) -> DataFrame:
        """Build the streaming aggregation over hourly counts of on-time rows. Tick rows have a null ``n_rows``."""

    @abstractmethod
    def _changes(self, context: BatchContext) -> DataFrame:
        """Compute the corrections that a batch's late rows make to closed windows."""

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        schema = f"kind STRING, ts TIMESTAMP, {self._entry_schema}, n_rows BIGINT, closed_before BIGINT"
        hourly_counts = read_landing_stream(
            self.spark, f"{self.folder}/{_ON_TIME}", schema
        )
        # Spark uses the minimum of the two watermarks, so ticks control progress and future-dated rows stay in state.
        rows, ticks = (
            df.withWatermark("ts", "0 seconds")
            for df in (hourly_counts, hourly_counts.filter("kind = 'tick'"))
        )
        window_writer = self._windows(rows.union(ticks)).writeStream.format("parquet")
        sink_options = {
            "path": f"{self.folder}/{OUTPUT}",
            "checkpointLocation": f"{self.folder}/windows",
        }
        return [*super()._writers(stream), window_writer.options(**sink_options)]

    def _advance(self, context: BatchContext) -> None:
        if context.late_hours:
            self._publish(
                self._changes(context).withColumn("destination", F.lit(CORRECTIONS)),
                context.batch_id,
            )
        # Catalyst pushes inferred null checks below the watermark, so a tick must populate every filtered column.
        tick_row = "tick", context.closed_now + 1, context.closed_before
        tick = create_literal_df(
            self.spark,
            "kind STRING, epoch_hour BIGINT, closed_before BIGINT",
            [tick_row],
        )
        on_time = self._tallies(context).filter(
            f"epoch_hour + {self.window_hours - 1} > closed_before"
        )
        window_input = _add_hour_start_timestamp(
            on_time.unionByName(tick, allowMissingColumns=True)
        )
        self._publish(
            window_input.withColumn("destination", F.lit(_ON_TIME)), context.batch_id
        )

    def _tallies(self, context: BatchContext) -> DataFrame:
        """Count a batch's identical entries per hour."""
        entries = context.marked(context.entries).filter("kind != 'tick'")
        grouped = entries.groupBy(
            "kind",
            "epoch_hour",
            "closed_before",
            *StructType.fromDDL(self._entry_schema).names,
        )
        return grouped.agg(F.count("*").alias("n_rows"))


class HourlyConversions(WindowedJob):
    """Appends the exact number of distinct orders per creative and hour."""

    _entry_schema = f"order_id STRING, {CREATIVE_KEY_DDL}"
    _group_schema = f"window_start TIMESTAMP, {CREATIVE_KEY_DDL}"
    _counts = ("n_conversions",)

    def _entries(self, stream: DataFrame) -> DataFrame:
        return select_conversions(stream, self.settings).withColumn(
            "kind", F.lit("conversion")
        )

    def _windows(self, hourly_counts: DataFrame) -> DataFrame:
        # Streaming does not support distinct counts. Keying state by order also avoids skew from high-volume creatives.
        orders = hourly_counts.groupBy(
            F.window("ts", "1 hour"), *CREATIVE_KEY, "order_id"
        ).agg(*sums("n_rows"))
        by_hour = orders.groupBy(F.window("window", "1 hour"), *CREATIVE_KEY)
        conversion_counts = by_hour.agg(
            F.expr("count(order_id) AS n_conversions"), *sums("n_rows")
        ).filter("n_rows > 0")
        return conversion_counts.selectExpr(
            "window.start AS window_start", *CREATIVE_KEY, "n_conversions"
        )

    def _changes(self, context: BatchContext) -> DataFrame:
        return compute_conversion_changes(
            context.marked(self._recall(**context.late_hours))
        )


@dataclass(frozen=True, kw_only=True)
class SiteHealth(WindowedJob):
    """Appends logged, bot and kept print counts per site over windows that slide hourly, with an ``alert`` flag.

    Attributes:
        window_hours: Window length in hours.
        minimum_rows: Minimum number of logged prints for a window to raise an alert.
        minimum_percent: An alert is raised when the percentage of logged prints kept is below this threshold.
    """

    lateness: timedelta = timedelta(minutes=5)
    window_hours: int = 6
    minimum_rows: int = 20
    minimum_percent: int = 75

    _entry_schema = "site STRING, outcome STRING"
    _group_schema = "site STRING, window_start TIMESTAMP"
    _counts = ("n_rows", "n_bots", "n_kept")
    _label_schema = ("alert BOOLEAN",)

    def output(self) -> DataFrame:
        """Return the published windows with corrections applied and alerts recomputed."""
        return super().output().select("*", self._alert)

    def corrections(self) -> DataFrame:
        """Return the counts that late rows added to each window."""
        return super().corrections().drop("alert")

    def _entries(self, stream: DataFrame) -> DataFrame:
        prints = classify_logged_prints(
            stream.filter(in_predicate("site", self.settings.sites)), self.settings
        )
        return prints.filter(HAS_TIMESTAMP).selectExpr(
            "'print' AS kind", "ts", "site", "outcome"
        )

    def _windows(self, hourly_counts: DataFrame) -> DataFrame:
        return self._counted(hourly_counts, _WAS_OPEN).select("*", self._alert)

    def _changes(self, context: BatchContext) -> DataFrame:
        return self._counted(
            _add_hour_start_timestamp(self._tallies(context)), f"NOT {_WAS_OPEN}"
        )

    def _counted(self, hourly_counts: DataFrame, window_predicate: str) -> DataFrame:
        return (
            hourly_counts.select(
                "*", F.window("ts", f"{self.window_hours} hours", "1 hour")
            )
            .filter(window_predicate)
            .groupBy("site", "window")
            .agg(
                *sums("n_rows"),
                F.expr("sum(IF(outcome = 'bot', n_rows, 0)) AS n_bots"),
                F.expr("sum(IF(outcome = 'kept', n_rows, 0)) AS n_kept"),
            )
            .filter("n_rows > 0")
            .selectExpr("site", "window.start AS window_start", *self._counts)
        )

    @property
    def _alert(self) -> Column:
        return F.expr(
            f"n_rows >= {self.minimum_rows} AND 100 * n_kept < {self.minimum_percent} * n_rows AS alert"
        )


def _add_hour_start_timestamp(hourly_counts: DataFrame) -> DataFrame:
    return hourly_counts.withColumn(
        "ts", F.expr(f"timestamp_seconds(epoch_hour * {HOUR_SECONDS})")
    )
