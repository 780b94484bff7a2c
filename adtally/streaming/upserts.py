"""Jobs that upsert into their tables after every batch, so late data is never dropped."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from adtally.functions.frames import lookup_join, sums
from adtally.jobs.revision import RevisionJob
from adtally.operators import estimation
from adtally.operators.estimation import HISTORY_KEY
from adtally.operators.events import select_events
from adtally.schemas import COUNTS, CREATIVE_KEY_DDL, CREATIVE_KEY
from adtally.sources.scratch import staged
from adtally.sources.tables import Table
from adtally.sources.warehouse import Warehouse
from adtally.streaming.job import StreamJob

_PARAMETERS_SCHEMA = f"""
    {CREATIVE_KEY_DDL}, strategy STRING, basis STRING, alpha DOUBLE, beta DOUBLE, is_eligible BOOLEAN,
    days ARRAY<STRUCT<ds: DATE, {", ".join(f"{column}: BIGINT" for column in COUNTS)}>>, batch BIGINT
"""


@dataclass(frozen=True, kw_only=True)
class FactUpserts(StreamJob):
    """Upserts hourly facts from the log into the warehouse at ``folder``, including the latest hour.

    Duplicate events do not affect the counts, so replaying a batch is idempotent.
    """

    campaigns: DataFrame

    def output(self) -> DataFrame:
        return Warehouse(self.spark, self.folder).facts.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return select_events(stream, self.settings)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        RevisionJob(
            Warehouse(self.spark, self.folder), self.campaigns, self.settings
        ).absorb(batch, hold_back=False)


@dataclass(frozen=True, kw_only=True)
class CreativePosteriors(StreamJob):
    """Maintains each creative's Beta parameters for ``today`` from a stream of hourly facts.

    Each creative's row also stores its daily counts, with all days before the window rolled up into one. The job
    can therefore resume with a later ``today`` and re-estimate every creative without rereading any facts.

    Each batch writes only the changed rows, to its own partition. Reads use the latest row for each creative.

    Attributes:
        compact_every: Number of batches after which a full snapshot is written, superseding earlier partitions.
    """

    today: date
    compact_every: int = 16

    def output(self) -> DataFrame:
        return (
            _get_latest_per_creative(self._stored(self._latest_note()))
            .filter("is_eligible")
            .select(*estimation.POSTERIOR_COLUMNS)
        )

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        """Return the stream writers. Raise ``ValueError`` if the window needs days that are already rolled up."""
        if (metadata := self._latest_note()) and metadata["made_for"] != self._made_for:
            if metadata["made_for"]["last_folded"] > self._made_for["last_folded"]:
                raise ValueError(
                    f"the counts up to {metadata['made_for']['last_folded']} are no longer kept by day"
                )
            self._write_tick(0)
        return super()._writers(stream)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.unionByName(self._ticks(), allowMissingColumns=True).filter(
            "creative_id IS NOT NULL"
        )

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the posteriors. Only earlier batches' partitions are read, so a retry never double-counts."""
        if self._note(batch_id):
            return
        previous_metadata = self._note(batch_id - 1)
        needs_snapshot = (
            previous_metadata.get("made_for") != self._made_for
            or len(previous_metadata["batches"]) >= self.compact_every
        )
        with staged(self._by_day(batch), "days", self.spark) as new_counts:
            existing = self._stored(previous_metadata)
            if not needs_snapshot:
                existing = lookup_join(
                    existing,
                    new_counts.select(*HISTORY_KEY).distinct(),
                    HISTORY_KEY,
                    "left_semi",
                )
            daily_counts = self._by_day(
                _get_latest_per_creative(existing)
                .selectExpr(*CREATIVE_KEY, "strategy", "inline(days)")
                .unionByName(new_counts)
            )
            self._parameters.overwrite_partitions(
                self._estimated(daily_counts).withColumn("batch", F.lit(batch_id))
            )
        active_batch_ids = (
            [batch_id] if needs_snapshot else [*previous_metadata["batches"], batch_id]
        )
        self._leave_note(
            batch_id, {"made_for": self._made_for, "batches": active_batch_ids}
        )

    def _by_day(self, counts: DataFrame) -> DataFrame:
        day = F.greatest("ds", F.lit(self._made_for["last_folded"]).cast("date")).alias(
            "ds"
        )
        return counts.groupBy(*CREATIVE_KEY, "strategy", day).agg(*sums(*COUNTS))

    def _estimated(self, daily_counts: DataFrame) -> DataFrame:
        window_days = self.settings.window_days
        creative_stats = estimation.aggregate_creative_stats(
            daily_counts.withColumn("hour", F.lit("00")), self.today, window_days
        )
        estimates = estimation.with_posterior(
            estimation.pool_histories(creative_stats), window_days
        )
        daily_history = daily_counts.groupBy(*CREATIVE_KEY).agg(
            F.collect_list(F.struct("ds", *COUNTS)).alias("days")
        )
        is_eligible = F.col("n_prints") >= self.settings.minimum_prints
        return lookup_join(estimates, daily_history, CREATIVE_KEY).withColumn(
            "is_eligible", is_eligible
        )

    def _stored(self, metadata: dict) -> DataFrame:
        return self._parameters.read(batch=metadata.get("batches", []))

    @property
    def _made_for(self) -> dict:
        """The configuration that, together with the facts, determines the parameters."""
        rollup_cutoff = self.today - timedelta(days=self.settings.window_days + 1)
        return {
            "today": str(self.today),
            "last_folded": str(rollup_cutoff),
            "floor": self.settings.minimum_prints,
        }

    @property
    def _parameters(self) -> Table:
        return Table(
            self.spark, f"{self.folder}/output", _PARAMETERS_SCHEMA, ("batch",)
        )


def _get_latest_per_creative(df: DataFrame) -> DataFrame:
    values = F.struct(*(column for column in df.columns if column not in CREATIVE_KEY))
    return (
        df.groupBy(*CREATIVE_KEY)
        .agg(F.max_by(values, "batch").alias("row"))
        .select(*CREATIVE_KEY, "row.*")
    )
