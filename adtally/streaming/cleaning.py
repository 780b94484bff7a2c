"""Split the raw stream into clean, deduplicated event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally import schemas
from adtally.functions.frames import lookup_join
from adtally.operators.events import select_events
from adtally.sources.scratch import staged
from adtally.sources.tables import Table
from adtally.streaming.job import StreamJob

# A redelivered event matches on all of these columns. A resend with a different timestamp is a separate event.
_DEDUP_KEY = ("kind", "ds", "site", "order_id", "print_id", "ts", "id")


class CleanEvents(StreamJob):
    """Appends each print, click and conversion exactly once, on arrival, to ``kind=<kind>/ds=<day>``.

    Each batch is deduplicated against the output partitions for its dates rather than against streaming
    state. As a result, duplicates are detected however late they arrive, bursts of duplicates are combined
    before the shuffle, and a retried batch appends only the rows its first attempt did not write.
    """

    def output(self) -> DataFrame:
        return self._table.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return select_events(stream, self.settings)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        table = self._table
        with staged(batch, "events", self.spark) as incoming:
            existing_keys = table.read(table.scope_holding(incoming)).select(
                *_DEDUP_KEY
            )
            details = F.min(
                F.struct(
                    *(column for column in incoming.columns if column not in _DEDUP_KEY)
                )
            )
            deduplicated = (
                incoming.groupBy(*reversed(_DEDUP_KEY))
                .agg(details.alias("details"))
                .select("*", "details.*")
            )
            table.append(
                lookup_join(deduplicated, existing_keys, _DEDUP_KEY, "left_anti")
            )

    @property
    def _table(self) -> Table:
        return Table(
            self.spark, f"{self.folder}/output", schemas.EVENTS, ("kind", "ds")
        )
