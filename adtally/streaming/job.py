"""Base class for streaming jobs: checkpoint and output paths, per-batch metadata (notes) and heartbeats (ticks)."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adtally.session import small_tasks
from adtally.settings import DEFAULTS, Settings
from adtally.sources import files


@dataclass(frozen=True, kw_only=True)
class StreamJob(ABC):
    """One or more streaming queries that write all their files under ``folder``."""

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULTS

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the job's queries. ``trigger`` arguments are passed to ``DataStreamWriter.trigger``."""
        return [
            (writer.trigger(**trigger) if trigger else writer).start()
            for writer in self._writers(stream)
        ]

    def run_available(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        for writer in self._writers(stream):
            writer.trigger(availableNow=True).start().awaitTermination()

    @abstractmethod
    def output(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's row-level transformations."""

    @abstractmethod
    def _process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the changes for a micro-batch of prepared rows. The last batch may be replayed after a restart."""

    def _writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        """Return the job's stream writers in dependency order."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with small_tasks(self.spark), small_tasks(batch.sparkSession):
                self._process(batch, batch_id)

        writer = self._prepare(stream).writeStream.foreachBatch(process_batch)
        return [writer.option("checkpointLocation", f"{self.folder}/checkpoint")]

    def _ticks(self) -> DataFrame:
        """Return the job's heartbeat stream of epoch seconds, used to trigger a batch while the input is idle."""
        files.make_folder(self.spark, f"{self.folder}/ticks")
        return self.spark.readStream.schema("tick BIGINT").parquet(
            f"{self.folder}/ticks"
        )

    def _write_tick(self, epoch_seconds: int) -> None:
        tick = self.spark.range(epoch_seconds, epoch_seconds + 1, numPartitions=1).toDF(
            "tick"
        )
        tick.write.parquet(f"{self.folder}/ticks", "append")

    def _note(self, batch_id: int) -> dict:
        """Return the metadata a batch saved for the next one, or an empty dict if it has not completed."""
        path = self._note_path(batch_id)
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else {}
        )

    def _latest_note(self) -> dict:
        paths = files.matching(self.spark, f"{self.folder}/notes/*.json")
        return json.loads(files.read_text(self.spark, paths[-1])) if paths else {}

    def _leave_note(self, batch_id: int, metadata: dict) -> None:
        files.write_text_atomic(
            self.spark, self._note_path(batch_id), json.dumps(metadata)
        )

    def _note_path(self, batch_id: int) -> str:
        return f"{self.folder}/notes/{batch_id:012d}.json"
