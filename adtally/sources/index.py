"""Append-only tables that support batch key lookups without a full table scan.

Each append creates a *segment*, an immutable folder committed by a single rename. Within it, each day's rows are
hash-partitioned by key into *slots* (buckets), whose number depends on the row count. Each slot has a summary: its
maximum ``ts`` and a Bloom filter of its keys. A lookup probes the summaries and reads only the candidate slots.

A key with no time bound would have to be tested against every day's filter, so a segment spanning many days can also
have an *overview*: Bloom filters over the whole segment. Only keys that pass it are tested against the daily filters.

Frequent appends create many small segments, so consecutive segments are merged by tiered compaction. A segment is
named after the range of appends it covers and is skipped once a merged segment supersedes it.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.functions.bloom import filter_hashes, bloom_filter
from adtally.functions.frames import lookup_join, prefilter_by_keys, create_literal_df
from adtally.functions.literals import not_null_predicate
from adtally.sources import files
from adtally.sources.scratch import staged

_SLOT_KEY = ("ds", "n_slots", "slot")
_SUMMARY_SCHEMA = (
    "folder STRING, n_slots BIGINT, slot BIGINT, newest_ms BIGINT, bloom BINARY"
)
_MIN_TIMESTAMP = -(2**63)

# Broadcast up to this many lookup keys to avoid shuffling the non-matching rows in their slots.
_BROADCAST_KEYS = 100_000


class _Segment(NamedTuple):
    first: int
    n_appends: int

    @property
    def name(self) -> str:
        return f"{self.first:010d}-{self.n_appends}"

    @property
    def end(self) -> int:
        return self.first + self.n_appends


@dataclass(frozen=True)
class KeyIndex:
    """A single-writer index of rows with a date ``ds``, a timestamp ``ts`` and ``keys``.

    Rows with a null key are dropped. The settings below affect only performance and can be changed at any time.

    Attributes:
        slot_rows: Approximate maximum number of rows per slot, which determines each day's slot count.
        fan_in: Number of segments merged at once. They must each cover the same number of appends.
        max_appends: Maximum number of appends a merge can span, so that no merge rewrites the full history.
        overview_days: Minimum number of days for a segment to get an overview. Time-bounded lookups do not need one.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    slot_rows: int = 500_000
    fan_in: int = 8
    max_appends: int = 512
    overview_days: int | None = None

    def __post_init__(self) -> None:
        if self.slot_rows < 1 or self.fan_in < 2:
            raise ValueError("slot_rows must be positive and fan_in at least 2")

    def exists(self) -> bool:
        """Return whether any append, even an empty one, has completed."""
        return files.exists(self.spark, self.path)

    def append(self, rows: DataFrame) -> None:
        """Atomically append ``rows``, then merge any eligible segments. ``rows`` is evaluated twice."""
        next_append_id = max((segment.end for segment in self._segments()), default=0)
        self._write(
            rows.filter(not_null_predicate(self.keys)), _Segment(next_append_id, 1)
        )
        files.make_folder(self.spark, self.path)
        while to_merge := self._due():
            merged = _Segment(to_merge[0].first, to_merge[-1].end - to_merge[0].first)
            self._write(
                self._rows([f"{segment.name}/rows" for segment in to_merge]).distinct(),
                merged,
            )

    def matching(self, probes: DataFrame, since_ms: str | None = None) -> DataFrame:
        """Return the stored rows whose keys occur in ``probes``, which is evaluated several times.

        ``since_ms`` is a SQL expression over ``probes`` giving each probe's inclusive lower time bound in epoch
        milliseconds. Older slots are pruned by timestamp alone.
        """
        probes = probes.filter(not_null_predicate(self.keys)).selectExpr(
            *self.keys, f"{since_ms or _MIN_TIMESTAMP} AS since_ms"
        )
        n_probes, earliest_ms = (
            probes.agg(F.count("*"), F.min("since_ms")).first()
            if self._live()
            else (0, None)
        )
        if not n_probes:
            return self._rows([])
        stored_df = self._rows(self._slots_holding(probes, n_probes, earliest_ms))
        use_broadcast = n_probes <= _BROADCAST_KEYS
        # In a large lookup most keys have no match, so prefilter them to reduce the shuffle.
        lookup_keys = (
            probes if use_broadcast else prefilter_by_keys(probes, stored_df, self.keys)
        )
        lookup_keys = lookup_keys.groupBy(*self.keys).agg(
            F.min("since_ms").alias("since_ms")
        )
        matched_df = lookup_join(
            stored_df,
            F.broadcast(lookup_keys) if use_broadcast else lookup_keys,
            self.keys,
            "inner",
        )
        return matched_df.filter("unix_millis(ts) >= since_ms").drop("since_ms")

    def superseded(self) -> list[str]:
        """Return the folders of segments superseded by a merge. Later lookups skip them, so they can be expired."""
        return [
            f"{self.path}/{segment.name}"
            for segment in sorted(set(self._segments()) - set(self._live()))
        ]

    def _segments(self) -> list[_Segment]:
        names = (
            path.rpartition("/")[2]
            for path in files.matching(self.spark, f"{self.path}/[0-9]*-*")
        )
        return [_Segment(*map(int, name.split("-"))) for name in names]

    def _live(self) -> list[_Segment]:
        live_segments: list[_Segment] = []
        for segment in sorted(self._segments(), key=lambda s: (s.first, -s.n_appends)):
            if not live_segments or segment.first >= live_segments[-1].end:
                live_segments.append(segment)
        return live_segments

    def _due(self) -> list[_Segment]:
        live_segments = self._live()
        for start in range(len(live_segments) - self.fan_in + 1):
            run = live_segments[start : start + self.fan_in]
            if (
                len({segment.n_appends for segment in run}) == 1
                and run[-1].end - run[0].first <= self.max_appends
            ):
                return run
        return []

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(
            *(files.as_pattern(f"{self.path}/{folder}") for folder in folders)
        )

    def _n_slots(self, n_rows: int) -> int:
        """Return the slot count for ``n_rows``, rounded up to a power of two so finer slots nest in coarser ones."""
        return 1 << (ceil(n_rows / self.slot_rows) - 1).bit_length()

    def _write(self, rows: DataFrame, segment: _Segment) -> None:
        rows_per_day = dict(rows.groupBy("ds").count().collect())
        if not (
            slots_per_day := [
                (day, self._n_slots(n)) for day, n in rows_per_day.items()
            ]
        ):
            return
        columns = StructType.fromDDL(self.schema).names
        key_hash = F.xxhash64(*self.keys)
        slot_counts = F.broadcast(
            create_literal_df(self.spark, "ds DATE, n_slots BIGINT", slots_per_day)
        )
        joined_df = lookup_join(rows.select(columns), slot_counts, ["ds"])
        slotted_df = joined_df.withColumn(
            "slot", F.pmod(key_hash, "n_slots")
        ).withColumn("place", F.concat_ws("_", *_SLOT_KEY))
        with files.TemporaryFolder(
            self.spark, f"{self.path}.staging", "segment"
        ) as staging_dir:
            temp_path = f"{staging_dir}/{segment.name}"
            slotted_df.hint("rebalance", "place").write.partitionBy("place").parquet(
                f"{temp_path}/rows"
            )
            written_df = (
                self.spark.read.schema(slotted_df.schema)
                .parquet(f"{temp_path}/rows")
                .withColumn("hash", key_hash)
            )
            folder = F.concat(F.lit(f"{segment.name}/rows/place="), "place")
            _build_bloom_summaries(
                written_df.withColumn("folder", folder)
            ).write.parquet(f"{temp_path}/summaries")
            if self.overview_days and len(slots_per_day) >= self.overview_days:
                overview_columns = {
                    "folder": F.lit(segment.name),
                    "n_slots": F.expr(f"{self._n_slots(sum(rows_per_day.values()))}L"),
                }
                _build_bloom_summaries(
                    written_df.withColumns(overview_columns)
                ).write.parquet(f"{temp_path}/overview")
            files.move(self.spark, temp_path, f"{self.path}/{segment.name}")

    def _slots_holding(
        self, probes: DataFrame, n_probes: int, earliest_ms: int
    ) -> list[str]:
        """Return the folders of slots that may contain a probe key. Keys are never collected to the driver."""
        hashes = probes.select(F.xxhash64(*self.keys).alias("hash"), "since_ms")
        join_filters = partial(
            self._questions, n_lists=self._n_slots(n_probes), earliest_ms=earliest_ms
        )
        live_segments = {segment.name for segment in self._live()}
        overview_segments = live_segments & {
            path.split("/")[-2]
            for path in files.matching(self.spark, f"{self.path}/*/overview")
        }
        folders = _find_candidate_folders(
            join_filters("summaries", live_segments - overview_segments, hashes)
        )
        if overview_segments:
            candidate_hash = F.explode(filter_hashes("bloom", "hashes")).alias("hash")
            with staged(
                join_filters("overview", overview_segments, hashes).select(
                    "segment", candidate_hash, "since_ms"
                ),
                "index-keys",
            ) as candidates:
                candidate_segments = [
                    row.segment
                    for row in candidates.select("segment").distinct().collect()
                ]
                folders += _find_candidate_folders(
                    join_filters("summaries", candidate_segments, candidates)
                )
        return sorted(folders)

    def _questions(
        self,
        table: str,
        segments: Collection[str],
        hashes: DataFrame,
        n_lists: int,
        earliest_ms: int,
    ) -> DataFrame:
        """Join each Bloom filter in the segments' ``table`` to the lists of ``hashes`` that map to its slot.

        If ``hashes`` has a ``segment`` column, it is included in the join key.
        """
        paths = [
            files.as_pattern(f"{self.path}/{segment}/{table}") for segment in segments
        ]
        filters = (
            self.spark.read.schema(_SUMMARY_SCHEMA).parquet(*paths)
            if paths
            else create_literal_df(self.spark, _SUMMARY_SCHEMA)
        )
        filters = filters.filter(F.col("newest_ms") >= earliest_ms)
        slot_counts = F.lit(filters.agg(F.collect_set("n_slots")).first()[0]).cast(
            "array<bigint>"
        )
        join_keys = [*hashes.drop("hash", "since_ms").columns, "n_slots", "slot"]
        # For each slot count in use, batch the hashes into lists that map to one slot and are no larger than a slot.
        hash_lists = (
            hashes.withColumn("n_slots", F.explode(slot_counts))
            .withColumn("slot", F.pmod("hash", "n_slots"))
            .groupBy(*join_keys, F.expr(f"pmod(hash, {n_lists}) AS list"))
            .agg(
                F.collect_set("hash").alias("hashes"),
                F.min("since_ms").alias("since_ms"),
            )
        )
        filters = filters.withColumn("segment", F.substring_index("folder", "/", 1))
        return filters.join(hash_lists, join_keys).filter("newest_ms >= since_ms")


def _build_bloom_summaries(rows: DataFrame) -> DataFrame:
    slots = rows.groupBy("folder", "n_slots", F.pmod("hash", "n_slots").alias("slot"))
    slots = slots.agg(
        F.expr("max(unix_millis(ts)) AS newest_ms"),
        F.collect_set("hash").alias("hashes"),
    )
    return slots.withColumn("bloom", bloom_filter("hashes")).drop("hashes")


def _find_candidate_folders(bloom_probes: DataFrame) -> list[str]:
    candidates = bloom_probes.filter(F.size(filter_hashes("bloom", "hashes")) > 0)
    return [row.folder for row in candidates.select("folder").distinct().collect()]
