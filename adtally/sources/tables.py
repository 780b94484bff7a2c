"""File-based partitioned tables, written and updated with Spark's built-in overwrite modes.

A *scope* is a SQL predicate on a table's partition columns. Scopes are strings so that an update can
persist its scope and be recovered by a later run. A table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.functions.frames import lookup_join, create_literal_df
from adtally.functions.literals import or_predicate, literal, in_predicate
from adtally.session import overridden
from adtally.sources import files
from adtally.sources.scratch import written_to

ALL_ROWS = "true"
NO_ROWS = "false"

# A query over a table's rows: either SQL that refers to them as `{table}` or a DataFrame transformation.
Subquery = str | Callable[[DataFrame], DataFrame]

# Repartitions a table's rows, which include the partition columns, across write tasks.
Partitioner = Callable[[DataFrame], DataFrame]

_PARTITION_VALUE_PATTERN = r"^[A-Za-z0-9 ][\w -]{0,63}\z"

# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Opening a file costs more than writing a small one, so many small partitions still need many tasks.
_SMALL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}


@dataclass(frozen=True)
class Table:
    """A file-based table with a declared schema. A table that has never been written reads as empty."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return files.exists(self.spark, self.path)

    def read(
        self, scope: str = ALL_ROWS, **partition_filters: Collection[str | int | date]
    ) -> DataFrame:
        """Read the partitions in ``scope`` without listing the files of other partitions.

        ``partition_filters`` maps partition columns to the values to read: numbers, dates or strings without special
        characters. Subfolders of other values are not listed.
        """
        if self.partition_by and scope != ALL_ROWS:
            folders = [
                row.folder
                for row in self.partitions(**partition_filters)
                .filter(scope)
                .select("folder")
                .collect()
            ]
        elif partition_filters:
            folders = self._folders(partition_filters)
        else:
            folders = [self.path] if self.exists() else []
        return self._from_stored(self._load(folders).filter(scope)).selectExpr(
            *self._columns
        )

    def write(self, rows: DataFrame) -> None:
        """Overwrite the entire table. ``rows`` must not be derived from this table."""
        self._save(rows, "overwrite", partitionOverwriteMode="static")

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without modifying existing data."""
        self._save(rows, "append")

    def overwrite_partitions(
        self, rows: DataFrame, partitioner: Partitioner | None = None
    ) -> None:
        """Overwrite only the partitions present in ``rows``, which must not be derived from this table.

        If ``partitioner`` is given, each task writes exactly one file per table partition for which it has rows.
        """
        self._save(rows, "overwrite", partitioner, partitionOverwriteMode="dynamic")

    def replace(self, rows: DataFrame, scope: str = ALL_ROWS) -> None:
        """Replace the contents of all partitions in ``scope`` with ``rows``.

        ``rows`` must fall within the scope, must not be derived from this table and is evaluated twice.
        If interrupted, retry with the same arguments.
        """
        if scope == ALL_ROWS:
            self.write(rows)
            return
        incoming_partitions = (
            self._to_stored(rows).select(*self.partition_by).distinct()
        )
        stale_partitions = lookup_join(
            self.partitions().filter(scope),
            incoming_partitions,
            self.partition_by,
            "left_anti",
        )
        by_parent = stale_partitions.groupBy(F.regexp_replace("folder", "/[^/]*$", ""))
        with ThreadPoolExecutor() as pool:
            parents = by_parent.agg(
                F.collect_list(F.struct(self.partition_by[-1]))
            ).collect()
            list(
                pool.map(
                    lambda row: self._empty(row[0], (value for (value,) in row[1])),
                    parents,
                )
            )
        self.overwrite_partitions(rows)

    def rewrite(self, rows: DataFrame, scope: str = ALL_ROWS) -> None:
        """Like :meth:`replace`, but for rows derived from this table. Stages them first to prevent loss on failure."""
        if scope != NO_ROWS:
            with self.safeguarded(rows, scope) as staged_df:
                self.replace(staged_df, scope)

    @contextmanager
    def safeguarded(
        self,
        rows: DataFrame,
        scope: str,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> Iterator[DataFrame]:
        """Stage the new contents of ``scope`` next to the table and yield them for the caller to write to the table.

        ``validate`` receives the staged rows and can raise to abort before the table is modified. The scope is then
        recorded next to them, which commits the change: if the block is interrupted, :meth:`recover` completes it.
        """
        staging_dir = files.TemporaryFolder(self.spark, self._pending, "rewrite")
        staged_df = written_to(
            rows.selectExpr(*self._columns), f"{staging_dir.path}/rows"
        )
        if validate:
            validate(staged_df)
        files.write_text_atomic(self.spark, f"{staging_dir.path}/scope", scope)
        yield staged_df
        files.make_folder(self.spark, f"{staging_dir.path}/finished")
        staging_dir.remove()

    def delete_where(
        self, predicate: str, scope: str = ALL_ROWS, **subqueries: Subquery
    ) -> None:
        """Delete the rows in ``scope`` that match a SQL predicate, rewriting only the affected partitions.

        The predicate can refer by name to scalar ``subqueries`` over the rows in scope, as in
        ``delete_where("ds = max_ds", max_ds="SELECT max(ds) FROM {table}")``. Each is evaluated once, before any write,
        and is null if it returns no rows. It is inlined as a literal, so Spark can prune partitions and row groups.
        """
        if conflicting_names := sorted(subqueries.keys() & set(self._columns)):
            raise ValueError(
                f"a subquery cannot be named like a column: {', '.join(conflicting_names)}"
            )
        self.recover()
        rows = self.read(scope)
        scalars = {
            name: _evaluate_scalar_subquery(subquery, rows)
            for name, subquery in subqueries.items()
        }
        affected_scope = self.scope_holding(rows.withColumns(scalars).filter(predicate))
        self.rewrite(
            self.read(affected_scope)
            .withColumns(scalars)
            .filter(f"({predicate}) IS NOT TRUE"),
            affected_scope,
        )

    def scope_holding(self, rows: DataFrame) -> str:
        """Return the scope matching the partitions that contain ``rows``."""
        return self.scope_of(self.row_counts(rows)) if self.partition_by else ALL_ROWS

    def scope_of(self, partitions: DataFrame) -> str:
        """Return the scope matching the given partitions. Only partition values are collected to the driver."""
        first_column, *other_columns = self.partition_by
        predicates = []
        for row in (
            partitions.groupBy(*other_columns)
            .agg(F.collect_set(first_column), F.bool_or(F.isnull(first_column)))
            .collect()
        ):
            predicate = or_predicate(
                [
                    in_predicate(first_column, row[-2]),
                    f"{first_column} IS NULL" if row[-1] else NO_ROWS,
                ]
            )
            if predicate != NO_ROWS:
                predicates.append(
                    " AND ".join(
                        [
                            f"({predicate})",
                            *(
                                f"{name} <=> {literal(row[name])}"
                                for name in other_columns
                            ),
                        ]
                    )
                )
        return or_predicate(predicates)

    def row_counts(self, rows: DataFrame) -> DataFrame:
        """Return the partition values and row ``count`` of each partition present in ``rows``."""
        return self._to_stored(rows).groupBy(*self.partition_by).count()

    def partitions(
        self, **partition_filters: Collection[str | int | date]
    ) -> DataFrame:
        """List each partition's ``folder`` and values, using only the folder names."""
        folders = self._folders(partition_filters)
        stored_schema = StructType.fromDDL(self._stored_schema)
        columns = {"folder": pa.array(folders, pa.string())}
        for depth, column in enumerate(self.partition_by, -len(self.partition_by)):
            columns[column] = pa.array(
                [
                    _parse_partition_value(folder.split("/")[depth])
                    for folder in folders
                ],
                pa.string(),
            )
        typed_columns = {
            column: F.col(column).cast(stored_schema[column].dataType)
            for column in self.partition_by
        }
        return self.spark.createDataFrame(pa.table(columns)).withColumns(typed_columns)

    def top_partitions(self) -> list[str]:
        """Return the non-null values of the first partition column as strings, without listing subfolders."""
        folders = files.matching(self.spark, f"{self.path}/{self.partition_by[0]}=*")
        return [
            value
            for folder in folders
            if (value := _parse_partition_value(folder.rpartition("/")[2])) is not None
        ]

    def recover(self) -> None:
        """Complete any interrupted rewrite. Writers call this before reading the table."""
        for scope_path in files.matching(self.spark, f"{self._pending}/*/scope"):
            staging_dir = scope_path.removesuffix("/scope")
            if not files.exists(self.spark, f"{staging_dir}/finished"):
                staged_df = self.spark.read.schema(self.schema).parquet(
                    f"{staging_dir}/rows"
                )
                self.replace(staged_df, files.read_text(self.spark, scope_path))
                files.make_folder(self.spark, f"{staging_dir}/finished")

    @property
    def _pending(self) -> str:
        return f"{self.path.rstrip('/')}.pending"

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _columns(self) -> list[str]:
        return self._fields.names

    @property
    def _stored_schema(self) -> str:
        return self.schema

    def _to_stored(self, rows: DataFrame) -> DataFrame:
        return rows

    def _from_stored(self, rows: DataFrame) -> DataFrame:
        return rows

    def _folders(
        self, partition_filters: Mapping[str, Collection[object]]
    ) -> list[str]:
        value_globs = {
            column: f"{{{','.join(map(str, values))}}}"
            for column, values in partition_filters.items()
        }
        pattern = "/".join(
            f"{column}={value_globs.get(column, '*')}" for column in self.partition_by
        )
        return files.matching(self.spark, f"{self.path}/{pattern}")

    def _load(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, self._stored_schema)
        reader = (
            self.spark.read.option("basePath", self.path)
            if self.partition_by
            else self.spark.read
        )
        return reader.load(
            list(map(files.as_pattern, folders)), self.file_format, self._stored_schema
        )

    def _save(
        self,
        rows: DataFrame,
        mode: str,
        partitioner: Partitioner | None = None,
        **options: str,
    ) -> None:
        output_df = self._to_stored(rows.selectExpr(*self._columns))
        if partitioner:
            output_df = partitioner(output_df)
            options = options | {"maxRecordsPerFile": "0"}
        elif rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            # Rebalancing writes one file per small partition and splits large partitions across tasks.
            output_df = output_df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        with overridden(
            rows.sparkSession, _SMALL_WRITE_CONF if self.partition_by else {}
        ):
            output_df.write.save(
                self.path, self.file_format, mode, list(self.partition_by), **options
            )

    def _empty(self, parent_dir: str, partition_values: Iterable[object]) -> None:
        """Truncate the given partitions under ``parent_dir``. Safe to run concurrently for different parent folders."""
        # A dynamic overwrite skips partitions that receive no rows, so truncating them requires a static overwrite.
        view = f"table_{uuid.uuid4().hex}"
        column = self.partition_by[-1]
        self.spark.read.load(
            files.as_pattern(parent_dir), self.file_format, self._stored_schema
        ).createTempView(view)
        empty_query = f"SELECT * EXCEPT ({column}) FROM inline(CAST(array() AS ARRAY<STRUCT<{self._stored_schema}>>))"
        try:
            for value in partition_values:
                self.spark.sql(
                    f"INSERT OVERWRITE {view} PARTITION ({column} = {literal(value)}) {empty_query}"
                )
        finally:
            self.spark.catalog.dropTempView(view)


@dataclass(frozen=True)
class SiteTable(Table):
    """A table partitioned by site, nested under a date partition by default.

    Not every value round-trips through a folder name: an empty site would read back as null. Rows whose site
    is not a short, path-safe string go to the null partition and keep their original value in ``raw_site``.
    """

    partition_by: tuple[str, ...] = ("ds", "site")

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, raw_site STRING"

    def _to_stored(self, rows: DataFrame) -> DataFrame:
        is_path_safe = f"site RLIKE r'{_PARTITION_VALUE_PATTERN}'"
        site = f"IF({is_path_safe}, site, NULL) AS site"
        raw_site = f"IF({is_path_safe}, NULL, site) AS raw_site"
        return rows.selectExpr("* EXCEPT (site)", site, raw_site)

    def _from_stored(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("site", F.coalesce("site", "raw_site"))


@dataclass(frozen=True)
class ReleaseTable(Table):
    """A table of published lines, partitioned by artifact and publication time so that no file mixes releases.

    The partition values are a hash of the artifact name and epoch microseconds, which work for any name and time zone.
    """

    partition_by: tuple[str, ...] = ("artifact_hash", "published_us")

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, artifact_hash BIGINT, published_us BIGINT"

    def _to_stored(self, rows: DataFrame) -> DataFrame:
        partition_columns = {
            "artifact_hash": F.xxhash64("artifact_name"),
            "published_us": F.unix_micros("published_at"),
        }
        return rows.withColumns(partition_columns)

    def _from_stored(self, rows: DataFrame) -> DataFrame:
        # Derive the timestamp from the partition column so that filters on it can prune partitions.
        return rows.withColumn("published_at", F.timestamp_micros("published_us"))


def build_scope_predicate(start_dates: Mapping[str, date | None]) -> str:
    """Build a scope matching each site from its start date onward, or on all dates if that is ``None``."""
    return or_predicate(
        f"site = {literal(site)}" + (f" AND ds >= {literal(day)}" if day else "")
        for site, day in start_dates.items()
    )


def _parse_partition_value(folder_name: str) -> str | None:
    encoded_value = folder_name.partition("=")[2]
    return None if encoded_value == _NULL_PARTITION else unquote(encoded_value)


def _evaluate_scalar_subquery(subquery: Subquery, rows: DataFrame) -> Column:
    """Evaluate a scalar subquery and return its result as a typed literal."""
    query = (
        subquery(rows)
        if callable(subquery)
        else rows.sparkSession.sql(subquery, table=rows)
    )
    # Arrow preserves a timestamp's time zone, which collect() would drop.
    result = query.limit(2).toArrow()
    if result.num_rows > 1 or result.num_columns != 1:
        raise ValueError("a scalar subquery must have one column and at most one row")
    return F.lit(result[0][0].as_py() if result.num_rows else None).cast(
        query.schema[0].dataType
    )
