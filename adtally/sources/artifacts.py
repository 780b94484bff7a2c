"""The published files that the bidder loads: ``<name>/site=<site>/version=<version>/parameters.json``.

Each file is one UTF-8 JSON array. Those written here have one element per line, so the bidder parses them whole
while Spark can split them. Those of other writers may have any layout, and are split by byte ranges.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.frames import create_literal_df
from adtally.schemas import ARTIFACT_LINES, RELEASE_KEY
from adtally.sources import files
from adtally.sources.json_arrays import array_elements
from adtally.sources.scratch import scratch_folder

logger = logging.getLogger(__name__)

DOCUMENT_FILE = "parameters.json"

# Marker created next to each file that has one element per line.
_LINES_MARKER = ".one-per-line"

_RUN_NUMBER = r"0\.0\.([0-9]{1,9})-"


@dataclass(frozen=True)
class ArtifactStore:
    """A directory of published artifacts. Supports one writer at a time. Published releases are immutable."""

    spark: SparkSession
    root: str

    def publish(
        self,
        name: str,
        releases: DataFrame,
        lines: DataFrame,
        published_at: datetime | None = None,
    ) -> None:
        """Publish a release for each ``site`` and ``version`` in ``releases``, which has one row per site.

        Each file holds the ``body`` of the site's ``lines`` ordered by ``campaign_id``, or ``[]`` if there are none.
        Its modification time is set to ``published_at`` if given. Lines are serialized in parallel. A file can have
        only one writer, so one task per site then concatenates them, with all sites running concurrently. Each release
        is committed by an atomic rename. Existing releases are skipped, so an interrupted call is safe to retry.
        """
        releases = releases.select("site", "version")
        elements = lines.select(
            "site", "campaign_id", F.expr(r"translate(body, '\r\n', '  ') AS body")
        )
        rows = elements.dropna(subset="body").join(F.broadcast(releases), "site")
        # Add a placeholder row with a null body, which sorts first, so that an empty release still gets a file.
        rows = rows.unionByName(releases, allowMissingColumns=True)
        file_window = Window.partitionBy("site", "version").orderBy(
            "campaign_id", "body"
        )
        boundary_flags = {
            "is_first": F.isnull(F.lag("body").over(file_window)),
            "is_last": F.isnull(F.lead("body").over(file_window)),
        }
        line_expr = "IF(is_first, '[', '') || coalesce(body, '') || IF(is_last, ']', ',') AS value"
        output_lines = (
            rows.withColumns(boundary_flags)
            .filter("body IS NOT NULL OR is_last")
            .selectExpr("site", "version", line_expr)
        )
        with files.TemporaryFolder(
            self.spark, f"{self.root}/_staging", "release"
        ) as staging_dir:
            writer = output_lines.write.partitionBy("site", "version").options(
                maxRecordsPerFile=0, compression="none"
            )
            writer.text(f"{staging_dir}/written")
            for part_file in files.matching(
                self.spark, f"{staging_dir}/written/site=*/version=*/part-*"
            ):
                partition_path = "/".join(part_file.split("/")[-3:-1])
                if files.exists(
                    self.spark, target_dir := f"{self.root}/{name}/{partition_path}"
                ):
                    logger.warning(
                        "Keeping %s, which has been published before", target_dir
                    )
                else:
                    self._assemble(
                        part_file, f"{staging_dir}/whole/{partition_path}", published_at
                    )
                    files.move(
                        self.spark, f"{staging_dir}/whole/{partition_path}", target_dir
                    )

    def begin_run(
        self, name: str, label: str, elsewhere: DataFrame | None = None
    ) -> int:
        """Allocate a run number: one above the highest in this store or in the ``version`` column of ``elsewhere``.

        If the latest run for this artifact has the same ``label`` and never finished, the call is treated as a restart
        and reuses that run's number.
        """
        run_dirs = files.matching(self.spark, f"{self.root}/_runs/{name}/*")
        if run_dirs and not files.exists(self.spark, f"{run_dirs[-1]}/finished"):
            label_path = f"{run_dirs[-1]}/label"
            if (
                files.exists(self.spark, label_path)
                and files.read_text(self.spark, label_path) == label
            ):
                return int(run_dirs[-1].rpartition("/")[2])
        release_listing = "\n".join(
            files.matching(self.spark, f"{self.root}/*/site=*/version=*")
        )
        used_numbers = re.findall(
            f"/version={_RUN_NUMBER}[^/]*$", release_listing, re.MULTILINE
        )
        used_numbers += [
            run_dir.rpartition("/")[2]
            for run_dir in files.matching(self.spark, f"{self.root}/_runs/*/*")
        ]
        if elsewhere is not None:
            used_numbers += elsewhere.agg(
                F.max(
                    F.regexp_extract("version", f"^{_RUN_NUMBER}", 1).try_cast("long")
                )
            ).first()
        run_number = 1 + max((int(number or 0) for number in used_numbers), default=0)
        files.write_text_atomic(
            self.spark, f"{self._claim(name, run_number)}/label", label
        )
        return run_number

    def finish_run(self, name: str, run_number: int) -> None:
        """Mark a run as finished, so that the next run gets a new number."""
        files.make_folder(self.spark, f"{self._claim(name, run_number)}/finished")

    def lines(self, name: str) -> DataFrame:
        """Read all releases of an artifact in the ``artifact_lines`` schema, with one row per array element.

        An empty release produces one row with a null ``body``, so that it still appears in the result.
        A file that is not a single JSON array raises an error rather than being treated as empty.
        """
        markers = files.matching(self.spark, f"{self.root}/{name}/*/*/{_LINES_MARKER}")
        line_delimited_paths = {
            marker.removesuffix(_LINES_MARKER) + DOCUMENT_FILE for marker in markers
        }
        lines = self._read(name, sorted(line_delimited_paths)).selectExpr(
            *RELEASE_KEY, "nullif(btrim(value, '[],'), '') AS body"
        )
        if external_paths := sorted(set(self._files(name)) - line_delimited_paths):
            parse_error = F.raise_error(
                F.concat("file", F.lit(" is not one JSON array"))
            )
            external_lines = split_files(
                describe_files(self.spark, external_paths),
                scratch_folder(self.spark, "elements").path,
            )
            validated_lines = external_lines.filter(
                F.when(F.col("accepted"), True).otherwise(parse_error)
            )
            lines = lines.union(validated_lines.select(*RELEASE_KEY, "body"))
        return lines

    def documents(self, name: str) -> DataFrame:
        """Read all releases of an artifact, with the full file contents that the bidder loads in ``document``."""
        file_contents = self._read(name, self._files(name), whole_files=True)
        return file_contents.withColumn("document", F.btrim("value", F.lit("\n"))).drop(
            "value"
        )

    def versions(self, name: str) -> DataFrame:
        """List the ``site`` and ``version`` of every release of an artifact without opening any files."""
        return describe_files(self.spark, self._files(name)).select("site", "version")

    def _claim(self, name: str, run_number: int) -> str:
        return f"{self.root}/_runs/{name}/{run_number:010d}"

    def _files(self, name: str) -> list[str]:
        return files.matching(
            self.spark, f"{self.root}/{name}/site=*/version=*/{DOCUMENT_FILE}"
        )

    def _assemble(
        self, part_file: str, release_dir: str, published_at: datetime | None
    ) -> None:
        files.move(self.spark, part_file, f"{release_dir}/{DOCUMENT_FILE}")
        files.make_folder(self.spark, f"{release_dir}/{_LINES_MARKER}")
        if published_at is not None:
            files.set_modified(
                self.spark, f"{release_dir}/{DOCUMENT_FILE}", published_at
            )

    def _read(
        self, name: str, paths: Sequence[str], whole_files: bool = False
    ) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, ARTIFACT_LINES).withColumnRenamed(
                "body", "value"
            )
        reader = self.spark.read.schema("value STRING, site STRING, version STRING")
        reader = reader.option("basePath", f"{self.root}/{name}")
        return reader.text(
            list(map(files.as_pattern, paths)), wholetext=whole_files
        ).select(
            F.lit(name).alias("artifact_name"),
            "version",
            "site",
            F.col("_metadata.file_modification_time").alias("published_at"),
            "value",
        )


def describe_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each ``file`` with the release key derived from its path and modification time."""
    file_mtimes = create_literal_df(
        spark,
        "file STRING, ms BIGINT",
        [(path, files.get_modified_ms(spark, path)) for path in paths],
    )
    name, site, version = (
        F.split_part("file", F.lit("/"), F.lit(-depth)) for depth in (4, 3, 2)
    )

    def parse_partition_value(dir_name: Column) -> Column:
        encoded = F.regexp_replace(dir_name, "^[a-z]+=", "")
        return F.coalesce(
            F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))), encoded
        )

    return file_mtimes.select(
        "file",
        name,
        parse_partition_value(version),
        parse_partition_value(site),
        F.timestamp_millis("ms"),
    ).toDF("file", *RELEASE_KEY)


def split_files(file_metadata: DataFrame, scratch_dir: str) -> DataFrame:
    """Explode each ``file`` into one row per array element, with its ``body`` and the file's ``accepted`` flag.

    A file is accepted if it is a single UTF-8 JSON array, in any formatting. A rejected file, an empty array and a
    non-object element each produce one row with a null ``body``. The result is read lazily from ``scratch_dir``.
    """
    paths = sorted({row.file for row in file_metadata.select("file").collect()})
    elements = array_elements(
        file_metadata.sparkSession, paths, f"{scratch_dir}/chunks"
    )
    # Both broadcast DataFrames have at most one row per path.
    accepted_rows = elements.join(F.broadcast(file_metadata), "file").selectExpr(
        *file_metadata.columns, "true AS accepted", "body"
    )
    accepted_files = elements.selectExpr("file", "true AS accepted").distinct()
    rejected_files = file_metadata.join(
        F.broadcast(accepted_files), "file", "left"
    ).filter("accepted IS NULL")
    return accepted_rows.unionByName(
        rejected_files.fillna({"accepted": False}), allowMissingColumns=True
    )
