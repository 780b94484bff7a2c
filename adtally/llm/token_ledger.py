"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

A *count* is a row with ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` for one document, as returned by
:func:`adtally.llm.encoding.count_tokens`. Totals are additive, so a delta consists of the counts to add and
the counts to subtract, and applying it never reads the rest of the corpus.

A null source, language or version forms its own group, and a null ``n_tokens`` is treated as 0. Duplicate rows
are all counted, other columns are ignored, and an empty batch is committed like any other.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.frames import create_literal_df, sums
from adtally.sources import files

GROUP_KEYS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source STRING, lang STRING, tokenizer STRING, n_docs LONG, n_tokens LONG"
)


def insert_delta(counts: DataFrame) -> DataFrame:
    """Return the delta that adds these documents."""
    return _signed_delta(counts, 1)


def delete_delta(counts: DataFrame) -> DataFrame:
    """Return the delta that removes these documents, given their previously recorded counts."""
    return _signed_delta(counts, -1)


def update_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the delta that replaces ``before`` with ``after``, which may also move documents between groups."""
    return delete_delta(before).unionByName(insert_delta(after))


def _signed_delta(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *(F.col(name).cast("string") for name in GROUP_KEYS),
        F.lit(sign).cast("long").alias("n_docs"),
        (sign * F.coalesce(F.col("n_tokens").cast("long"), F.lit(0))).alias("n_tokens"),
    )


class TokenLedger:
    """A folder of versioned totals, one snapshot per committed batch. Supports only one writer at a time.

    Each version's folder is named after its batch and published with a single rename. The new totals and the
    record that the batch was applied are therefore committed atomically, even if a job fails partway.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        versions = files.matching(self._spark, f"{self._path}/versions/*")
        return [version.rpartition("/")[2].partition("-")[2] for version in versions]

    def totals(self, after: str | None = None) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty group as of batch ``after`` (default: the latest)."""
        batch_ids = self.batches()
        if after is not None:
            batch_ids = batch_ids[: batch_ids.index(after) + 1]
        if not batch_ids:
            return create_literal_df(self._spark, _TOTALS_SCHEMA)
        return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
            self._version(len(batch_ids), batch_ids[-1])
        )

    def commit(self, batch_id: str, delta: DataFrame) -> bool:
        """Apply ``delta`` idempotently. Return True if it was applied, or False if ``batch_id`` is already committed.

        Raises ``ValueError`` and leaves the ledger unchanged if a group would end up with negative totals, or with
        tokens but no documents, since the batch then removes something that was never added.
        """
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
            raise ValueError(
                f"a batch id consists of letters, digits, '_', '.' and '-', unlike {batch_id!r}"
            )
        batch_ids = self.batches()
        if batch_id in batch_ids:
            return False
        totals = (
            self.totals()
            .unionByName(delta)
            .groupBy(*GROUP_KEYS)
            .agg(*sums("n_docs", "n_tokens"))
        )
        with files.TemporaryFolder(self._spark, self._path, "staging") as staging_dir:
            staged_path = f"{staging_dir}/totals"
            totals.filter("n_docs != 0 OR n_tokens != 0").write.parquet(staged_path)
            if (
                invalid_row := self._spark.read.schema(_TOTALS_SCHEMA)
                .parquet(staged_path)
                .filter("n_docs <= 0 OR n_tokens < 0")
                .first()
            ):
                raise ValueError(
                    f"batch {batch_id} takes away more than was added: {invalid_row.asDict()}"
                )
            files.move(
                self._spark, staged_path, self._version(len(batch_ids) + 1, batch_id)
            )
        return True

    def _version(self, number: int, batch_id: str) -> str:
        return f"{self._path}/versions/{number:010d}-{batch_id}"
