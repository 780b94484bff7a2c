"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory. All stages except the
last preserve their input columns. See each stage's operator for how it handles null and empty texts, duplicate rows
and empty tables.

If a filter has too few labels to train a model, it logs a warning and keeps every document. In ``strict`` mode, the
command-line default, it raises :class:`NoUsableModelError` instead.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.language import fit_language_model, filter_by_language
from adtally.llm.near_duplicates import drop_near_duplicates
from adtally.llm.packing import pack_documents, assemble_sequences
from adtally.llm.quality import drop_low_quality, fit_quality_model
from adtally.llm.repeated_spans import remove_repeated_spans
from adtally.llm.steps import temp_column_name, workspace
from adtally.llm.tokenizer import Tokenizer
from adtally.session import build_session
from adtally.sources.inputs import read_with_inferred_schema
from adtally.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)


class NoUsableModelError(RuntimeError):
    """Raised when a strict filter has non-empty input but cannot train a usable model."""


def filter_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, strict: bool = False
) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table in ``sf_dir``."""
    model = fit_quality_model(docs, read_with_inferred_schema(spark, sf_dir, "labels"))
    if not model.can_filter:
        return _skip_filter(
            docs, "too few documents are labelled good, or none bad", strict
        )
    return drop_low_quality(docs, model)


def filter_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    strict: bool = False,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents identified as one of ``languages`` (default: any language in the ``lang`` column)."""
    model = fit_language_model(docs)
    if model.between is None:
        return _skip_filter(docs, "no document with letters has a language", strict)
    return filter_by_language(docs, model, languages)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the one with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans from each text and recompute ``n_chars`` if present. No rows are dropped."""
    count_cols = temp_column_name(), temp_column_name()
    df = remove_repeated_spans(docs, names=count_cols).drop(*count_cols)
    return (
        df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, returning each piece with its token IDs and their CRC32."""
    return pack_documents(docs, Tokenizer()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", drop_near_copies),
    ("repeated_spans", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    strict: bool = False,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    stage_options = {
        "quality": {"strict": strict},
        "language": {"strict": strict, "languages": languages},
    }
    with workspace(spark, "corpus-pipeline") as materialize:
        for name, stage in cleaning_stages:
            with scratch_scope():
                docs = materialize(
                    stage(spark, docs, sf_dir, **stage_options.get(name, {}))
                )
        return final_stage(spark, docs, sf_dir)


def _skip_filter(docs: DataFrame, reason: str, strict: bool) -> DataFrame:
    if not docs.isEmpty():
        if strict:
            raise NoUsableModelError(reason)
        logger.warning("A filter keeps every document, because %s", reason)
    return docs


def main() -> None:
    """Run the pipeline and write the training sequences to Parquet."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--out", required=True, help="new folder to write the sequences to as Parquet"
    )
    parser.add_argument(
        "--languages",
        nargs="+",
        help="the languages to keep (default: all that are labelled)",
    )
    parser.add_argument(
        "--lenient", action="store_true", help="skip a filter that has too few labels"
    )
    args = parser.parse_args()
    with scratch_scope():
        pieces = run(
            build_session("adtally corpus pipeline"),
            args.data,
            not args.lenient,
            args.languages,
        )
        assemble_sequences(pieces).write.parquet(args.out)


if __name__ == "__main__":
    main()
