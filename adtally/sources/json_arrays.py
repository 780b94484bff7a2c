"""Splittable reader for files that each contain a single JSON array, of any size and formatting.

A task that starts mid-file does not know its nesting depth or whether it is inside a string. Spark's text reader
assigns byte ranges to tasks, and each task splits its range into *pieces* and summarizes each piece for both possible
start states (``readings``): outside a string and inside one. A prefix scan over these small summaries resolves each
piece's actual state and finds a top-level comma to split on, if it has one. The text between two splits is a *chunk*.

Chunks are parsed independently as arrays, and a file is valid if and only if all its chunks are. After an unmatched
quote or bracket, no top-level comma would be recognized and the rest of the file would become a single chunk. Files
that are unbalanced or do not start with an array are therefore rejected before their chunks are assembled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtally.functions.frames import create_literal_df
from adtally.functions.payload import with_parsed_json, mark_bracketed_strings
from adtally.session import register_pickle_by_value
from adtally.sources import files
from adtally.sources.scratch import staged, written_to

register_pickle_by_value(__name__)

_PIECE_KEY = ("file_id", "range_start", "number")
_PIECE_SCHEMA = """
    file_id BIGINT, range_start BIGINT, number BIGINT, data BINARY, n_bytes BIGINT, n_quotes BIGINT, opens BOOLEAN,
    readings ARRAY<STRUCT<depth_change: BIGINT, comma: INT, comma_depth: BIGINT>>
"""

_QUOTE, _COMMA = b'",'
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


def array_elements(
    spark: SparkSession, paths: Sequence[str], staging_dir: str
) -> DataFrame:
    """Read UTF-8 JSON array files into one row per element, with its source ``file`` and JSON text ``body``.

    ``body`` is null for non-object elements, and an empty array produces one such row. A file that is malformed at any
    point, or is not an array, produces no rows. The result is read lazily from ``staging_dir``, which must not exist
    yet and is the caller's to clean up.
    """
    if not paths:
        return create_literal_df(spark, "file STRING, body STRING")
    patterns = list(map(files.as_pattern, paths))
    file_id_expr = "xxhash64(_metadata.file_path) AS file_id"
    fragments = spark.read.text(patterns, lineSep=",").selectExpr(
        file_id_expr,
        "_metadata.file_block_start AS range_start",
        "binary(value) AS fragment",
    )
    with staged(_assemble_pieces(fragments), "json-pieces") as pieces:
        chunks = written_to(_parse_chunks(_build_chunks(pieces)), staging_dir)
    # The reader silently drops a trailing comma or byte order mark. Both are invalid, so check the file length too.
    file_validity = chunks.groupBy("file_id", "length").agg(
        F.expr("bool_and(objects IS NOT NULL) AS is_valid")
    )
    listing = spark.read.load(patterns, "binaryFile").selectExpr(
        file_id_expr, "path AS file", "length"
    )
    # Safe to broadcast: there is at most one row per input path.
    valid_files = F.broadcast(
        listing.join(file_validity.where("is_valid"), ["file_id", "length"])
    )
    return chunks.join(valid_files, "file_id").select(
        "file", F.explode_outer("objects").alias("body")
    )


def _assemble_pieces(fragments: DataFrame) -> DataFrame:
    """Rejoin comma-delimited fragments into pieces, batch by batch. All but a file's first piece start with a comma."""
    schema = StructType.fromDDL(_PIECE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def join_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_range, piece_number = None, 0
        for batch in batches:
            ranges = np.column_stack([batch["file_id"], batch["range_start"]])
            boundaries = np.flatnonzero((ranges[1:] != ranges[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(ranges)]):
                file_id, range_start = range_key = ranges[start].tolist()
                current_range, piece_number = range_key, (
                    piece_number + 1 if range_key == current_range else 0
                )
                joined = pc.binary_join(
                    pa.ListArray.from_arrays([start, end], batch["fragment"]), b","
                )[0].as_py()
                data = b"," + joined if range_start or piece_number else joined
                piece = {
                    "file_id": file_id,
                    "range_start": range_start,
                    "number": piece_number,
                    "data": data,
                }
                yield pa.RecordBatch.from_pylist(
                    [piece | _summarize_piece(data)], arrow_schema
                )

    return fragments.mapInArrow(join_fragments, schema)


def _summarize_piece(data: bytes) -> dict:
    """Summarize a piece, including its net depth change and first minimum-depth comma for each start state."""
    byte_values = np.frombuffer(re.sub(rb"(?s)\\.", b"  ", data), np.uint8)
    after_odd_quotes = np.logical_xor.accumulate(byte_values == _QUOTE)
    state_summaries = []
    for outside_string in (~after_odd_quotes, after_odd_quotes):
        depth_deltas = _DEPTH_DELTAS[byte_values] * outside_string
        summary = {"depth_change": int(depth_deltas.sum())}
        if len(
            comma_offsets := np.flatnonzero(outside_string & (byte_values == _COMMA))
        ):
            depths = depth_deltas.cumsum()[comma_offsets]
            summary |= {
                "comma": int(comma_offsets[depths.argmin()]),
                "comma_depth": int(depths.min()),
            }
        state_summaries.append(summary)
    n_quotes = int(np.count_nonzero(byte_values == _QUOTE))
    starts_array = data.lstrip().startswith(b"[")
    return {
        "n_bytes": len(data),
        "n_quotes": n_quotes,
        "opens": starts_array,
        "readings": state_summaries,
    }


def _build_chunks(pieces: DataFrame) -> DataFrame:
    """Assemble each file's pieces into numbered chunks. The prefix scan uses only piece summaries, not their bytes."""
    file_window = Window.partitionBy("file_id")
    prefix_window = file_window.orderBy("range_start", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_balanced = (F.sum("n_quotes").over(file_window) % 2 == 0) & (
        F.sum("reading.depth_change").over(file_window) == 0
    )
    states = (
        pieces.drop("data")
        .withColumn(
            "reading",
            F.get(
                "readings",
                (F.zeroifnull(F.sum("n_quotes").over(prefix_window)) % 2).cast("int"),
            ),
        )
        .withColumn(
            "depth", F.zeroifnull(F.sum("reading.depth_change").over(prefix_window))
        )
        .withColumn(
            "cut", F.expr("IF(depth + reading.comma_depth = 1, reading.comma, NULL)")
        )
        .withColumn("earlier_cuts", F.count("cut").over(prefix_window))
        .withColumns(
            {
                "last_chunk": F.count("cut").over(file_window),
                "length": F.sum("n_bytes").over(file_window),
            }
        )
        .withColumn("may_be_valid", F.bool_or("opens").over(file_window) & is_balanced)
        .where("may_be_valid")
    )
    split_expr = "IF(cut IS NULL, array(data), array(substring(data, 1, cut), substring(data, cut + 2)))"
    sorted_parts_expr = (
        "sort_array(collect_list(struct(range_start, number, string(part) AS part)))"
    )
    return (
        pieces.select(*_PIECE_KEY, "data")
        .join(states, list(_PIECE_KEY))
        .selectExpr("*", f"posexplode({split_expr}) AS (side, part)")
        .groupBy(
            "file_id", F.expr("earlier_cuts + side AS chunk"), "last_chunk", "length"
        )
        .agg(F.expr(f"array_join({sorted_parts_expr}.part, '') AS text"))
    )


def _parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse each chunk into ``objects``, or null if malformed. A chunk may be empty only in a single-chunk file."""
    array_expr = "try_validate_utf8(IF(chunk = 0, '', '[') || text || IF(chunk = last_chunk, '', ']'))"
    parsed_df = with_parsed_json(
        chunks.withColumn("text", F.expr(array_expr)),
        "elements",
        "text",
        "ARRAY<STRING>",
    )
    marked_elements = F.from_json(mark_bracketed_strings("text", " "), "ARRAY<STRING>")
    objects = F.zip_with(
        "elements",
        marked_elements,
        lambda element, marked: F.when(marked.startswith("{"), element),
    )
    is_complete = F.expr("array_size(elements) > 0 OR last_chunk = 0")
    return parsed_df.select(
        "file_id", "length", F.when(is_complete, objects).alias("objects")
    )
