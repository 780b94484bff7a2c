"""Letting some members of each group meet all the others, however large the group, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.frames import lookup_join
from adtally.llm.steps import Columns, Layout

TILE_CAPACITY = 1 << 20


def map_tiles(
    members: DataFrame,
    details: DataFrame,
    group: str,
    load: Column,
    kernel: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Run ``kernel`` on tiles, in one of which each member that is ``outside`` meets each member of its group.

    A group is a grid with its outsiders dealt over the rows and all members over the columns, each of which
    takes an integer ``load`` of about :data:`CAPACITY`. A tile holds the outsiders of its row, marked as ``probing``,
    and the members of its column, each with the ``details`` of its ``node``. Groups without an outsider have no tile.
    """
    layout = Layout(schema)

    def apply(tile: pa.Table) -> pa.Table:
        return layout.table(kernel(tile))

    apply.__name__ = kernel.__name__
    grids = members.groupBy(group).agg(
        F.ceil(F.sum(F.when(F.col("outside"), load)) / TILE_CAPACITY).alias("n_rows"),
        F.ceil(F.sum(load) / TILE_CAPACITY).alias("n_columns"),
    )
    placed = lookup_join(members, grids.filter("n_rows > 0"), [group], "inner").join(
        details, "node"
    )
    tiles = placed.select("*", F.inline(_assign_tiles())).drop("n_rows", "n_columns")
    return tiles.groupBy(group, "row", "column").applyInArrow(apply, layout.spark)


def _assign_tiles() -> Column:
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    row = F.pmod(F.xxhash64("node"), n_rows)
    column = F.pmod(F.xxhash64("node"), n_columns)

    def tile(row: Column, column: Column, probing: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(probing).alias("probing")
        )

    down = F.transform(
        F.sequence(F.lit(0), n_rows - 1), lambda each: tile(each, column, False)
    )
    across = F.transform(
        F.sequence(F.lit(0), n_columns - 1), lambda each: tile(row, each, True)
    )
    return F.when(F.col("outside"), F.concat(down, across)).otherwise(down)
