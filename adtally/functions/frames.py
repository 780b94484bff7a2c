"""Generic DataFrame transformations and helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.functions.literals import literal

# Maximum size of the broadcast Bloom filter in 64-bit words: one byte per key for two million keys.
_SIEVE_WORDS = 1 << 18


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per join key, using null-safe equality.

    If null keys should not match, drop them from ``table`` first. Null-safe equality is still used in that
    case because it gives each side its own shuffle. AQE splits a skewed key only when the join reads
    directly from two shuffles, which is not true of a plain join to an aggregate on the same keys.
    There is no broadcast hint: Spark broadcasts ``table`` only if it is small enough.
    """
    # Keys are listed from coarse to fine. Reverse them, as a sort-merge join is fastest with a selective first key.
    key_aliases = {key: f"{key}_of_table" for key in reversed(keys)}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_may_match(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``may_match`` flag: true for every row whose keys are in ``table`` (null-safe), plus some false positives.

    Key types must match on both sides. ``rows`` is not shuffled: the keys of ``table`` are broadcast as a Bloom
    filter of bounded size, so additional keys only increase the false positive rate.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    bloom_exprs = (
        f"{key_hash} & {_SIEVE_WORDS - 1} AS sieve_word",
        f"{bitmask} AS sieve_bits",
    )
    bloom = (
        table.selectExpr(*bloom_exprs)
        .groupBy("sieve_word")
        .agg(F.expr("bit_or(sieve_bits) AS sieve_set"))
    )
    joined = rows.selectExpr("*", *bloom_exprs).join(
        F.broadcast(bloom), "sieve_word", "left"
    )
    may_match = "(sieve_set & sieve_bits) <=> sieve_bits AS may_match"
    return joined.selectExpr("* EXCEPT (sieve_word, sieve_bits, sieve_set)", may_match)


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows that pass the Bloom filter in :func:`with_may_match`."""
    return with_may_match(rows, table, keys).filter("may_match").drop("may_match")


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, regardless of how many filters use it.

    Catalyst inlines a projected expression into each predicate it pushes down, but predicates on a
    generator's output are not pushed down.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the same name and 0 if all values are null."""
    return [F.expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    bucket_size: int,
    **sum_cols: str,
) -> DataFrame:
    """Add running sums per group, up to and including each row's integer ``position``.

    ``sum_cols`` maps output names to input columns. Sums are computed within buckets of ``bucket_size`` positions
    and then across buckets, so a large group is spread over many tasks. ``rows`` is read twice.
    """
    rows = rows.withColumn("stretch", F.expr(f"floor({position} / {bucket_size})"))
    bucket_keys = (*keys, "stretch")
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = rows.groupBy(*bucket_keys).agg(*sums(*sum_cols.values()))
    offsets = offsets.select(
        *bucket_keys,
        *(
            F.sum(column).over(prior_window).alias(name)
            for name, column in sum_cols.items()
        ),
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(position)
    totals = {
        name: F.zeroifnull(name) + F.sum(column).over(bucket_window)
        for name, column in sum_cols.items()
    }
    return (
        lookup_join(rows, offsets.dropna(subset=list(sum_cols)), bucket_keys)
        .withColumns(totals)
        .drop("stretch")
    )


def filter_date_range(
    rows: DataFrame, start: date | None, end: date | None, column: str = "ds"
) -> DataFrame:
    """Keep the rows with ``start <= column < end``. Either bound may be ``None``."""
    if start is not None:
        rows = rows.filter(F.col(column) >= start)
    if end is not None:
        rows = rows.filter(F.col(column) < end)
    return rows


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literals inlined in the query plan, so no Python worker is needed."""
    records = [f"struct({', '.join(map(literal, row))})" for row in rows]
    array_expr = f"CAST(array({', '.join(records)}) AS ARRAY<STRUCT<{schema}>>)"
    return spark.sql(f"SELECT * FROM inline({array_expr}) WHERE {bool(records)}")


def create_sites_df(spark: SparkSession, sites: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one row per site, for reports that must include sites without data."""
    return create_literal_df(spark, "site STRING", [(site,) for site in sites])
