"""Tests for partitioned tables and scratch space."""

from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from adtally.session import overridden
from adtally.sources.scratch import materialize, scratch_folder, staged
from adtally.sources.tables import Table, build_scope_predicate
from tests.rows import (
    DAY,
    list_data_files,
    day,
    fact_row,
    make_facts_df,
    make_ingest_marks_df,
    find_rewritten_partitions,
    collect_tuples,
)

EDGE_CASE_SITES = [
    None,
    "",
    " ",
    "MLB ",
    "mla",
    "a/b=c",
    "007",
    "ñ" * 300,
    "__HIVE_DEFAULT_PARTITION__",
]


def test_unwritten_table_reads_as_empty(spark, warehouse):
    assert warehouse.facts.read().dtypes == make_facts_df(spark, []).dtypes
    assert warehouse.facts.read(build_scope_predicate({"MLA": DAY})).isEmpty()


def test_edge_case_site_partition_values_round_trip(spark, warehouse):
    facts_df = make_facts_df(spark, [fact_row(site=site) for site in EDGE_CASE_SITES])
    warehouse.facts.write(facts_df)
    assert collect_tuples(warehouse.facts.read()) == collect_tuples(facts_df)
    assert collect_tuples(
        warehouse.facts.read(warehouse.facts.scope_holding(facts_df))
    ) == collect_tuples(facts_df)


def test_write_replaces_all_partitions_even_in_dynamic_overwrite_mode(spark, warehouse):
    warehouse.facts.write(make_facts_df(spark, [fact_row(day(1))]))
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        warehouse.facts.write(make_facts_df(spark, [fact_row(day(2))]))
    assert collect_tuples(warehouse.facts.read(), "ds") == [(day(2),)]


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_clears_only_partitions_in_scope(spark, warehouse, mode):
    table = warehouse.facts
    table.write(
        make_facts_df(
            spark,
            [
                fact_row(day(offset), site=site)
                for offset in (0, 1)
                for site in ("MLA", "MLB", None)
            ],
        )
    )
    files_before = list_data_files(table)
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        table.replace(
            make_facts_df(spark, [fact_row(day(1), n_prints=99)]),
            f"site = 'MLA' OR site IS NULL AND ds = '{DAY}'",
        )
    dropped_partitions = [
        "ds=2024-01-10/site=MLA",
        "ds=2024-01-10/site=__HIVE_DEFAULT_PARTITION__",
    ]
    assert find_rewritten_partitions(table, files_before) == [
        *dropped_partitions,
        "ds=2024-01-11/site=MLA",
    ]
    assert not any(
        Path(table.path, partition).exists() for partition in dropped_partitions
    )
    assert collect_tuples(table.read("site = 'MLA'"), "ds", "n_prints") == [
        (day(1), 99)
    ]


def test_delete_keeps_rows_where_predicate_is_null(spark, warehouse):
    table = warehouse.facts
    rows = [
        fact_row(n_clicks=5),
        fact_row(n_clicks=None),
        fact_row(day(1)),
        fact_row(site="", n_clicks=5),
        fact_row(site=None),
    ]
    table.write(make_facts_df(spark, rows))
    files_before = list_data_files(table)
    table.delete_where("n_clicks > 99")
    assert list_data_files(table) == files_before
    table.delete_where("n_clicks > 1")
    assert collect_tuples(table.read(), "ds", "site", "n_clicks") == [
        (DAY, None, 1),
        (DAY, "MLA", None),
        (day(1), "MLA", 1),
    ]
    assert not any(
        "2024-01-11" in partition
        for partition in find_rewritten_partitions(table, files_before)
    )


def test_delete_evaluates_subquery_once_and_prunes_partitions(spark, warehouse):
    table = warehouse.facts
    table.write(
        make_facts_df(
            spark,
            [
                fact_row(day(offset), n_prints=n)
                for offset in range(3)
                for n in (10, 20, 60)
            ],
        )
    )
    subqueries = {
        "newest": "SELECT max(ds) FROM {table}",
        "mean": "SELECT avg(n_prints) FROM {table}",
    }
    table.delete_where("ds = newest AND n_prints > mean", **subqueries)
    assert collect_tuples(table.read().filter("n_prints = 60"), "ds") == [
        (day(0),),
        (day(1),),
    ]

    # Corrupt the first day's partition so the delete fails unless that partition is pruned.
    next(Path(table.path).glob(f"ds={DAY}/*/part-*")).write_bytes(b"not Parquet")
    cutoff = Mock(return_value=spark.sql(f"SELECT DATE '{day(1)}'"))
    table.delete_where("ds >= cutoff AND n_prints < 60", cutoff=cutoff)
    assert cutoff.call_count == 1
    assert collect_tuples(table.read(f"ds > '{DAY}'"), "ds", "n_prints") == [
        (day(1), 60)
    ]


def test_empty_subquery_is_null_and_invalid_subqueries_are_rejected(spark, warehouse):
    table = warehouse.facts
    table.write(make_facts_df(spark, [fact_row(), fact_row(day(1))]))
    files_before = list_data_files(table)
    table.delete_where("ds != none", none="SELECT ds FROM {table} WHERE n_prints < 0")
    for subquery in (
        {"days": "SELECT ds FROM {table}"},
        {"ds": "SELECT max(ds) FROM {table}"},
    ):
        with pytest.raises(ValueError, match="subquery"):
            table.delete_where("true", **subquery)
    assert list_data_files(table) == files_before


def test_recover_completes_interrupted_rewrite_exactly_once(spark, warehouse):
    table = warehouse.facts
    scope = build_scope_predicate({"MLA": DAY})
    table.write(
        make_facts_df(
            spark, [fact_row(hour="10"), fact_row(hour="11"), fact_row(site="MLB")]
        )
    )
    original_replace = Table.replace

    def drop_partition_then_raise(self, rows, scope):
        original_replace(self, rows.limit(0), scope)
        raise InterruptedError

    with patch.object(Table, "replace", drop_partition_then_raise), pytest.raises(
        InterruptedError
    ):
        table.rewrite(table.read(scope).filter("hour = '10'"), scope)
    assert collect_tuples(table.read(), "site") == [("MLB",)]

    table.recover()
    assert collect_tuples(table.read(), "site", "hour") == [
        ("MLA", "10"),
        ("MLB", "10"),
    ]
    table.append(make_facts_df(spark, [fact_row(hour="12")]))
    table.recover()
    assert table.read().count() == 3


def test_rewrite_leaves_table_unchanged_when_query_fails(spark, warehouse):
    table = warehouse.marks
    table.write(make_ingest_marks_df(spark, [("MLA", "2024-01-10T10")]))
    with pytest.raises(Exception, match="made to fail"):
        table.rewrite(
            table.read().selectExpr(
                "site", "string(raise_error('made to fail')) AS ds_hour"
            )
        )
    table.recover()
    assert collect_tuples(table.read()) == [("MLA", "2024-01-10T10")]


def test_scratch_uses_shared_directory_and_removes_only_its_own_files(spark, tmp_path):
    (tmp_path / "someone-elses").touch()
    df = make_ingest_marks_df(spark, [("MLA", None)])
    with patch("adtally.sources.scratch.shared_folder", return_value=str(tmp_path)):
        with staged(df, "staged") as staged_df:
            assert collect_tuples(staged_df) == collect_tuples(df)
            assert all(str(tmp_path) in file for file in staged_df.inputFiles())
        assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]
        assert collect_tuples(materialize(df, "kept")) == collect_tuples(df)


def test_scratch_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_spark, "anything")
