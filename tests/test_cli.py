"""End-to-end tests for typical CLI workflows."""

import shutil
from pathlib import Path

import pytest

from adtally.cli import main
from adtally.plans.catalog import get_all_plans
from adtally.streaming.windows import HourlyConversions
from tests.rows import (
    at,
    list_data_files,
    fact_row,
    make_facts_df,
    make_df,
    make_log_df,
    order_row,
    collect_tuples,
)


@pytest.fixture
def run(spark):
    return lambda line: main(line.split(), spark)


def test_list_describes_every_plan(run, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_plans()
    )


def test_pipeline_from_backfill_to_report(spark, run, messy_dir, warehouse, tmp_path):
    common_args = f"--warehouse {warehouse.root} --sites MLA MLB"
    run(f"store-log --data {messy_dir} {common_args}")
    run(f"backfill --data {messy_dir} {common_args} --start 2024-03-01")
    run(f"rewind {common_args}")
    run(f"repair-marks {common_args}")
    run(
        f"publish --data {messy_dir} {common_args} --today 2024-03-09 --minimum-prints 5 --env stage --earlier-clicks"
    )
    run(f"promote {common_args} --env stage")
    run(f"index-artifacts {common_args} --env prod")
    run(
        f"report --plan read_artifacts --data {warehouse.root} --where site='MLB' --out {tmp_path}/entries"
    )
    for command in (
        f"restate-strategy --data {messy_dir}",
        "repair-hours",
        "quarantine",
        "audit --today 2024-03-10",
    ):
        run(f"{command} {common_args}")
    run(
        f"report --plan ctr_lift_report --data {warehouse.root} --end 2024-03-09 --floors 1 2 1 --out {tmp_path}/lift"
    )

    assert (
        warehouse.log.read().count()
        == spark.read.parquet(f"{messy_dir}/ad_log.parquet").count()
    )
    assert (
        len(
            list(
                Path(warehouse.artifacts.root).glob(
                    "prod_ctr_beta_parameters/*/*/parameters.json"
                )
            )
        )
        == 2
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/entries").select("version").distinct()
    ) == [("0.0.2-MLB-Production",)]
    assert warehouse.audit.read().select("execution_date").distinct().count() == 2
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/lift").select("site").distinct()
    ) == [("MLA",), ("MLB",)]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("ingest --today 2024-03-09", "facts"),
        ("catch-up", "facts"),
        ("backfill-clicks --today 2024-03-09", "click_facts"),
    ],
)
def test_ingestion_commands_populate_target_table(
    run, messy_dir, warehouse, command, table
):
    run(f"{command} --data {messy_dir} --warehouse {warehouse.root} --sites MLB")
    assert collect_tuples(
        getattr(warehouse, table).read().select("site").distinct()
    ) == [("MLB",)]


def test_release_and_log_maintenance_commands(spark, run, warehouse):
    for version, days in (("0.0.1", 0), ("0.0.2", 7)):
        artifact_row = {"site": "MLA", "version": version, "body": "{}"}
        artifact_df = make_df(
            spark,
            "site STRING, version STRING, campaign_id BIGINT, body STRING",
            [artifact_row],
        )
        warehouse.artifacts.publish(
            "prod_ctr_beta_parameters", artifact_df, artifact_df, at(10, days=days)
        )
        warehouse.log.append(make_log_df(spark, [order_row(days, at(10))]))
    for command in (
        "roll-back",
        "index-artifacts",
        "expire-releases --now 2024-02-01T00:00Z",
        "compact",
    ):
        run(f"{command} --warehouse {warehouse.root} --env prod")
    assert collect_tuples(warehouse.artifact_lines.read(), "version") == [
        ("0.0.2",),
        ("0.0.3-MLA-Production",),
    ]
    assert (warehouse.log.read().count(), len(list_data_files(warehouse.log))) == (2, 1)


def test_backfill_overwrites_facts_only_with_replace_flag(
    spark, run, messy_dir, warehouse
):
    warehouse.facts.write(make_facts_df(spark, [fact_row()]))
    backfill_command = (
        f"backfill --data {messy_dir} --warehouse {warehouse.root} --start 2042-01-01"
    )
    with pytest.raises(SystemExit):
        run(backfill_command)
    assert warehouse.facts.read().count() == 1
    run(f"{backfill_command} --replace")
    assert warehouse.facts.read().count() == 0


def test_stream_reads_landing_directory(spark, run, messy_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{messy_dir}/ad_log.parquet", tmp_path / "landing")
    run(
        f"stream --job clean-events --landing {tmp_path}/landing --folder {tmp_path}/job --files-per-batch 1"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/job/output").select("kind").distinct().count()
        == 3
    )


def test_close_flag_flushes_open_windows(spark, run, tmp_path):
    make_log_df(spark, [order_row(1, at(10))]).write.parquet(f"{tmp_path}/landing")
    for flag, n_hours in (("", 0), ("--close", 1)):
        run(
            f"stream --job hourly-conversions --landing {tmp_path}/landing --folder {tmp_path}/job {flag}"
        )
        assert (
            HourlyConversions(spark=spark, folder=f"{tmp_path}/job").output().count()
            == n_hours
        )


@pytest.mark.parametrize(
    "line",
    [
        "publish --data in --warehouse out",
        "rewind --warehouse mistyped",
        "promote --warehouse mistyped",
        "rewind --warehouse out --window-days 0",
        "report --plan creative_totals --data in --today 2024-03-01",
        "stream --job fact-upserts --landing in --folder out",
    ],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)
