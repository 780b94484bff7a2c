"""Tests that intermediate results are cleaned up when their scratch scope exits."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from adtally.cli import main
from adtally.sources import files
from adtally.sources.scratch import materialize, scratch_folder, scratch_scope, staged


@pytest.fixture
def scratch(tmp_path, monkeypatch):
    """Redirect the shared scratch directory to an isolated temporary path."""
    monkeypatch.setattr(
        "adtally.sources.scratch.shared_folder", lambda spark: str(tmp_path / "scratch")
    )
    return tmp_path / "scratch"


def list_scratch_prefixes(scratch_dir):
    return sorted(path.name.rpartition("-")[0] for path in scratch_dir.iterdir())


def test_scope_cleans_up_only_its_own_results_even_on_error(spark, scratch):
    unscoped_df = materialize(spark.range(1), "unscoped")
    with scratch_scope():
        outer_df = materialize(spark.range(2), "outer")
        with pytest.raises(InterruptedError), scratch_scope(), staged(
            outer_df, "staged"
        ) as staged_df:
            materialize(staged_df, "inner")
            raise InterruptedError
        assert outer_df.count() == 2 and list_scratch_prefixes(scratch) == [
            "outer",
            "unscoped",
        ]
    assert unscoped_df.count() == 1 and list_scratch_prefixes(scratch) == ["unscoped"]


def test_scope_preserves_results_from_other_threads(spark, scratch):
    with scratch_scope(), ThreadPoolExecutor(1) as pool:
        scratch_dir = pool.submit(scratch_folder, spark, "other").result()
    assert files.exists(spark, scratch_dir.path)


def test_cli_command_cleans_up_scratch_and_keeps_output(
    spark, scratch, messy_dir, tmp_path
):
    main(
        [
            "report",
            "--plan",
            "creative_fatigue",
            "--data",
            messy_dir,
            "--out",
            f"{tmp_path}/result",
        ],
        spark,
    )
    assert (
        list_scratch_prefixes(scratch) == []
        and not spark.read.parquet(f"{tmp_path}/result").isEmpty()
    )
