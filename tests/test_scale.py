"""Physical plan tests for scalability properties that results on small datasets cannot reveal."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adtally.functions.frames import with_running_sums
from adtally.operators import attribution, events, facts
from adtally.plans.catalog import get_all_plans
from adtally.session import overridden
from adtally.sources.inputs import read_input
from adtally.sources.scratch import materialize, written_to
from adtally.sources.tables import build_scope_predicate
from tests.rows import DAY, list_data_files, day, fact_row, make_facts_df

# Makes Spark handle a few thousand rows the way it would handle billions under the usual thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}

# Maximum number of input table scans per plan, including its materialized intermediate steps.
EXPECTED_SCAN_COUNTS = {
    "clean_prints": 1,
    "attribute_clicks": 2,
    "hourly_facts": 4,
    "backfill_daily_fast": 1,
    "click_outcomes": 2,
    "click_window_sweep": 2,
    "click_delay_quantiles": 2,
    "heavy_user_agents": 1,
    "approx_campaign_reach": 1,
    "conversion_leakage": 2,
    "served_parameter_mix": 3,
    "release_calibration": 5,
    "creative_fatigue": 2,
    "creative_posteriors": 1,
    "output_quality_suite": 1,
    "best_creative_probability": 1,
    "leader_traffic_share": 2,
    "lift_ranking": 1,
    "line_item_drilldown": 1,
    "creative_pivot": 1,
    "delivery_gaps": 1,
    "audit_artifacts": 1,
    "artifact_release_changes": 2,
}


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df):
    """Execute ``df`` and return the number of rows written by each shuffle."""
    df.collect()
    row_counts = {}
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            row_counts[node.id()] = (
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        children = [node.children().apply(i) for i in range(node.children().size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return list(row_counts.values())


@pytest.mark.parametrize("name", EXPECTED_SCAN_COUNTS)
def test_plans_reuse_scans_and_use_only_equi_joins(spark, messy_dir, name):
    intermediate_plans = []

    def capture_plan_and_write(df, *args):
        intermediate_plans.append(get_final_plan(df))
        return written_to(df, *args)

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with overridden(spark, conf), patch(
        "adtally.sources.scratch.written_to", capture_plan_and_write
    ):
        plan = get_final_plan(get_all_plans()[name](spark, messy_dir)) + "".join(
            intermediate_plans
        )
    assert 1 <= plan.count(messy_dir) <= EXPECTED_SCAN_COUNTS[name]
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


def test_payload_is_parsed_once_after_filter_pushdown(spark, messy_dir):
    plan = get_final_plan(events.select_prints(read_input(spark, messy_dir, "ad_log")))
    assert plan.count("from_json(") == plan.count("lower(") == 1
    assert re.search(r"PushedFilters: \[.*In\(site", plan)


def test_scope_predicate_prunes_partitions(spark, warehouse):
    warehouse.facts.write(
        make_facts_df(
            spark,
            [fact_row(day(-1)), fact_row(), fact_row(day(1)), fact_row(site="MLB")],
        )
    )
    plan = get_final_plan(warehouse.facts.read(build_scope_predicate({"MLA": DAY})))
    assert "InMemoryFileIndex(2 paths)" in plan
    assert re.search(
        r"PartitionFilters: \[.*site#\d+ = MLA.*ds#\d+ >= 2024-01-10", plan
    )


@pytest.fixture(scope="module")
def storm(spark):
    """Return skewed events where a third share one print ID, so a self-join would yield a billion pairs."""
    return spark.range(99_000, numPartitions=8).selectExpr(
        "string(id) AS id",
        "'MLA' AS site",
        "IF(id % 3 = 0, 'hot', string(id)) AS print_id",
        "string(IF(id < 0, id, NULL)) AS user_id",
        "timestamp_seconds(id) AS ts",
        "IF(id % 3 = 0, 0, id) AS campaign_id",
    )


def test_skewed_print_id_is_split_across_tasks(spark, storm):
    with overridden(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(
            attribution.with_click_delay(storm, storm).agg(
                F.max("id"), F.sum("delay_ms")
            )
        )
    assert plan.count("skew=true") == plan.count("Join") == 3


def test_null_print_ids_do_not_cause_skew_without_aqe(spark, storm):
    prints_df = storm.withColumn("print_id", F.expr("nullif(print_id, 'hot')"))
    with overridden(spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}):
        by_partition = attribution.with_click_delay(prints_df, storm).groupBy(
            F.spark_partition_id()
        )
        partition_counts = by_partition.agg(
            F.count("*").alias("n_prints"), F.count("delay_ms").alias("n_clicked")
        ).collect()
    assert [
        sum(row[name] for row in partition_counts) for name in ("n_prints", "n_clicked")
    ] == [99_000, 66_000]
    assert max(row.n_prints for row in partition_counts) < 2_000


def test_unclicked_prints_are_shuffled_only_by_id_and_for_deduplication(
    spark, sample_dir
):
    log_df = read_input(spark, sample_dir, "ad_log")
    prints_df = events.select_prints(log_df)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_sizes = get_shuffle_row_counts(
            attribution.attribute_clicks(prints_df, events.select_clicks(log_df))
        )
    assert sum(size > prints_df.count() / 2 for size in shuffle_sizes) == 2


def test_index_lookup_shuffles_only_requested_keys(spark, warehouse, storm):
    warehouse.first_clicks.append(storm.withColumn("ds", F.lit(DAY)))
    with overridden(spark, LARGE_SCALE_CONF):
        matched_df = warehouse.first_clicks.matching(
            materialize(storm.filter("id IN ('1', '2')"), "batch")
        )
        assert max(get_shuffle_row_counts(matched_df)) == matched_df.count() == 2


def test_bucketed_running_sums_match_single_window(storm):
    df = storm.selectExpr(
        "campaign_id", "bigint(id) - 50000 AS position", "bigint(id) % 7 AS n"
    )
    expected_sum = F.sum("n").over(
        Window.partitionBy("campaign_id").orderBy("position")
    )
    result_df = with_running_sums(df, ["campaign_id"], "position", 1000, so_far="n")
    assert (
        result_df.withColumn("plain", expected_sum).filter("so_far = plain").count()
        == 99_000
    )


def test_skewed_campaign_is_split_across_tasks(spark, storm):
    strategies_df = storm.groupBy("campaign_id").agg(F.max("site").alias("strategy"))
    with overridden(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(
            facts.attach_strategy(storm, strategies_df).agg(
                F.max("id"), F.count("strategy")
            )
        )


def test_matches_are_counted_without_materializing_pairs(storm):
    counts_df = attribution.with_click_count(storm, storm, click_window=0)
    assert counts_df.agg(F.sum("n_matches")).first()[0] == 66_000 + 33_000 * 33_001 // 2


def test_large_partition_is_written_by_multiple_tasks(spark, warehouse, storm):
    literal_columns = {
        column: F.lit(value)
        for column, value in fact_row(sample_type="").items()
        if column != "n_prints"
    }
    with overridden(spark, LARGE_SCALE_CONF):
        warehouse.facts.write(
            storm.select(F.xxhash64("id").alias("n_prints")).withColumns(
                literal_columns
            )
        )
    assert len(list_data_files(warehouse.facts)) > 1
