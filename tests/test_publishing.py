"""Tests for the production publishing job and the artifacts loaded by the bidder."""

import json
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from adtally.jobs import publishing
from adtally.jobs.ingestion import IngestionJob
from adtally.operators import artifacts
from adtally.plans.publishing import publish_numbered_releases, site_artifact_documents
from adtally.session import overridden
from adtally.settings import PRODUCTION, Settings
from adtally.sources import files
from adtally.sources.artifacts import ArtifactStore
from tests.rows import (
    DAY,
    at,
    make_campaigns_df,
    click_row,
    day,
    fact_row,
    make_facts_df,
    make_df,
    make_log_df,
    print_row,
    collect_tuples,
)

SETTINGS = Settings(sites=("MLA", "MLB", "MEC"), minimum_prints=3)

# MLA has an eligible creative, MLB is active with too few impressions, and MEC has been inactive for over a week.
LOG = [
    *(print_row(f"p{i}", at(10 + i % 2, days=-1)) for i in range(4)),
    click_row("p0", at(12, days=-1)),
    print_row("open hour", at(9)),
    *(print_row(f"b{hour}", at(hour, days=-7), site="MLB") for hour in (9, 10)),
    print_row("c", at(9, days=-8), site="MEC"),
]
LINE_ITEM = {
    "line_item": 11,
    "creatives": [{"creative_id": 101, "alpha": 2.0, "beta": 4.0}],
    "default": {"alpha": 1.5, "beta": 2.5},
    "epsilon": 0.2,
}
DOCUMENTS = {
    "MLA": [{"campaign_id": 1, "line_items": [LINE_ITEM]}],
    "MLB": [],
    "MEC": [{}],
}


def run_publish(spark, warehouse, log=LOG, **kwargs):
    return publishing.publish_parameters(
        make_log_df(spark, log),
        make_campaigns_df(spark),
        warehouse,
        DAY,
        SETTINGS,
        **kwargs,
    )


def load(store, artifact_name=SETTINGS.artifact_name, version="*"):
    """Load each site's published JSON document as the bidder would."""
    paths = list(
        Path(store.root, artifact_name).glob(f"site=*/version={version}/[!.]*")
    )
    documents = {
        path.parts[-3].removeprefix("site="): json.loads(
            path.read_text(encoding="utf-8")
        )
        for path in paths
    }
    assert len(documents) == len(paths)
    return documents


def test_publishes_one_file_per_site_and_audits_active_sites(spark, warehouse):
    warehouse.facts.write(make_facts_df(spark, [fact_row(day(-2), site="MEC")]))
    assert run_publish(spark, warehouse) == publishing.PublishResult(
        "0.0.1", ("MLA", "MLB"), ()
    )
    published = load(warehouse.artifacts)
    assert published == DOCUMENTS
    assert json.dumps(published["MLA"]) == json.dumps(
        DOCUMENTS["MLA"]
    ), "the order of the keys differs"
    assert warehouse.facts.read("site = 'MEC'").count() == 1
    audit_df = warehouse.audit.read()
    assert collect_tuples(
        audit_df,
        "site",
        "process",
        "success_statistics.evaluated_expectations",
        "success",
    ) == [
        ("MLA", "artifact_data", 13, True),
        ("MLA", "init_data", 25, True),
        ("MLB", "artifact_data", 13, True),
        ("MLB", "init_data", 25, True),
    ]


def test_publishes_placeholders_when_all_sites_are_inactive(spark, warehouse):
    assert run_publish(spark, warehouse, log=[]).active_sites == ()
    assert load(warehouse.artifacts) == dict.fromkeys(SETTINGS.sites, [{}])


def test_failed_checks_block_publishing_only_in_strict_mode(spark, warehouse):
    warehouse.facts.write(make_facts_df(spark, [fact_row(day(-9), n_clicks=50)]))
    with pytest.raises(publishing.ChecksFailedError):
        run_publish(spark, warehouse, strict=True)
    assert load(warehouse.artifacts) == {}
    assert run_publish(spark, warehouse).failed_suites == (("MLA", "artifact_data"),)
    assert load(warehouse.artifacts).keys() == DOCUMENTS.keys()


@pytest.mark.parametrize(
    "stop",
    [(ArtifactStore, "publish"), (IngestionJob, "record_marks")],
    ids=["files", "marks"],
)
def test_retry_produces_same_facts_and_artifacts(spark, warehouse, stop):
    with patch.object(*stop, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        run_publish(spark, warehouse)
    facts_before = collect_tuples(warehouse.facts.read())
    run_publish(spark, warehouse)
    assert collect_tuples(warehouse.facts.read()) == facts_before
    assert load(warehouse.artifacts) == DOCUMENTS


def test_large_artifact_written_by_multiple_tasks_is_one_sorted_array(spark, warehouse):
    lines_df = spark.range(20_000, numPartitions=7).selectExpr(
        "IF(id % 3 = 0, 'MLA', 'MLB') AS site",
        "id AS campaign_id",
        "to_json(struct(id AS campaign_id)) AS body",
    )
    conf = {
        "spark.sql.files.maxRecordsPerFile": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, conf):
        warehouse.artifacts.publish(
            "big",
            lines_df.select("site", F.lit("1").alias("version")).distinct(),
            lines_df,
        )
    assert load(warehouse.artifacts, "big")["MLA"] == [
        {"campaign_id": campaign_id} for campaign_id in range(0, 20_000, 3)
    ]
    assert collect_tuples(
        warehouse.artifacts.lines("big"), "site", "body"
    ) == collect_tuples(lines_df, "site", "body")


def test_same_day_runs_create_separate_releases(spark, warehouse):
    assert [run_publish(spark, warehouse, log).version for log in (LOG, [])] == [
        "0.0.1",
        "0.0.2",
    ]
    assert load(warehouse.artifacts, version="0.0.1-*-Test") == DOCUMENTS
    assert load(warehouse.artifacts, version="0.0.2-*-Test") == dict.fromkeys(
        SETTINGS.sites, [{}]
    )


def test_publish_is_atomic_per_site_when_interrupted(spark, warehouse):
    store = warehouse.artifacts
    original_move = files.move
    lines_df = make_df(
        spark,
        "site STRING, campaign_id LONG, body STRING",
        [{"site": site, "body": "{}"} for site in "AB"],
    )

    def move_then_fail_on_second_site(spark, source, target):
        original_move(spark, source, target)
        if "site=B" in source:
            raise InterruptedError

    store.publish("name", lines_df.withColumn("version", F.lit("1")), lines_df)
    with patch.object(files, "move", move_then_fail_on_second_site), pytest.raises(
        InterruptedError
    ):
        store.publish("name", lines_df.withColumn("version", F.lit("2")), lines_df)
    assert (load(store, "name", "1"), load(store, "name", "2")) == (
        {"A": [{}], "B": [{}]},
        {"A": [{}]},
    )
    store.publish("name", lines_df.withColumn("version", F.lit("2")), lines_df.limit(0))
    assert load(store, "name", "2") == {"A": [{}], "B": []}


def test_release_numbers_increment_from_highest_valid_version(plan):
    versions = [
        "0.0.99-MLA-Test",
        "0.0.0100-X",
        "0.0.1234567890-X",
        "0.0.500",
        "1.0.700-X",
    ]
    rows = [
        fact_row(day(-1), n_prints=500),
        fact_row(DAY, n_prints=500, creative_id=102),
    ]
    actual = plan(
        "publish_numbered_releases",
        columns=["version", "published_at", "creative_id"],
        hourly_counts=rows,
        artifact_lines=[{"version": version} for version in versions],
        today=DAY,
        settings=Settings(sites=("MLB", "MLA"), env="prod"),
    )
    assert actual == [
        ("0.0.101-MLA-Production", at(14), 101),
        ("0.0.101-MLB-Production", at(14), None),
        ("0.0.102-MLA-Production", at(18), 101),
        ("0.0.102-MLA-Production", at(18), 102),
        ("0.0.102-MLB-Production", at(18), None),
    ]


def write_external_file(root, content, version="1"):
    path = Path(root, "imported", "site=MLA", f"version={version}", "parameters.json")
    path.parent.mkdir(parents=True)
    path.write_bytes(content)


@pytest.mark.parametrize("indent", [None, 2])
def test_external_file_is_read_and_promoted_regardless_of_formatting(warehouse, indent):
    store = warehouse.artifacts
    write_external_file(
        store.root, json.dumps(DOCUMENTS["MLA"] * 2, indent=indent).encode()
    )
    lines_df = store.lines("imported")
    assert (
        collect_tuples(artifacts.explode_creative_entries(lines_df, keep=["site"]))
        == [("MLA", 1, 11, 101, 2, 4, 1.5, 2.5, 0.2)] * 2
    )
    assert collect_tuples(artifacts.find_defects(lines_df), "defect", "n_cases") == [
        ("repeated_campaign", 2)
    ]
    publishing.promote(lines_df, store, "imported")
    assert load(store, PRODUCTION.artifact_name) == {"MLA": DOCUMENTS["MLA"] * 2}


# Intentionally malformed artifact file contents.
MALFORMED_ARTIFACTS = [
    b"",
    b'[{"campaign_id": 1}',
    b'{"campaign_id": 1}',
    b"[] []",
    b"null",
    b'[{"x": "\xff"}]',
]


@pytest.mark.parametrize("content", MALFORMED_ARTIFACTS[:2])
def test_malformed_file_is_not_promoted_as_empty_artifact(warehouse, content):
    store = warehouse.artifacts
    write_external_file(store.root, content)
    with pytest.raises(Exception, match="is not one JSON array"):
        publishing.promote(store.lines("imported"), store, "imported")
    assert load(store, PRODUCTION.artifact_name) == {}


def test_import_records_malformed_files_and_is_idempotent(warehouse, tmp_path):
    campaign_json = json.dumps(DOCUMENTS["MLA"][0])
    valid_files = {
        "by line": f"[\n{campaign_json},\n{campaign_json}\n]",
        "none": " [ ] ",
        "quoted": json.dumps([campaign_json]),
    }
    for version, content in [
        *enumerate(MALFORMED_ARTIFACTS),
        *((name, text.encode()) for name, text in valid_files.items()),
    ]:
        write_external_file(tmp_path / "inbox", content, version)
    for _ in range(2):
        assert collect_tuples(
            publishing.import_folder(str(tmp_path / "inbox"), warehouse),
            "version",
            "status",
            "creative_id",
        ) == [
            *((str(i), "rejected", None) for i in range(len(MALFORMED_ARTIFACTS))),
            *[("by line", "imported", 101)] * 2,
            ("none", "empty", None),
            ("quoted", "empty", None),
        ]


def test_each_promotion_creates_new_version_with_same_content(spark, warehouse):
    store = warehouse.artifacts
    run_publish(spark, warehouse, version="0.0.7")
    for release_number in (8, 9):
        promotions_df = publishing.promote(store.lines(SETTINGS.artifact_name), store)
        assert collect_tuples(promotions_df) == [
            (site, "0.0.7", f"0.0.{release_number}-{site}-Production")
            for site in sorted(DOCUMENTS)
        ]
    for release_number in (8, 9):
        assert (
            load(store, PRODUCTION.artifact_name, f"0.0.{release_number}-*")
            == DOCUMENTS
        )
    assert artifacts.diff_releases(store.lines(PRODUCTION.artifact_name)).isEmpty()
