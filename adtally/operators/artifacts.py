"""Build, parse and validate the bidder's nested parameter artifacts.

An artifact is a JSON array with one element per campaign. A *line* is one serialized element, stored in
the ``body`` column, and a *release* is the set of lines published together for one site.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.clock import HOUR_SECONDS
from adtally.functions.frames import lookup_join, create_sites_df, sums
from adtally.functions.literals import not_null_predicate, in_predicate
from adtally.functions.payload import with_parsed_json
from adtally.schemas import CAMPAIGN_TREE, IDS, LINE_ITEM_KEY, RELEASE_KEY

# Placeholder published as the only element of an idle site's artifact.
IDLE_LINE = "{}"


def nest_parameters(creatives: DataFrame, defaults: DataFrame) -> DataFrame:
    """Return one row per site and campaign, with nested line items and creatives sorted by ascending id."""
    creative_lists = (
        creatives.filter("campaign_id IS NOT NULL AND line_item_id IS NOT NULL")
        .groupBy(*LINE_ITEM_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(creative_id, alpha, beta))) AS creatives"
            )
        )
    )
    line_item_sql = "struct(line_item_id AS line_item, creatives, struct(alpha, beta) AS default, epsilon)"
    return (
        lookup_join(creative_lists, defaults, LINE_ITEM_KEY, "inner")
        .groupBy("site", "campaign_id")
        .agg(F.expr(f"sort_array(collect_list({line_item_sql})) AS line_items"))
    )


def flatten_parameters(campaigns: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Flatten the output of :func:`nest_parameters` to one row per creative entry, retaining the ``keep`` columns."""
    return (
        campaigns.selectExpr(*keep, "campaign_id", "inline(line_items)")
        .selectExpr("*", "inline(creatives)")
        .selectExpr(
            *keep,
            "campaign_id",
            "line_item AS line_item_id",
            "creative_id",
            "alpha",
            "beta",
            "default.alpha AS default_alpha",
            "default.beta AS default_beta",
            "epsilon",
        )
    )


def build_site_lines(
    campaigns: DataFrame, active_sites: Sequence[str], idle_sites: Sequence[str]
) -> DataFrame:
    """Build the lines to publish: one per campaign for active sites, and a placeholder for each idle site."""
    body = F.expr("to_json(struct(campaign_id, line_items))")
    campaign_lines = campaigns.filter(in_predicate("site", active_sites)).withColumn(
        "body", body
    )
    placeholders = create_sites_df(campaigns.sparkSession, idle_sites).withColumn(
        "body", F.lit(IDLE_LINE)
    )
    return campaign_lines.drop("line_items").unionByName(
        placeholders, allowMissingColumns=True
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``body`` and add the ``readable``, ``campaign_id`` and ``line_items`` columns.

    A line is readable if it is a JSON object whose known fields are absent, null or of the expected type.
    """
    return with_parsed_json(
        lines, "tree", "body", f"STRUCT<{CAMPAIGN_TREE}>"
    ).selectExpr("* EXCEPT (tree)", "tree IS NOT NULL AS readable", "tree.*")


def explode_creative_entries(
    lines: DataFrame, keep: Sequence[str] = RELEASE_KEY
) -> DataFrame:
    """Explode readable lines into one row per creative entry."""
    return flatten_parameters(parse_lines(lines), keep)


def build_import_report(lines: DataFrame) -> DataFrame:
    """Return each imported creative entry with ``status`` ``imported``, plus one row per file with no entries.

    A file with no entries has the status ``empty`` if it was ``accepted`` and ``rejected`` otherwise.
    """
    entries = explode_creative_entries(lines, keep=[*RELEASE_KEY, "file"])
    files = lines.select(*RELEASE_KEY, "file", "accepted").distinct()
    unmatched_files = files.join(
        entries.select("file", "published_at").distinct(),
        ["file", "published_at"],
        "left_anti",
    )
    statuses = unmatched_files.selectExpr(
        *RELEASE_KEY, "IF(accepted, 'empty', 'rejected') AS status"
    )
    return statuses.unionByName(
        entries.drop("file").withColumn("status", F.lit("imported")),
        allowMissingColumns=True,
    )


def count_release_entries(
    lines: DataFrame, keys: Sequence[str] = RELEASE_KEY
) -> DataFrame:
    """Count the campaign, line item and creative entries in each release."""
    return (
        parse_lines(lines)
        .selectExpr(
            *keys,
            "IF(campaign_id IS NULL, 0, 1) AS n_campaigns",
            "array_size(line_items) AS n_line_items",
            "array_size(flatten(array_compact(line_items.creatives))) AS n_creatives",
        )
        .groupBy(*keys)
        .agg(*sums("n_campaigns", "n_line_items", "n_creatives"))
    )


def find_defects(lines: DataFrame) -> DataFrame:
    """Count the defects that would break a bidder, per release, campaign and line item.

    Line-level defects are ``unreadable``, ``empty`` and ``repeated_campaign``; line item defects are
    ``no_creatives``, ``no_default`` and ``bad_parameter``. Every line with a campaign id is emitted as a
    duplicate candidate and those counted once are dropped, so all six checks share one parse and one shuffle.
    """
    return (
        parse_lines(lines)
        .selectExpr(
            *RELEASE_KEY, "campaign_id", f"inline({_build_defect_checks_sql()})"
        )
        .filter("found")
        .groupBy(*RELEASE_KEY, "defect", "campaign_id", "line_item_id")
        .agg(F.expr("count(*) AS n_cases"))
        .filter("defect != 'repeated_campaign' OR n_cases > 1")
    )


def get_latest_valid_campaigns(lines: DataFrame, ttl_hours: int) -> DataFrame:
    """Return the latest valid ``body`` for each campaign in its site's latest release of a single artifact.

    ``action`` is ``kept`` if the body comes from the latest release, or ``restored`` if it comes from an earlier one
    (``source_version``) published less than ``ttl_hours`` before it. Otherwise the campaign is ``dropped``.
    """
    latest = get_latest_releases(lines).selectExpr(
        "site", "struct(published_at, version) AS newest"
    )
    age_micros = "unix_micros(newest.published_at) - unix_micros(published_at)"
    unexpired = lookup_join(lines, latest, ["site"], "inner").filter(
        f"{age_micros} < {ttl_hours * HOUR_SECONDS} * 1000000L"
    )
    has_defect = f"exists({_build_defect_checks_sql()}, test -> test.found AND test.defect != 'repeated_campaign')"
    action_sql = "CASE WHEN sound IS NULL THEN 'dropped' WHEN sound.release = newest THEN 'kept' ELSE 'restored' END"
    return (
        parse_lines(unexpired)
        .filter("campaign_id IS NOT NULL")
        .groupBy(
            "site",
            "newest",
            "campaign_id",
            F.expr("struct(published_at, version) AS release"),
        )
        .agg(
            F.expr(f"IF(count(*) = 1, max(IF({has_defect}, NULL, body)), NULL) AS body")
        )
        .groupBy("site", "newest", "campaign_id")
        .agg(
            F.expr("max(release) AS last"),
            F.expr("max(IF(body IS NULL, NULL, struct(release, body))) AS sound"),
        )
        .filter("last = newest")
        .withColumns(
            {
                "action": F.expr(action_sql),
                "source_version": F.col("sound.release.version"),
            }
        )
        .select("site", "campaign_id", "action", "source_version", "sound.body")
    )


def _build_defect_checks_sql() -> str:
    """Build the SQL array of check results for a parsed line, each with ``found``, ``defect`` and ``line_item_id``."""
    line_checks_sql = """array(
        struct(NOT readable AS found, 'unreadable' AS defect, bigint(NULL) AS line_item_id),
        struct(readable AND coalesce(array_size(line_items), 0) = 0 AS found, 'empty' AS defect, NULL AS line_item_id),
        struct(campaign_id IS NOT NULL AS found, 'repeated_campaign' AS defect, NULL AS line_item_id)
    )"""
    item_conditions = {
        "no_creatives": "coalesce(array_size(item.creatives), 0) = 0",
        "no_default": "item.default IS NULL",
        "bad_parameter": """
            exists(item.creatives, entry -> (entry.alpha > 0 AND entry.beta > 0) IS NOT TRUE)
            OR item.default IS NOT NULL AND (item.default.alpha > 0 AND item.default.beta > 0) IS NOT TRUE
        """,
    }
    item_checks_sql = ", ".join(
        f"struct({condition} AS found, '{defect}' AS defect, item.line_item AS line_item_id)"
        for defect, condition in item_conditions.items()
    )
    return f"{line_checks_sql} || flatten(transform(coalesce(line_items, array()), item -> array({item_checks_sql})))"


def get_latest_releases(lines: DataFrame) -> DataFrame:
    """Return the key of the latest release per artifact and site. The version string only breaks ties."""
    latest = F.expr("max(struct(published_at, version)) AS newest")
    return (
        lines.groupBy("artifact_name", "site")
        .agg(latest)
        .select("artifact_name", "site", "newest.*")
    )


def get_next_versions(releases: DataFrame, stage: str) -> DataFrame:
    """Return each site's next version, such as ``0.0.104-MLA-Production``, by incrementing its highest patch number."""
    patch_number = (
        r"try_cast(regexp_extract(version, r'^\d+\.\d+\.(\d+)', 1) AS BIGINT)"
    )
    return (
        releases.groupBy("site")
        .agg(F.expr(f"coalesce(max({patch_number}), 0) + 1 AS number"))
        .select(
            "site",
            F.format_string("0.0.%d-%s-%s", "number", "site", F.lit(stage)).alias(
                "version"
            ),
        )
    )


def diff_releases(lines: DataFrame) -> DataFrame:
    """Return the creatives ``added``, ``removed`` or ``changed`` in each release since the site's previous one.

    Each entry is emitted for both its own release and the next, so a single aggregation can compare them
    and the lines are parsed once. Duplicate entries resolve to the highest alpha, then the highest beta.
    """
    window = Window.partitionBy("artifact_name", "site").orderBy(
        "published_at", "version"
    )
    release = F.struct("version", "published_at")
    release_pairs = (
        lines.select(*RELEASE_KEY)
        .distinct()
        .withColumns(
            {
                "own": F.when(F.row_number().over(window) > 1, release),
                "next": F.lead(release).over(window),
            }
        )
    )
    entries = explode_creative_entries(lines).filter(
        f"{not_null_predicate(IDS)} AND alpha > 0 AND beta > 0"
    )
    return (
        lookup_join(entries, release_pairs, RELEASE_KEY, "inner")
        .selectExpr(
            "artifact_name",
            "site",
            *IDS,
            "stack(2, own, NULL, struct(alpha, beta), next, struct(alpha, beta), NULL) AS (release, old, new)",
        )
        .filter("release IS NOT NULL")
        .groupBy("artifact_name", "site", "release", *IDS)
        .agg(F.expr("max(old) AS old"), F.expr("max(new) AS new"))
        .filter("NOT old <=> new")
        .selectExpr(
            "site",
            "release.*",
            *IDS,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            "old.alpha / (old.alpha + old.beta) AS old_mean",
            "new.alpha / (new.alpha + new.beta) AS new_mean",
        )
    )
