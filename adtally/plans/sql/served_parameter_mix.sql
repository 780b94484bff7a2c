-- uses: clean_prints, production_releases, read_artifacts
WITH served AS (
    SELECT p.*, r.* EXCLUDE (site)
    FROM clean_prints p
    ASOF LEFT JOIN (
        FROM production_releases QUALIFY position = max(position) OVER (PARTITION BY site, published_at)
    ) r ON p.site = r.site AND p.ts >= r.published_at
),
listed AS (
    SELECT
        artifact_name, site, version, published_at, campaign_id, line_item_id,
        list(creative_id) AS creative_ids, count(default_alpha) > 0 AS has_default
    FROM read_artifacts
    GROUP BY ALL
)
SELECT
    ds, site,
    CASE
        WHEN published_at IS NULL OR ts >= published_at + INTERVAL 168 HOUR THEN 'no_artifact'
        WHEN creative_id IS NOT NULL AND list_contains(creative_ids, creative_id) THEN 'own'
        WHEN has_default THEN 'default'
        ELSE 'unlisted'
    END AS basis,
    count(*) AS n_prints
FROM served
LEFT JOIN listed USING (artifact_name, site, version, published_at, campaign_id, line_item_id)
GROUP BY ALL
