-- uses: production_releases, readable_lines, audit_artifacts, read_artifacts
WITH newest AS (FROM production_releases QUALIFY position = max(position) OVER (PARTITION BY site)),
present AS (
    SELECT DISTINCT artifact_name, site, version, published_at, position, campaign_id
    FROM production_releases JOIN readable_lines USING (artifact_name, site, version, published_at)
    WHERE campaign_id IS NOT NULL
),
last_sound AS (
    FROM present ANTI JOIN audit_artifacts USING (artifact_name, site, version, published_at, campaign_id)
    QUALIFY position = max(position) OVER (PARTITION BY site, campaign_id)
),
chosen AS (
    SELECT
        p.site, p.campaign_id, s.artifact_name, s.version, s.published_at,
        if(s.position IS NULL, 'dropped', if(s.position = p.position, 'kept', 'restored')) AS action
    FROM (FROM present SEMI JOIN newest USING (site, position)) p
    LEFT JOIN last_sound s
        ON s.site = p.site AND s.campaign_id = p.campaign_id AND s.published_at > p.published_at - INTERVAL 168 HOUR
)
SELECT
    site, action, version AS source_version, campaign_id, line_item_id, creative_id,
    alpha, beta, default_alpha, default_beta, epsilon
FROM chosen LEFT JOIN read_artifacts USING (artifact_name, site, version, published_at, campaign_id)
