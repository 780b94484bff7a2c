-- uses: production_releases, read_artifacts
WITH entries AS (
    SELECT site, position, campaign_id, line_item_id, creative_id, alpha, beta
    FROM read_artifacts
    JOIN production_releases USING (artifact_name, site, version, published_at)
    WHERE campaign_id IS NOT NULL AND line_item_id IS NOT NULL AND creative_id IS NOT NULL AND alpha > 0 AND beta > 0
    QUALIFY row_number() OVER (
        PARTITION BY site, position, campaign_id, line_item_id, creative_id ORDER BY alpha DESC, beta DESC
    ) = 1
)
SELECT
    site, version, published_at, campaign_id, line_item_id, creative_id,
    CASE WHEN was.alpha IS NULL THEN 'added' WHEN now.alpha IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    was.alpha / (was.alpha + was.beta) AS old_mean,
    now.alpha / (now.alpha + now.beta) AS new_mean
FROM entries now
FULL JOIN (SELECT * REPLACE (position + 1 AS position) FROM entries) was
    USING (site, position, campaign_id, line_item_id, creative_id)
JOIN production_releases USING (site, position)
WHERE position > 1 AND (was.alpha IS DISTINCT FROM now.alpha OR was.beta IS DISTINCT FROM now.beta)
