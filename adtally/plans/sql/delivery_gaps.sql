WITH present AS (
    SELECT DISTINCT site, campaign_id, line_item_id, creative_id, ds
    FROM hourly_counts
    WHERE site IS NOT NULL AND campaign_id IS NOT NULL AND line_item_id IS NOT NULL AND creative_id IS NOT NULL
),
gaps AS (
    SELECT
        * EXCLUDE (ds),
        ds + 1 AS gap_start,
        lead(ds) OVER (PARTITION BY site, campaign_id, line_item_id, creative_id ORDER BY ds) - 1 AS gap_end
    FROM present
)
SELECT
    *,
    gap_end - gap_start + 1 AS n_days,
    (
        SELECT count(DISTINCT ds)
        FROM present
        WHERE site = g.site AND campaign_id = g.campaign_id AND line_item_id = g.line_item_id
            AND ds BETWEEN gap_start AND gap_end
    ) AS n_sibling_days
FROM gaps g
WHERE gap_start <= gap_end
