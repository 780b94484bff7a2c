-- uses: creative_posteriors, creative_daily
WITH candidates AS (
    SELECT
        site, campaign_id, line_item_id, creative_id,
        alpha / (alpha + beta) AS mean_rate,
        coalesce(sum(n_prints) FILTER (ds BETWEEN DATE '2024-02-27' AND DATE '2024-02-29'), 0) AS recent_prints
    FROM creative_posteriors
    JOIN creative_daily USING (site, campaign_id, line_item_id, creative_id)
    WHERE alpha >= 1 AND beta >= 1
    GROUP BY ALL
)
SELECT
    site, campaign_id, line_item_id,
    count(*) AS n_creatives,
    first(creative_id ORDER BY mean_rate DESC, creative_id) AS leader_id,
    max(mean_rate) AS leader_mean,
    list(mean_rate ORDER BY mean_rate DESC)[2] AS runner_up_mean,
    sum(recent_prints)::BIGINT AS n_prints,
    first(recent_prints ORDER BY mean_rate DESC, creative_id) / nullif(n_prints, 0) AS leader_share
FROM candidates
GROUP BY site, campaign_id, line_item_id
HAVING count(*) > 1
