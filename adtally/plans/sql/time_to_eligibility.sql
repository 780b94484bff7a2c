-- uses: timed_counts
SELECT
    site, campaign_id, line_item_id, creative_id,
    min(local_time) + INTERVAL 4 HOUR AS first_hour,
    min(local_time) FILTER (so_far >= 500) + INTERVAL 4 HOUR AS eligible_hour,
    date_diff('hour', first_hour, eligible_hour) + 1 AS hours_needed,
    sum(n_prints)::BIGINT AS n_prints
FROM (
    SELECT
        *,
        sum(n_prints) OVER (PARTITION BY site, campaign_id, line_item_id, creative_id ORDER BY local_time) AS so_far
    FROM timed_counts
    WHERE site IS NOT NULL AND campaign_id IS NOT NULL AND line_item_id IS NOT NULL AND creative_id IS NOT NULL
        AND local_time IS NOT NULL AND n_prints > 0
)
GROUP BY site, campaign_id, line_item_id, creative_id
