-- uses: print_click_pairs
WITH impressions AS (
    SELECT site, user_id, creative_id, id, min(ts) AS ts, max(if(delay_ms < 86401000, 1, 0)) AS clicked
    FROM print_click_pairs
    WHERE user_id IS NOT NULL AND creative_id IS NOT NULL
    GROUP BY ALL
),
exposures AS (
    SELECT site, creative_id, exposure, count(*) AS n_prints, sum(clicked)::BIGINT AS n_clicks, avg(clicked) AS ctr
    FROM (SELECT *, rank() OVER (PARTITION BY site, user_id, creative_id ORDER BY ts) AS exposure FROM impressions)
    GROUP BY ALL
)
SELECT
    *,
    ctr / nullif(first_value(ctr) OVER so_far, 0) AS relative_ctr,
    (sum(n_prints) OVER so_far)::BIGINT AS kept_prints,
    (sum(n_clicks) OVER so_far)::BIGINT AS kept_clicks
FROM exposures
WINDOW so_far AS (PARTITION BY site, creative_id ORDER BY exposure)
