-- uses: print_click_pairs
SELECT
    site, campaign_id, click_window,
    count(DISTINCT id) AS n_prints,
    count(DISTINCT id) FILTER (delay_ms // 1000 <= click_window) AS n_clicks,
    n_clicks / n_prints AS ctr
FROM (SELECT *, unnest([60, 600, 3600, 21600, 86400, 259200]) AS click_window FROM print_click_pairs)
GROUP BY site, campaign_id, click_window
