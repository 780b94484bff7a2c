-- uses: creative_daily
SELECT
    site, line_item_id, creative_id,
    count(*) FILTER (in_window) AS window_rows,
    if(window_rows >= 3, 'window', 'history') AS basis,
    if(window_rows >= 3, sum(d.n_prints) FILTER (in_window), sum(d.n_prints))::BIGINT AS n_prints,
    if(window_rows >= 3, sum(d.n_clicks) FILTER (in_window), sum(d.n_clicks))::BIGINT AS n_clicks
FROM (SELECT *, ds >= DATE '2024-02-27' AS in_window FROM creative_daily) d
WHERE ds < DATE '2024-03-01' AND line_item_id IS NOT NULL
GROUP BY site, line_item_id, creative_id
