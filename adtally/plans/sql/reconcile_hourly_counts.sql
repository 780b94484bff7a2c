-- uses: recount_raw
SELECT
    cday, chour, content_source, campaign_id, line_item_id, creative_id,
    CASE
        WHEN s.cday IS NULL THEN 'recount_only'
        WHEN r.cday IS NULL THEN 'stored_only'
        WHEN n_prints = stored_n_prints AND n_clicks = stored_n_clicks THEN 'equal'
        ELSE 'different'
    END AS status,
    n_prints, n_clicks, stored_n_prints, stored_n_clicks
FROM recount_raw r
FULL JOIN (
    SELECT
        * EXCLUDE (n_prints, n_clicks),
        sum(n_prints)::BIGINT AS stored_n_prints,
        sum(n_clicks)::BIGINT AS stored_n_clicks
    FROM legacy_hourly
    GROUP BY ALL
) s USING (cday, chour, content_source, campaign_id, line_item_id, creative_id)
