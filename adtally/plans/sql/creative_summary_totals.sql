-- uses: creative_totals
SELECT *, n_clicks / nullif(n_prints, 0) AS ctr
FROM (
    SELECT site, campaign_id, line_item_id, creative_id, false AS is_total, n_prints, n_clicks
    FROM creative_totals
    UNION ALL
    SELECT site, campaign_id, line_item_id, NULL, true, sum(n_prints)::BIGINT, sum(n_clicks)::BIGINT
    FROM creative_totals
    GROUP BY site, campaign_id, line_item_id
)
