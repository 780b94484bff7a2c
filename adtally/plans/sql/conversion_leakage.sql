-- uses: extract_conversions, hourly_conversions, clean_prints
WITH parts AS (
    SELECT site, campaign_id, line_item_id, creative_id, count(DISTINCT order_id) AS orders, 0 AS counted, 0 AS kept
    FROM extract_conversions
    GROUP BY ALL
    UNION ALL
    SELECT site, campaign_id, line_item_id, creative_id, 0, n_conversions, 0
    FROM hourly_conversions
    UNION ALL
    SELECT site, campaign_id, line_item_id, creative_id, 0, 0, n_conversions
    FROM hourly_conversions
    SEMI JOIN clean_prints USING (ds, hour, site, campaign_id, line_item_id, creative_id)
)
SELECT
    site, campaign_id, line_item_id, creative_id,
    sum(orders)::BIGINT AS n_orders,
    sum(counted)::BIGINT AS n_counted,
    sum(counted - orders)::BIGINT AS n_repeated,
    sum(kept)::BIGINT AS n_kept,
    sum(counted - kept)::BIGINT AS n_lost
FROM parts
GROUP BY ALL
