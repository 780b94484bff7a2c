-- uses: days_with_choice
SELECT
    'all' AS scope,
    count(DISTINCT campaign_id) AS n_campaigns,
    count(DISTINCT line_item_id) AS n_line_items,
    coalesce(sum(n_prints), 0)::BIGINT AS n_prints
FROM hourly_counts
UNION ALL
SELECT 'multi_creative', count(DISTINCT campaign_id), count(DISTINCT line_item_id), coalesce(sum(n_prints), 0)::BIGINT
FROM days_with_choice
