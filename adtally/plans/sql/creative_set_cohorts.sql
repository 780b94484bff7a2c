-- uses: line_item_days
SELECT
    site, campaign_id, line_item_id, creative_ids, n_creatives,
    min(ds) AS min_ds, max(ds) AS max_ds, max(ds) - min(ds) + 1 AS n_days,
    sum(COLUMNS(['n_prints', 'n_clicks']))::BIGINT,
    avg(COLUMNS(['avg_ctr_by_creative', 'ctr_by_line_item']))
FROM line_item_days
GROUP BY ALL
