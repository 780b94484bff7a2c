-- uses: busy_creative_days
SELECT
    ds, site, campaign_id, line_item_id,
    string_agg(creative_id, ',' ORDER BY creative_id) AS creative_ids,
    count(creative_id) AS n_creatives,
    sum(d.n_prints)::BIGINT AS n_prints,
    sum(d.n_clicks)::BIGINT AS n_clicks,
    100 * avg(d.n_clicks / d.n_prints) AS avg_ctr_by_creative,
    100 * sum(d.n_clicks) / sum(d.n_prints) AS ctr_by_line_item
FROM busy_creative_days d
GROUP BY ALL
HAVING count(creative_id) >= 2
