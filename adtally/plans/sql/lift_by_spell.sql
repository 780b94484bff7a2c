-- uses: line_item_days
WITH marked AS (
    SELECT *, (lag(ds) OVER days = ds - 1 AND lag(creative_ids) OVER days = creative_ids) IS NOT TRUE AS begins
    FROM line_item_days
    WINDOW days AS (PARTITION BY site, campaign_id, line_item_id ORDER BY ds)
),
spells AS (
    SELECT *, max(if(begins, ds, NULL)) OVER (PARTITION BY site, campaign_id, line_item_id ORDER BY ds) AS min_ds
    FROM marked
)
SELECT
    site, campaign_id, line_item_id, min_ds, max(ds) AS max_ds, creative_ids,
    count(*) AS n_days,
    sum(s.n_prints)::BIGINT AS n_prints,
    sum(n_clicks)::BIGINT AS n_clicks,
    if(abs(avg(ctr_by_line_item - avg_ctr_by_creative)) <= 1e-9, 0, avg(ctr_by_line_item - avg_ctr_by_creative))
        AS lift,
    lift * sum(s.n_prints) / 100 AS additional_clicks
FROM spells s
GROUP BY site, campaign_id, line_item_id, min_ds, creative_ids
HAVING count(*) >= 3
