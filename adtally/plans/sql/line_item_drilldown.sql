-- uses: ctr_series
SELECT
    *,
    n_prints / nullif(sum(n_prints) OVER (PARTITION BY site, campaign_id, line_item_id, ds), 0) AS print_share,
    (sum(n_prints) OVER so_far)::BIGINT AS cum_prints,
    (sum(n_clicks) OVER so_far)::BIGINT AS cum_clicks,
    sum(n_clicks) OVER so_far / nullif(sum(n_prints) OVER so_far, 0) AS cum_ctr
FROM ctr_series
WINDOW so_far AS (PARTITION BY site, campaign_id, line_item_id, creative_id ORDER BY ds)
