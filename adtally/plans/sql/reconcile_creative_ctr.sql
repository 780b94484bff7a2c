-- uses: reconcile_hourly_counts
SELECT *, n_clicks / nullif(n_prints, 0) AS recount_ctr, stored_n_clicks / nullif(stored_n_prints, 0) AS stored_ctr
FROM (
    SELECT campaign_id, line_item_id, creative_id, sum(COLUMNS('n_(prints|clicks)$'))::BIGINT
    FROM reconcile_hourly_counts
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
