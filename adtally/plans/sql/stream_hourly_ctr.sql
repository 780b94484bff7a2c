-- uses: stream_attribution
SELECT
    date_trunc('hour', ts) AS window_start, site, campaign_id, line_item_id, creative_id,
    count(*) AS n_prints, sum(target)::BIGINT AS n_clicks
FROM stream_attribution
GROUP BY ALL
