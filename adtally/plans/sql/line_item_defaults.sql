-- uses: eligible_creatives
SELECT
    *,
    if(strategy = 'conversion', n_conversions, n_clicks) / (n_creatives * hours) + 1 AS alpha,
    (n_prints - if(strategy = 'conversion', n_conversions, n_clicks)) / (n_creatives * hours) + 1 AS beta,
    0.2::DOUBLE AS epsilon
FROM (
    SELECT
        site, campaign_id, line_item_id,
        max(strategy) AS strategy,
        count(*) AS n_creatives,
        coalesce(sum(n_prints), 0)::BIGINT AS n_prints,
        coalesce(sum(n_clicks), 0)::BIGINT AS n_clicks,
        coalesce(sum(n_conversions), 0)::BIGINT AS n_conversions,
        max(hours) AS hours
    FROM eligible_creatives
    WHERE campaign_id IS NOT NULL AND line_item_id IS NOT NULL
    GROUP BY ALL
)
