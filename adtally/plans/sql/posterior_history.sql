-- uses: creative_daily
WITH known AS (
    SELECT *, ds >= as_of - 3 AS in_window
    FROM (SELECT DISTINCT ds + 1 AS as_of FROM hourly_counts)
    JOIN creative_daily ON ds < as_of
),
lifetimes AS (
    SELECT
        as_of, site, campaign_id, line_item_id, creative_id,
        max(strategy) AS strategy, sum(n_prints) AS n_prints, sum(n_conversions) AS n_conversions
    FROM known
    GROUP BY ALL
),
recent AS (
    SELECT
        as_of, site, line_item_id, creative_id,
        if(count(*) FILTER (in_window) >= 3, 'window', 'history') AS basis,
        if(basis = 'window', sum(k.n_prints) FILTER (in_window), sum(k.n_prints)) AS n_prints,
        if(basis = 'window', sum(k.n_clicks) FILTER (in_window), sum(k.n_clicks)) AS n_clicks
    FROM known k
    GROUP BY as_of, site, line_item_id, creative_id
)
SELECT
    e.as_of, e.site, e.campaign_id, e.line_item_id, e.creative_id,
    if(e.strategy = 'conversion', 'conversion', coalesce(t.basis, 'none')) AS basis,
    if(e.strategy = 'conversion', e.n_conversions, coalesce(t.n_clicks, 0)) + 1::DOUBLE AS alpha,
    if(e.strategy = 'conversion', e.n_prints - e.n_conversions, coalesce(t.n_prints - t.n_clicks, 0))
        + 1::DOUBLE AS beta
FROM lifetimes e
LEFT JOIN recent t
    ON t.as_of = e.as_of AND t.site IS NOT DISTINCT FROM e.site
    AND t.line_item_id = e.line_item_id AND t.creative_id = e.creative_id
WHERE e.n_prints >= 500
