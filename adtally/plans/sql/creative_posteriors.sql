-- uses: eligible_creatives, trailing_counts
SELECT
    e.site, e.campaign_id, e.line_item_id, e.creative_id, e.strategy,
    if(e.strategy = 'conversion', 'conversion', coalesce(t.basis, 'none')) AS basis,
    if(e.strategy = 'conversion', e.n_conversions, coalesce(t.n_clicks, 0)) + 1::DOUBLE AS alpha,
    if(e.strategy = 'conversion', e.n_prints - e.n_conversions, coalesce(t.n_prints - t.n_clicks, 0))
        + 1::DOUBLE AS beta
FROM eligible_creatives e
LEFT JOIN trailing_counts t
    ON t.site IS NOT DISTINCT FROM e.site AND t.line_item_id = e.line_item_id AND t.creative_id = e.creative_id
