-- uses: creative_posteriors, line_item_defaults
SELECT
    d.site, d.campaign_id,
    list(
        {
            'line_item': d.line_item_id,
            'creatives': creatives,
            'default': {'alpha': alpha, 'beta': beta},
            'epsilon': epsilon
        }
        ORDER BY d.line_item_id
    ) AS line_items
FROM line_item_defaults d
JOIN (
    SELECT
        site, campaign_id, line_item_id,
        list({'creative_id': creative_id, 'alpha': alpha, 'beta': beta} ORDER BY creative_id) AS creatives
    FROM creative_posteriors
    GROUP BY ALL
) c ON c.site IS NOT DISTINCT FROM d.site AND c.campaign_id = d.campaign_id AND c.line_item_id = d.line_item_id
GROUP BY ALL
