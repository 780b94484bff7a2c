SELECT *
FROM hourly_counts
QUALIFY row_number() OVER (
    PARTITION BY ds, hour, site, campaign_id, line_item_id, creative_id
    ORDER BY n_prints DESC NULLS LAST, n_clicks DESC NULLS LAST, n_conversions DESC NULLS LAST,
        strategy DESC NULLS LAST, sample_type DESC NULLS LAST
) = 1
