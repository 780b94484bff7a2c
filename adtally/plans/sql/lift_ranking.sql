-- uses: ctr_lift_report
SELECT
    row_number() OVER (
        ORDER BY round(relative_increment, 9) DESC NULLS LAST,
            site NULLS LAST, campaign_id NULLS LAST, line_item_id NULLS LAST, creative_ids
    )::INTEGER AS place,
    site, campaign_id, line_item_id, creative_ids, n_days, n_prints, additional_clicks, relative_increment
FROM ctr_lift_report
QUALIFY place <= 100
