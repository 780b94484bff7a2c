-- uses: print_click_pairs
SELECT DISTINCT id, ds, hour, site, campaign_id, line_item_id, creative_id, max(if(delay_ms < 86401000, 1, 0)) AS target
FROM print_click_pairs
GROUP BY print_row, id, ds, hour, site, campaign_id, line_item_id, creative_id
