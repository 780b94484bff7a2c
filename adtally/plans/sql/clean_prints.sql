-- uses: human_log
SELECT id, ds, hour, site, ts, print_id, user_id, campaign_id, line_item_id, creative_id
FROM human_log
WHERE event = 'display_prints' AND ts IS NOT NULL AND content_source = 'DSP' AND valid = 'true'
