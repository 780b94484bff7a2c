-- uses: human_log
SELECT id, ds, site, ts, print_id, click_id, user_id
FROM human_log
WHERE event = 'display_clicks' AND ts IS NOT NULL AND content_source = 'DSP'
