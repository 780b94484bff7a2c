-- uses: typed_log
SELECT
    id, ds, site, event, path, user_id, user_agent, ts, hour, print_id, click_id, content_source, valid,
    campaign_id, line_item_id, creative_id
FROM typed_log
