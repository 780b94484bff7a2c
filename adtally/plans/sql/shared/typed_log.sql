SELECT
    * EXCLUDE ("user", device),
    strftime(ts - INTERVAL 4 HOUR, '%H') AS hour,
    list_filter(
        ['libwww', 'wget', 'lwp', 'bbbike', 'java', 'spider', 'crawl', 'slurp', 'bot', 'feedburner',
         'googleimageproxy', 'google web preview'],
        lambda word: contains(lower(user_agent), word)
    )[1] AS robot_word,
    CASE WHEN json_type(payload, '$.print_id') NOT IN ('OBJECT', 'ARRAY') THEN payload ->> '$.print_id' END AS print_id,
    CASE WHEN json_type(payload, '$.click_id') NOT IN ('OBJECT', 'ARRAY') THEN payload ->> '$.click_id' END AS click_id,
    CASE WHEN json_type(payload, '$.content_source') NOT IN ('OBJECT', 'ARRAY')
        THEN payload ->> '$.content_source' END AS content_source,
    CASE WHEN json_type(payload, '$.valid') NOT IN ('OBJECT', 'ARRAY') THEN payload ->> '$.valid' END AS valid,
    TRY_CAST(regexp_extract(payload ->> '$.campaign_id', '^[+-]?[0-9]+$') AS BIGINT) AS campaign_id,
    TRY_CAST(regexp_extract(payload ->> '$.line_item_id', '^[+-]?[0-9]+$') AS BIGINT) AS line_item_id,
    TRY_CAST(regexp_extract(payload ->> '$.creative_id', '^[+-]?[0-9]+$') AS BIGINT) AS creative_id
FROM (
    SELECT
        *,
        "user".user_id AS user_id,
        device.user_agent AS user_agent,
        CASE WHEN json_valid(event_data) THEN event_data END AS payload,
        CASE WHEN regexp_full_match(server_timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-](0\d|1[0-8])[0-5]\d')
            THEN timezone('UTC', try_strptime(server_timestamp, '%Y-%m-%dT%H:%M:%S.%g%z')) END AS ts
    FROM ad_log
)
