-- uses: order_rows
SELECT
    id, ds, hour, site, ts, order_id,
    TRY_CAST(regexp_extract(ad ->> '$.campaign_id', '^[+-]?[0-9]+$') AS BIGINT) AS campaign_id,
    TRY_CAST(regexp_extract(ad ->> '$.line_item_id', '^[+-]?[0-9]+$') AS BIGINT) AS line_item_id,
    TRY_CAST(regexp_extract(ad ->> '$.creative_id', '^[+-]?[0-9]+$') AS BIGINT) AS creative_id
FROM (SELECT *, json_extract(payload, '$.events[0].event_data') AS ad FROM order_rows)
