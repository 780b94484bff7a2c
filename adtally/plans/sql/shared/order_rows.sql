-- uses: known_sites, typed_log
SELECT
    id, ds, hour, site, ts, event_data, payload,
    CASE WHEN json_type(payload, '$.conversion.order_id') NOT IN ('OBJECT', 'ARRAY')
        THEN payload ->> '$.conversion.order_id' END AS order_id
FROM typed_log
WHERE path = '/display/attribution/orders' AND site IN (FROM known_sites) AND ts IS NOT NULL
