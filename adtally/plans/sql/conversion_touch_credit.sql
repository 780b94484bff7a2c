-- uses: order_rows
WITH first_reports AS (
    SELECT site, json_extract(payload, '$.events[*]') AS touches
    FROM order_rows
    WHERE order_id IS NOT NULL AND json_array_length(payload, '$.events') > 0
    QUALIFY row_number() OVER (PARTITION BY site, order_id ORDER BY ts, id, event_data) = 1
)
SELECT
    site,
    TRY_CAST(regexp_extract(touch ->> '$.event_data.campaign_id', '^[+-]?[0-9]+$') AS BIGINT) AS campaign_id,
    TRY_CAST(regexp_extract(touch ->> '$.event_data.line_item_id', '^[+-]?[0-9]+$') AS BIGINT) AS line_item_id,
    TRY_CAST(regexp_extract(touch ->> '$.event_data.creative_id', '^[+-]?[0-9]+$') AS BIGINT) AS creative_id,
    count(*) AS n_touches,
    count(*) FILTER (place = 1) AS n_first,
    count(*) FILTER (place = n_places) AS n_last,
    sum(1 / n_places) AS even_credit
FROM (
    SELECT site, unnest(touches) AS touch, generate_subscripts(touches, 1) AS place, len(touches) AS n_places
    FROM first_reports
)
GROUP BY ALL
