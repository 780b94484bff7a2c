-- uses: ingest_hourly_increment, site_activity_gate
WITH facts AS (
    SELECT
        *,
        ds BETWEEN DATE '2024-03-06' AND DATE '2024-03-08' AS in_window,
        CASE WHEN regexp_full_match(hour, '[01][0-9]|2[0-3]') THEN ds + to_hours(TRY_CAST(hour AS INTEGER)) END AS began
    FROM ingest_hourly_increment
    WHERE site IN (SELECT site FROM site_activity_gate WHERE active)
        AND line_item_id IS NOT NULL AND creative_id IS NOT NULL
),
established AS (
    SELECT
        site, campaign_id, line_item_id, creative_id,
        max(strategy) AS goal,
        sum(n_prints) AS prints,
        coalesce(sum(n_clicks), 0) AS clicks,
        coalesce(sum(n_conversions), 0) AS orders,
        date_diff('hour', min(began), max(began)) + 1 AS span
    FROM facts
    WHERE campaign_id IS NOT NULL
    GROUP BY ALL
    HAVING sum(n_prints) >= 500
),
recent AS (
    SELECT
        site, line_item_id, creative_id,
        count(DISTINCT (ds, campaign_id)) FILTER (in_window) >= 3 AS is_full,
        if(is_full, sum(n_prints) FILTER (in_window), sum(n_prints)) AS recent_prints,
        if(is_full, sum(n_clicks) FILTER (in_window), sum(n_clicks)) AS recent_clicks
    FROM facts
    WHERE ds < DATE '2024-03-09'
    GROUP BY site, line_item_id, creative_id
),
pooled AS (
    SELECT
        site, campaign_id, line_item_id,
        if(max(goal) = 'conversion', sum(orders), sum(clicks)) AS successes,
        sum(prints) AS trials,
        count(*) * max(span) AS creative_hours
    FROM established
    GROUP BY ALL
)
SELECT
    site, campaign_id, line_item_id, creative_id,
    if(goal = 'conversion', orders, coalesce(recent_clicks, 0)) + 1::DOUBLE AS alpha,
    if(goal = 'conversion', prints, coalesce(recent_prints, 0)) + 2 - alpha AS beta,
    successes / creative_hours + 1 AS default_alpha,
    (trials - successes) / creative_hours + 1 AS default_beta,
    0.2::DOUBLE AS epsilon
FROM established
JOIN pooled USING (site, campaign_id, line_item_id)
LEFT JOIN recent USING (site, line_item_id, creative_id)
