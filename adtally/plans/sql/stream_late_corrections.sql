-- uses: clean_prints, clean_clicks, extract_conversions
WITH deliveries AS (SELECT DISTINCT ds AS delivery FROM ad_log),
verdicts AS (
    SELECT DISTINCT
        delivery, p.id, p.ts, p.site, campaign_id, line_item_id, creative_id,
        max(if(c.ds <= delivery AND epoch_ms(c.ts) - epoch_ms(p.ts) BETWEEN -3600000 AND 86400999, 1, 0)) AS target
    FROM deliveries
    JOIN clean_prints p ON p.ds <= delivery
    LEFT JOIN clean_clicks c
        ON c.site = p.site AND c.print_id = p.print_id AND (c.user_id IS NULL OR c.user_id = p.user_id)
    GROUP BY delivery, p.id, p.ts, p.site, campaign_id, line_item_id, creative_id, p.print_id, p.user_id
),
so_far AS (
    SELECT
        delivery, date_trunc('hour', ts) AS window_start, site, campaign_id, line_item_id, creative_id,
        count(target) AS n_prints, coalesce(sum(target), 0)::BIGINT AS n_clicks,
        count(DISTINCT order_id) AS n_conversions
    FROM (FROM verdicts UNION ALL BY NAME FROM deliveries JOIN extract_conversions ON ds <= delivery)
    GROUP BY ALL
),
changes AS (
    SELECT
        delivery,
        if(row_number() OVER history = 1, 'first', 'correction') AS entry,
        window_start, site, campaign_id, line_item_id, creative_id,
        n_prints - lag(n_prints, 1, 0) OVER history AS n_prints,
        n_clicks - lag(n_clicks, 1, 0) OVER history AS n_clicks,
        n_conversions - lag(n_conversions, 1, 0) OVER history AS n_conversions
    FROM (FROM so_far QUALIFY window_start < max(window_start) OVER (PARTITION BY delivery, site))
    WINDOW history AS (PARTITION BY window_start, site, campaign_id, line_item_id, creative_id ORDER BY delivery)
)
FROM changes
WHERE entry = 'first' OR n_prints != 0 OR n_clicks != 0 OR n_conversions != 0
