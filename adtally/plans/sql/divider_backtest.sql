-- uses: timed_counts, creative_daily
WITH launches AS (
    SELECT * FROM creative_daily
    QUALIFY ds = min(ds) OVER (PARTITION BY site, campaign_id, line_item_id, creative_id)
),
established AS (
    SELECT
        site, campaign_id, line_item_id, launch_day,
        max(strategy) AS goal,
        sum(n_prints) AS prints,
        coalesce(sum(n_clicks), 0) AS clicks,
        coalesce(sum(n_conversions), 0) AS orders,
        date_diff('hour', min(local_time), max(local_time)) + 1 AS span
    FROM timed_counts
    JOIN (SELECT DISTINCT site, campaign_id, line_item_id, ds AS launch_day FROM launches)
        USING (site, campaign_id, line_item_id)
    WHERE ds < launch_day AND creative_id IS NOT NULL
    GROUP BY site, campaign_id, line_item_id, launch_day, creative_id
    HAVING sum(n_prints) >= 500
),
pooled AS (
    SELECT
        site, campaign_id, line_item_id, launch_day AS ds,
        max(goal) = 'conversion' AS seeks_orders,
        if(seeks_orders, sum(orders), sum(clicks)) AS successes,
        sum(prints) AS trials,
        count(*) * max(span) AS creative_hours
    FROM established
    GROUP BY site, campaign_id, line_item_id, launch_day
),
judged AS (
    SELECT
        site, divider, n_prints AS n,
        if(seeks_orders, n_conversions, n_clicks) AS k,
        successes / (creative_hours * divider) + 1 AS a,
        (trials - successes) / (creative_hours * divider) + 1 AS b
    FROM launches JOIN pooled USING (site, campaign_id, line_item_id, ds),
        unnest([0.5, 1, 2, 5, 10]::DOUBLE[]) dividers(divider)
)
SELECT
    site, divider,
    count(*) AS n_scored,
    sum(n)::BIGINT AS n_prints,
    sum(lgamma(a) + lgamma(b) - lgamma(a + b) - lgamma(a + k) - lgamma(b + n - k) + lgamma(a + b + n)) / sum(n)
        AS log_loss
FROM judged
WHERE a >= 1 AND b >= 1 AND n > 0 AND k BETWEEN 0 AND n
GROUP BY site, divider
