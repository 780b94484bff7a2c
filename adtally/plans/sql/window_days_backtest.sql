-- uses: plausible_days
WITH scored AS (
    SELECT
        site, window_days, today.n_prints, today.n_clicks,
        count(*) FILTER (past.ds >= today.ds - window_days) < window_days AS fell_back,
        if(
            fell_back,
            (sum(past.n_clicks) + 1) / (sum(past.n_prints) + 2),
            (sum(past.n_clicks) FILTER (past.ds >= today.ds - window_days) + 1)
                / (sum(past.n_prints) FILTER (past.ds >= today.ds - window_days) + 2)
        ) AS p
    FROM (SELECT *, unnest([1, 3, 7, 14]) AS window_days FROM plausible_days) today
    JOIN plausible_days past USING (site, campaign_id, line_item_id, creative_id)
    WHERE past.ds < today.ds
    GROUP BY site, campaign_id, line_item_id, creative_id, today.ds, window_days, today.n_prints, today.n_clicks
    HAVING sum(past.n_prints) >= 500
)
SELECT
    site, window_days,
    count(*) AS n_scored,
    count(*) FILTER (fell_back) AS n_fallbacks,
    sum(s.n_prints)::BIGINT AS n_prints,
    sum(-n_clicks * ln(p) - (s.n_prints - n_clicks) * ln(1 - p)) / sum(s.n_prints) AS log_loss
FROM scored s
GROUP BY site, window_days
