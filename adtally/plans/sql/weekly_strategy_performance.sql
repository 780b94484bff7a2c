SELECT *, n_clicks / nullif(n_prints, 0) AS ctr, n_conversions / nullif(n_prints, 0) AS cvr
FROM (
    SELECT
        date_trunc('week', ds)::DATE AS week_start,
        grain,
        if(contains(grain, 'site'), site, NULL) AS site,
        if(contains(grain, 'strategy'), strategy, NULL) AS strategy,
        count(DISTINCT campaign_id) AS n_campaigns,
        coalesce(sum(n_prints), 0)::BIGINT AS n_prints,
        coalesce(sum(n_clicks), 0)::BIGINT AS n_clicks,
        coalesce(sum(n_conversions), 0)::BIGINT AS n_conversions
    FROM (SELECT *, unnest(['site_strategy', 'site', 'strategy', 'all']) AS grain FROM hourly_counts)
    GROUP BY ALL
)
