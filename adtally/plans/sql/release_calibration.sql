-- uses: print_click_pairs, production_releases, read_artifacts, campaign_strategies
WITH prints AS (
    SELECT * EXCLUDE (print_row, delay_ms), max(if(delay_ms < 86401000, 1, 0)) AS y FROM print_click_pairs GROUP BY ALL
),
served AS (
    SELECT row_number() OVER () AS print_row, p.*, r.* EXCLUDE (site)
    FROM (FROM prints ANTI JOIN (FROM campaign_strategies WHERE strategy = 'conversion') USING (campaign_id)) p
    ASOF JOIN (
        FROM production_releases QUALIFY position = max(position) OVER (PARTITION BY site, published_at)
    ) r ON p.site = r.site AND p.ts >= r.published_at
    WHERE p.ts < r.published_at + INTERVAL 168 HOUR
),
offered AS (
    SELECT
        print_row, site, version, published_at, ds, y,
        if(s.creative_id = e.creative_id, 'own', 'default') AS basis,
        if(basis = 'own', alpha, default_alpha) AS a,
        if(basis = 'own', beta, default_beta) AS b
    FROM served s JOIN read_artifacts e USING (artifact_name, site, version, published_at, campaign_id, line_item_id)
    QUALIFY basis = max(basis) OVER (PARTITION BY print_row)
),
predicted AS (
    SELECT *, a / (a + b) AS p
    FROM offered
    WHERE isfinite(a) AND isfinite(b) AND a > 0 AND b > 0
    QUALIFY row_number() OVER (PARTITION BY print_row ORDER BY a DESC, b DESC) = 1
)
SELECT
    site, version, published_at, ds, basis,
    count(*) AS n_prints, sum(y)::BIGINT AS n_clicks, sum(p) AS expected_clicks, avg((p - y) * (p - y)) AS brier_score
FROM predicted
GROUP BY ALL
