-- uses: fact_checks, estimate_checks
WITH judged AS (
    SELECT
        'init_data' AS process, site, check_type, column_name, fails,
        CASE column_name
            WHEN 'key' THEN [ds::TEXT, hour, campaign_id::TEXT, line_item_id::TEXT, creative_id::TEXT]
            WHEN 'site' THEN [site]
            WHEN 'int_hour' THEN [TRY_CAST(hour AS INTEGER)::TEXT]
            WHEN 'n_prints' THEN [n_prints::TEXT]
            WHEN 'n_clicks' THEN [n_clicks::TEXT]
            WHEN 'n_conversions' THEN [n_conversions::TEXT]
            ELSE [NULL]
        END || if(check_type = 'at_most_prints', [n_prints::TEXT], []) AS parts
    FROM fact_checks
    WHERE ds >= DATE '2024-02-23'
    UNION ALL
    SELECT
        'artifact_data', site, check_type, column_name, fails,
        CASE column_name
            WHEN 'key' THEN [campaign_id::TEXT, line_item_id::TEXT, creative_id::TEXT]
            WHEN 'alpha' THEN [alpha::HUGEINT::TEXT]
            WHEN 'beta' THEN [beta::HUGEINT::TEXT]
            ELSE [NULL]
        END
    FROM estimate_checks
),
counted AS (
    SELECT
        process, site, check_type, column_name,
        if(fails, array_to_string([coalesce(part, 'null') FOR part IN parts], '|'), NULL) AS offending,
        count(*) FILTER (fails) AS n_rows
    FROM judged
    GROUP BY ALL
)
SELECT
    *,
    if(check_type = 'between', if(process = 'init_data', 0, 1), NULL)::BIGINT AS min_value,
    if(check_type = 'between' AND column_name = 'int_hour', 23, NULL)::BIGINT AS max_value
FROM counted
QUALIFY n_rows > 0 OR max(n_rows) OVER (PARTITION BY process, site, check_type, column_name) = 0
