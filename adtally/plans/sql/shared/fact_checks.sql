-- uses: known_sites
SELECT *
FROM (
    SELECT
        *,
        row_number() OVER () AS fact_row,
        site IN (FROM known_sites) AS is_known,
        count(*) OVER (PARTITION BY ds, hour, site, campaign_id, line_item_id, creative_id) AS copies
    FROM hourly_counts
),
LATERAL (
    VALUES
        ('type', 'hour', false),
        ('type', 'int_hour', false),
        ('type', 'site', false),
        ('type', 'strategy', false),
        ('type', 'campaign_id', false),
        ('type', 'line_item_id', false),
        ('type', 'creative_id', false),
        ('type', 'n_prints', false),
        ('type', 'n_clicks', false),
        ('type', 'n_conversions', false),
        ('not_null', 'site', site IS NULL),
        ('not_null', 'campaign_id', campaign_id IS NULL),
        ('not_null', 'line_item_id', line_item_id IS NULL),
        ('not_null', 'creative_id', creative_id IS NULL),
        ('not_null', 'n_prints', n_prints IS NULL),
        ('not_null', 'n_clicks', n_clicks IS NULL),
        ('not_null', 'n_conversions', n_conversions IS NULL),
        ('in_set', 'site', NOT is_known),
        ('between', 'n_prints', n_prints < 0),
        ('between', 'n_clicks', n_clicks < 0),
        ('between', 'n_conversions', n_conversions < 0),
        ('between', 'int_hour', TRY_CAST(hour AS INTEGER) NOT BETWEEN 0 AND 23),
        ('at_most_prints', 'n_clicks', n_clicks > n_prints OR (n_clicks IS NULL) != (n_prints IS NULL)),
        ('at_most_prints', 'n_conversions', n_conversions > n_prints OR (n_conversions IS NULL) != (n_prints IS NULL)),
        ('unique', 'key', copies > 1)
) checks(check_type, column_name, fails)
