-- uses: creative_posteriors
SELECT *
FROM (
    SELECT *, count(*) OVER (PARTITION BY site, campaign_id, line_item_id, creative_id) AS copies
    FROM creative_posteriors
),
LATERAL (
    VALUES
        ('type', 'campaign_id', false),
        ('type', 'line_item_id', false),
        ('type', 'creative_id', false),
        ('type', 'alpha', false),
        ('type', 'beta', false),
        ('not_null', 'campaign_id', campaign_id IS NULL),
        ('not_null', 'line_item_id', line_item_id IS NULL),
        ('not_null', 'creative_id', creative_id IS NULL),
        ('not_null', 'alpha', alpha IS NULL),
        ('not_null', 'beta', beta IS NULL),
        ('between', 'alpha', alpha < 1),
        ('between', 'beta', beta < 1),
        ('unique', 'key', copies > 1)
) checks(check_type, column_name, fails)
