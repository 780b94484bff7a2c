SELECT
    campaign_id,
    max(CASE WHEN json_type(fields, '$.strategy') NOT IN ('OBJECT', 'ARRAY') THEN fields ->> '$.strategy' END)
        AS strategy
FROM (
    SELECT
        campaign_id,
        CASE WHEN json_valid(goal) THEN goal END AS quoted,
        CASE WHEN json_type(quoted) = 'VARCHAR' THEN quoted ->> '$' END AS content,
        CASE WHEN json_valid(content) THEN content END AS fields
    FROM campaigns
    WHERE campaign_type = 'PROGRAMMATIC'
)
GROUP BY ALL
