-- uses: readable_lines
WITH cases AS (
    SELECT
        artifact_name, version, site, published_at, campaign_id, NULL::BIGINT AS line_item_id,
        unnest([
            CASE WHEN NOT readable THEN 'unreadable' WHEN coalesce(len(line_items), 0) = 0 THEN 'empty' END,
            CASE WHEN copies > 1 THEN 'repeated_campaign' END
        ]) AS defect
    FROM (
        SELECT
            *,
            count(campaign_id) OVER (PARTITION BY artifact_name, version, site, published_at, campaign_id) AS copies
        FROM readable_lines
    )
    UNION ALL
    SELECT
        artifact_name, version, site, published_at, campaign_id, item.line_item,
        unnest([
            CASE WHEN coalesce(len(item.creatives), 0) = 0 THEN 'no_creatives' END,
            CASE WHEN item."default" IS NULL THEN 'no_default' END,
            CASE WHEN list_min([least(coalesce(c.alpha, 0), coalesce(c.beta, 0)) FOR c IN item.creatives]) <= 0
                OR item."default" IS NOT NULL
                    AND least(coalesce(item."default".alpha, 0), coalesce(item."default".beta, 0)) <= 0
                THEN 'bad_parameter' END
        ])
    FROM (SELECT *, unnest(line_items) AS item FROM readable_lines)
)
SELECT artifact_name, version, site, published_at, defect, campaign_id, line_item_id, count(*) AS n_cases
FROM cases
WHERE defect IS NOT NULL
GROUP BY ALL
