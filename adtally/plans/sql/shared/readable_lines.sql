WITH typed AS (
    SELECT
        *,
        CASE WHEN json_valid(body) THEN body END AS tree,
        [json_type(tree, '$.campaign_id')]
            || json_type(tree, '$.line_items[*].line_item')
            || json_type(tree, '$.line_items[*].creatives[*].creative_id') AS id_types,
        json_type(tree, '$.line_items[*].epsilon')
            || json_type(tree, '$.line_items[*].default.alpha')
            || json_type(tree, '$.line_items[*].default.beta')
            || json_type(tree, '$.line_items[*].creatives[*].alpha')
            || json_type(tree, '$.line_items[*].creatives[*].beta') AS number_types,
        [json_type(tree, '$.line_items')] || json_type(tree, '$.line_items[*].creatives') AS list_types,
        json_type(tree, '$.line_items[*]')
            || json_type(tree, '$.line_items[*].default')
            || json_type(tree, '$.line_items[*].creatives[*]') AS object_types,
        coalesce(json_type(tree) = 'OBJECT', false)
            AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], id_types)
            AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], number_types)
            AND list_has_all(['NULL', 'ARRAY'], list_types)
            AND list_has_all(['NULL', 'OBJECT'], object_types) AS readable
    FROM artifact_lines
)
SELECT
    artifact_name, version, site, timezone('UTC', published_at) AS published_at, readable,
    unnest(json_transform(if(readable, tree, NULL), '{
        "campaign_id": "BIGINT",
        "line_items": [{
            "line_item": "BIGINT",
            "creatives": [{"creative_id": "BIGINT", "alpha": "DOUBLE", "beta": "DOUBLE"}],
            "default": {"alpha": "DOUBLE", "beta": "DOUBLE"},
            "epsilon": "DOUBLE"
        }]
    }'))
FROM typed
