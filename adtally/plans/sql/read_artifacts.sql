-- uses: readable_lines
SELECT
    artifact_name, version, site, published_at, campaign_id,
    item.line_item AS line_item_id,
    entry.creative_id AS creative_id,
    entry.alpha AS alpha,
    entry.beta AS beta,
    item."default".alpha AS default_alpha,
    item."default".beta AS default_beta,
    item.epsilon AS epsilon
FROM (SELECT *, unnest(item.creatives) AS entry FROM (SELECT *, unnest(line_items) AS item FROM readable_lines))
