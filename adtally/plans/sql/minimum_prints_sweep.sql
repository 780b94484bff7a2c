-- uses: creative_totals
SELECT
    site, minimum_prints,
    count(*) AS n_creatives,
    count(*) FILTER (n_prints >= minimum_prints) AS n_eligible,
    count(DISTINCT (campaign_id, line_item_id)) AS n_line_items,
    count(DISTINCT (campaign_id, line_item_id)) FILTER (n_prints >= minimum_prints) AS n_covered,
    sum(if(n_prints >= minimum_prints, n_prints, 0)) / nullif(sum(n_prints), 0) AS print_share
FROM (SELECT *, unnest([100, 500, 2000, 10000]) AS minimum_prints FROM creative_totals)
WHERE campaign_id IS NOT NULL AND line_item_id IS NOT NULL
GROUP BY site, minimum_prints
