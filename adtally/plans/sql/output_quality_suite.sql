-- uses: estimate_checks
SELECT
    site, check_type, column_name,
    count(*) AS element_count,
    count(*) FILTER (fails) AS unexpected_count,
    100 * unexpected_count / element_count AS unexpected_percent,
    unexpected_count = 0 AS success
FROM estimate_checks
GROUP BY site, check_type, column_name
