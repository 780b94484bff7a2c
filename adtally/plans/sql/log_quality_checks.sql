-- uses: known_sites
WITH tested(check_type, column_name, value, passes) AS (
    SELECT 'exists', 'user.user_id', "user".user_id, true FROM ad_log
    UNION ALL
    SELECT 'in_set', 'site', site, site IN (FROM known_sites) FROM ad_log
    UNION ALL
    SELECT
        'in_set', 'path', path,
        path IN ('/display/prints', '/display/clicks', '/display/views', '/display/attribution/orders')
    FROM ad_log
    UNION ALL
    SELECT
        'regex', 'server_timestamp', server_timestamp,
        regexp_matches(server_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}.\d{3}-\d{4}')
    FROM ad_log
)
SELECT
    check_type, column_name,
    count(tested.check_type) AS element_count,
    element_count - count(value) AS missing_count,
    count(value) FILTER (NOT passes) AS unexpected_count,
    100 * missing_count / nullif(element_count, 0) AS missing_percent,
    100 * unexpected_count / nullif(element_count, 0) AS unexpected_percent_total,
    100 * unexpected_count / nullif(count(value), 0) AS unexpected_percent_nonmissing,
    coalesce(list_sort(list(DISTINCT value) FILTER (NOT passes))[:20], []) AS examples,
    unexpected_count = 0 AS success
FROM (
    VALUES ('exists', 'user.user_id'), ('in_set', 'site'), ('in_set', 'path'), ('regex', 'server_timestamp')
) checks(check_type, column_name)
LEFT JOIN tested USING (check_type, column_name)
GROUP BY check_type, column_name
