-- uses: known_sites, input_quality_suite, output_quality_suite
SELECT
    execution_date, process, site, success,
    success_statistics.evaluated_expectations,
    success_statistics.successful_expectations,
    success_statistics.unsuccessful_expectations,
    success_statistics.success_percent,
    list_sort([concat(e.type, ':', e.args) FOR e IN expectations IF NOT e.success]) AS failed_checks
FROM quality_audit
UNION ALL
SELECT
    DATE '2024-03-01', process, site, bool_and(success),
    count(*), count(*) FILTER (success), count(*) FILTER (NOT success), 100 * count(*) FILTER (success) / count(*),
    coalesce(list_sort(list(check_type || ':' || column_name) FILTER (NOT success)), [])
FROM (
    SELECT 'init_data' AS process, * FROM input_quality_suite
    UNION ALL
    SELECT 'artifact_data', * FROM output_quality_suite
)
WHERE site IN (FROM known_sites)
GROUP BY process, site
