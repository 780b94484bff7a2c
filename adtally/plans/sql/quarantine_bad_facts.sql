-- uses: fact_checks
SELECT * EXCLUDE (fact_row)
FROM (
    SELECT
        * EXCLUDE (is_known, copies, check_type, column_name, fails),
        list_sort(list(check_type || ':' || column_name)) AS reasons
    FROM fact_checks
    WHERE fails
    GROUP BY ALL
)
