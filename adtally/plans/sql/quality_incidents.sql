WITH tested AS (
    SELECT
        site, process, entry.type AS check_type, entry.args AS column_name, execution_date,
        bool_and(entry.success) AS passed
    FROM (SELECT *, unnest(expectations) AS entry FROM quality_audit)
    WHERE entry.success IS NOT NULL
    GROUP BY ALL
),
failing AS (
    SELECT *, (
        SELECT min(later.execution_date) FROM tested later
        WHERE later.passed AND later.execution_date > own.execution_date
            AND later.site = own.site AND later.process = own.process
            AND later.check_type IS NOT DISTINCT FROM own.check_type
            AND later.column_name IS NOT DISTINCT FROM own.column_name
    ) AS resolved_date
    FROM tested own
    WHERE NOT passed
)
SELECT
    site, process, check_type, column_name,
    min(execution_date) AS first_date, max(execution_date) AS last_date, count(*) AS n_days, resolved_date
FROM failing
GROUP BY ALL
