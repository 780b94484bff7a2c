-- uses: clean_prints, clean_clicks
SELECT ds, site, outcome, count(*) AS n_clicks, count(DISTINCT print_id) AS n_print_ids
FROM (
    SELECT
        c.ds, c.site, c.print_id,
        ['no_print', 'other_site', 'other_user', 'too_late', 'attributed'][max(
            CASE
                WHEN p.id IS NULL THEN 1
                WHEN p.site != c.site THEN 2
                WHEN c.user_id IS NOT NULL AND c.user_id IS DISTINCT FROM p.user_id THEN 3
                WHEN c.ts >= p.ts + INTERVAL 86401 SECOND THEN 4
                ELSE 5
            END
        )] AS outcome
    FROM (SELECT row_number() OVER () AS click_row, * FROM clean_clicks) c
    LEFT JOIN clean_prints p ON p.print_id = c.print_id
    GROUP BY click_row, c.ds, c.site, c.print_id
)
GROUP BY ALL
