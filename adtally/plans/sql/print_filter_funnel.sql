-- uses: known_sites, typed_log
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY ds, site) AS share
FROM (
    SELECT
        ds, site,
        CASE
            WHEN known.site IS NULL THEN 'unknown_site'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN user_agent IS NULL THEN 'no_agent'
            WHEN robot_word IS NOT NULL THEN 'bot'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
            WHEN content_source IS DISTINCT FROM 'DSP' THEN 'other_source'
            WHEN valid IS DISTINCT FROM 'true' THEN 'not_valid'
            ELSE 'kept'
        END AS outcome,
        count(*) AS n_rows
    FROM typed_log
    LEFT JOIN known_sites known USING (site)
    WHERE event = 'display_prints'
    GROUP BY ALL
)
