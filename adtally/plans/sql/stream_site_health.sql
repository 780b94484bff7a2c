-- uses: known_sites, typed_log
SELECT *, n_rows >= 20 AND 4 * n_kept < 3 * n_rows AS alert
FROM (
    SELECT
        site,
        date_trunc('hour', ts) - to_hours(hours_back) AS window_start,
        count(*) AS n_rows,
        count(robot_word) AS n_bots,
        count(user_agent) FILTER (robot_word IS NULL AND content_source = 'DSP' AND valid = 'true') AS n_kept
    FROM (SELECT *, unnest(range(6)) AS hours_back FROM typed_log)
    WHERE event = 'display_prints' AND site IN (FROM known_sites) AND ts IS NOT NULL
    GROUP BY ALL
)
