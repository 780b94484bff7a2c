-- uses: typed_log
SELECT
    ds, site,
    CASE WHEN user_agent IS NULL THEN 'no_agent' WHEN robot_word IS NOT NULL THEN 'bot' ELSE 'human' END AS verdict,
    robot_word AS token,
    count(*) AS n_rows
FROM typed_log
GROUP BY ALL
