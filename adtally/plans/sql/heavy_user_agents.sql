-- uses: human_log
SELECT site, user_agent, count(*) AS n_prints, (sum(count(*)) OVER (PARTITION BY site))::BIGINT AS site_prints
FROM human_log
WHERE event = 'display_prints' AND ts IS NOT NULL AND content_source = 'DSP' AND valid = 'true'
GROUP BY site, user_agent
QUALIFY 100 * n_prints >= site_prints
