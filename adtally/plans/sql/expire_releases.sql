WITH lines AS (
    SELECT artifact_name, version, site, timezone('UTC', published_at) AS published_at, body FROM artifact_lines
)
FROM lines
WHERE (
    published_at + INTERVAL 168 HOUR
    <= (SELECT max(published_at) FROM lines WHERE published_at <= TIMESTAMP '2024-03-10')
) IS NOT TRUE
