SELECT *, row_number() OVER (PARTITION BY site ORDER BY published_at, version) AS position
FROM (
    SELECT DISTINCT artifact_name, site, version, timezone('UTC', published_at) AS published_at
    FROM artifact_lines
    WHERE artifact_name = 'prod_ctr_beta_parameters'
)
