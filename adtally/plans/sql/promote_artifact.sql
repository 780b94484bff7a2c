-- uses: readable_lines, read_artifacts
SELECT
    site, version AS source_version, campaign_id, line_item_id, creative_id,
    alpha, beta, default_alpha, default_beta, epsilon
FROM read_artifacts
SEMI JOIN (
    FROM readable_lines
    WHERE artifact_name = 'test_ctr_beta_parameters'
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY published_at DESC, version DESC) = 1
) USING (artifact_name, version, site, published_at)
