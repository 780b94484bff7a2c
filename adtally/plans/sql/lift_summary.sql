-- uses: ctr_lift_report
SELECT
    count(*) AS n_cohorts,
    coalesce(sum(n_prints), 0)::BIGINT AS n_prints,
    coalesce(sum(r.baseline_clicks), 0) AS baseline_clicks,
    coalesce(sum(r.additional_clicks), 0) AS additional_clicks,
    sum(r.additional_clicks) / nullif(sum(r.baseline_clicks), 0) AS relative_increment
FROM ctr_lift_report r
