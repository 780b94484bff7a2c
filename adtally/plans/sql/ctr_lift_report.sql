-- uses: creative_set_cohorts
SELECT
    *,
    if(abs(ctr_by_line_item - avg_ctr_by_creative) <= 1e-9, 0, ctr_by_line_item - avg_ctr_by_creative) AS lift,
    avg_ctr_by_creative * n_prints / 100 AS baseline_clicks,
    lift * n_prints / 100 AS additional_clicks,
    lift / nullif(avg_ctr_by_creative, 0) AS relative_increment
FROM creative_set_cohorts
WHERE n_days >= 3
