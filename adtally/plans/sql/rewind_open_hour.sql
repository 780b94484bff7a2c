-- uses: known_sites, timed_counts, valid_marks
WITH facts_left AS (
    FROM timed_counts
    QUALIFY (site IN (FROM known_sites) AND local_time = max(local_time) OVER (PARTITION BY site)) IS NOT TRUE
),
marks_left AS (
    FROM valid_marks
    QUALIFY NOT (site IN (FROM known_sites) AND ds_hour = max(ds_hour) OVER (PARTITION BY site))
)
SELECT
    site, ds,
    count(*) AS n_rows,
    coalesce(sum(n_prints), 0)::BIGINT AS n_prints,
    max(hour) FILTER (local_time IS NOT NULL) AS last_hour,
    (SELECT max(ds_hour) FROM marks_left WHERE site = f.site) AS latest_mark
FROM facts_left f
GROUP BY site, ds
