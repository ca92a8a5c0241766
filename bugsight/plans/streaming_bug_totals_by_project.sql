-- Final running totals per project over every metric row, repeats included.
SELECT project, CAST(count(*) AS BIGINT) AS rows, CAST(coalesce(sum(n_bugs), 0) AS BIGINT) AS total_bugs,
       CAST(count(*) FILTER (WHERE n_bugs > 0) AS BIGINT) AS buggy_rows
FROM method_metrics GROUP BY project
