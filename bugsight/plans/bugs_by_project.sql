-- Total bugs per project, the 20 largest first (null totals last, ties by project).
SELECT CAST(row_number() OVER (ORDER BY total_bugs DESC NULLS LAST, project ASC NULLS LAST) AS INTEGER) AS rank,
       project, total_bugs
FROM (SELECT project, CAST(sum(n_bugs) AS BIGINT) AS total_bugs FROM method_metrics GROUP BY project)
ORDER BY rank
LIMIT 20
