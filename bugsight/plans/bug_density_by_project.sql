-- Bugs per thousand lines of code per project, over distinct metric rows.
WITH m AS (SELECT DISTINCT * FROM method_metrics),
per AS (SELECT project, count(*) AS method_rows, sum(loc) AS total_loc, sum(n_bugs) AS total_bugs
        FROM m GROUP BY project)
SELECT p.project, p.title,
       CAST(coalesce(per.method_rows, 0) AS BIGINT) AS method_rows,
       CAST(coalesce(per.total_loc, 0) AS BIGINT) AS total_loc,
       CAST(coalesce(per.total_bugs, 0) AS BIGINT) AS total_bugs,
       CASE WHEN coalesce(per.total_loc, 0) <> 0
            THEN 1000.0 * coalesce(per.total_bugs, 0) / per.total_loc END AS bugs_per_kloc
FROM projects p LEFT JOIN per USING (project)
