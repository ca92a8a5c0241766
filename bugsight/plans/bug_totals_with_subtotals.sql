-- Bug totals of methods, with subtotals per class and project and a grand total.
WITH t AS (SELECT grouping(project, parent, long_name) AS unused, project, parent, long_name, count(*) AS r,
                  count(*) FILTER (WHERE n_bugs > 0) AS b, sum(n_bugs) AS s
           FROM method_metrics
           GROUP BY GROUPING SETS ((), (project), (project, parent), (project, parent, long_name)))
SELECT CASE unused WHEN 7 THEN 'all' WHEN 3 THEN 'project' WHEN 1 THEN 'class' ELSE 'method' END AS level,
       project, parent, long_name, CAST(r AS BIGINT) AS rows, CAST(b AS BIGINT) AS buggy_rows, CAST(s AS BIGINT) AS total_bugs
FROM t
