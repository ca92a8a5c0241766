-- The 50 (project, class) groups with the most bugs.
WITH m AS (SELECT DISTINCT * FROM method_metrics),
per AS (SELECT project, parent, count(*) AS method_rows,
               count(*) FILTER (WHERE n_bugs > 0) AS buggy_rows,
               coalesce(sum(n_bugs), 0) AS total_bugs, avg(mccc) AS mean_mccc
        FROM m WHERE parent IS NOT NULL AND parent <> '' GROUP BY project, parent)
SELECT CAST(row_number() OVER (ORDER BY total_bugs DESC, buggy_rows DESC, project, parent) AS INTEGER) AS rank,
       project, parent, CAST(method_rows AS BIGINT) AS method_rows, CAST(buggy_rows AS BIGINT) AS buggy_rows,
       CAST(total_bugs AS BIGINT) AS total_bugs, mean_mccc
FROM per ORDER BY rank LIMIT 50
