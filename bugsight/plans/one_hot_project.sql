-- Each cleaned row's project as k - 1 doubles with the last index all zeros.
WITH m AS (SELECT DISTINCT * FROM method_metrics),
idx AS (SELECT project, row_number() OVER (ORDER BY count(*) DESC, project) - 1 AS i, count(*) OVER () AS k
        FROM m GROUP BY project)
SELECT m.record_id,
       CAST(list_transform(range(idx.k - 1), lambda j: CASE WHEN j = idx.i THEN 1.0 ELSE 0.0 END) AS DOUBLE[]) AS project_vec
FROM m JOIN idx USING (project)
