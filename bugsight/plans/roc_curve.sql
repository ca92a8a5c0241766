-- Exact ROC curve per model version: (0, 0), then one point per distinct score, highest first.
WITH s AS (SELECT DISTINCT model_version, record_id, label, probability[2] AS s
           FROM (SELECT DISTINCT * FROM defect_scores)
           WHERE label IS NOT NULL AND probability IS NOT NULL),
g AS (SELECT model_version, s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY model_version, s),
t AS (SELECT model_version, sum(pos) AS P, sum(neg) AS N FROM g GROUP BY model_version HAVING sum(pos) > 0 AND sum(neg) > 0),
c AS (SELECT model_version, s,
             CAST(row_number() OVER (PARTITION BY model_version ORDER BY s DESC) AS INTEGER) AS point,
             sum(pos) OVER (PARTITION BY model_version ORDER BY s DESC) AS cp,
             sum(neg) OVER (PARTITION BY model_version ORDER BY s DESC) AS cn
      FROM g)
SELECT model_version, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM t
UNION ALL
SELECT c.model_version, c.point, c.s AS threshold, c.cn / t.N AS fpr, c.cp / t.P AS tpr
FROM c JOIN t USING (model_version)
