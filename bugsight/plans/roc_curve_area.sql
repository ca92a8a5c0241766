-- Trapezoid area under each version's exact ROC curve.
WITH s AS (SELECT DISTINCT model_version, record_id, label, probability[2] AS s
           FROM (SELECT DISTINCT * FROM defect_scores)
           WHERE label IS NOT NULL AND probability IS NOT NULL),
g AS (SELECT model_version, s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY model_version, s),
c AS (SELECT *, sum(pos) OVER (PARTITION BY model_version ORDER BY s DESC) AS cp FROM g)
SELECT model_version, sum(neg * (cp - pos / 2.0)) / (sum(pos) * sum(neg)) AS area
FROM c GROUP BY model_version HAVING sum(pos) > 0 AND sum(neg) > 0
