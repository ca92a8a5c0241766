-- Accuracy and exact ROC AUC per model version and project of the scored method.
WITH s AS (SELECT DISTINCT model_version, record_id, label, prediction, probability[2] AS s
           FROM (SELECT DISTINCT * FROM defect_scores)
           WHERE label IS NOT NULL AND probability IS NOT NULL),
o AS (SELECT DISTINCT record_id, project FROM method_metrics),
j AS (SELECT s.*, o.project FROM s JOIN o USING (record_id)),
g AS (SELECT model_version, project, s, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg
      FROM j GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER (PARTITION BY model_version, project ORDER BY s DESC) AS cp FROM g),
a AS (SELECT model_version, project, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                 THEN sum(neg * (cp - pos / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
      FROM c GROUP BY ALL)
SELECT model_version, project, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS buggy_rows,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       any_value(a.roc_auc) AS roc_auc
FROM j JOIN a USING (model_version, project) GROUP BY model_version, project
