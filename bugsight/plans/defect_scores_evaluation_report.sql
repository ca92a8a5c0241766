-- Confusion counts, accuracy, class-weighted metrics and exact ROC AUC per model version.
WITH s AS (SELECT DISTINCT model_version, record_id, label, prediction, probability[2] AS s
           FROM (SELECT DISTINCT * FROM defect_scores)
           WHERE label IS NOT NULL AND probability IS NOT NULL),
cm AS (SELECT model_version,
              count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
              count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
              count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
              count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
       FROM s GROUP BY model_version),
m AS (SELECT *, tn + fp + fn + tp AS rows,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
      FROM cm),
g AS (SELECT model_version, s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY model_version, s),
c AS (SELECT *, sum(pos) OVER (PARTITION BY model_version ORDER BY s DESC) AS cp FROM g),
a AS (SELECT model_version, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                                 THEN sum(neg * (cp - pos / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
      FROM c GROUP BY model_version)
SELECT model_version, CAST(rows AS BIGINT) AS rows, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp,
       CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
       (tn + tp) / rows AS accuracy,
       ((tn + fp) * p0 + (tp + fn) * p1) / rows AS weighted_precision,
       ((tn + fp) * r0 + (tp + fn) * r1) / rows AS weighted_recall,
       ((tn + fp) * CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END
        + (tp + fn) * CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END) / rows AS weighted_f1,
       roc_auc
FROM m JOIN a USING (model_version)
