-- Precision, recall and F1 of the buggy class when flagging scores above each threshold.
WITH s AS (SELECT DISTINCT model_version, record_id, label, probability[2] AS s
           FROM (SELECT DISTINCT * FROM defect_scores)
           WHERE label IS NOT NULL AND probability IS NOT NULL),
th AS (SELECT k / 20.0 AS threshold FROM range(1, 20) r(k)),
c AS (SELECT model_version, threshold,
             CAST(count(*) FILTER (WHERE s > threshold AND label = 1) AS BIGINT) AS tp,
             CAST(count(*) FILTER (WHERE s > threshold AND label <> 1) AS BIGINT) AS fp,
             CAST(count(*) FILTER (WHERE NOT s > threshold AND label = 1) AS BIGINT) AS fn,
             CAST(count(*) FILTER (WHERE NOT s > threshold AND label <> 1) AS BIGINT) AS tn
      FROM s CROSS JOIN th GROUP BY model_version, threshold),
p AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT *, CASE WHEN precision IS NULL OR recall IS NULL THEN NULL
               WHEN precision + recall = 0 THEN 0.0
               ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM p
