-- Rows, mean score and observed buggy share per model version and tenth of the score range.
WITH s AS (SELECT DISTINCT model_version, record_id, label, probability[2] AS s
           FROM (SELECT DISTINCT * FROM defect_scores)
           WHERE label IS NOT NULL AND probability IS NOT NULL)
SELECT model_version, CAST(least(floor(10 * s), 9) AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS rows,
       avg(s) AS mean_score, avg(label) AS buggy_share
FROM s GROUP BY 1, 2
