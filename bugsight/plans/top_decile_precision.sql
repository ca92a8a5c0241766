-- Defects caught by the riskiest tenth of scored rows (ties at the cut included).
WITH s AS (SELECT DISTINCT model_version, record_id, label, probability[2] AS s
           FROM (SELECT DISTINCT * FROM defect_scores)
           WHERE label IS NOT NULL AND probability IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY s DESC) AS pos,
             count(*) OVER (PARTITION BY model_version) AS n FROM s),
cut AS (SELECT model_version, s AS c FROM r WHERE pos = CAST(ceil(n / 10.0) AS BIGINT))
SELECT model_version, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE s >= c) AS BIGINT) AS flagged_rows,
       CAST(count(*) FILTER (WHERE s >= c AND label = 1) AS BIGINT) AS buggy_flagged,
       count(*) FILTER (WHERE s >= c AND label = 1) / count(*) FILTER (WHERE s >= c) AS precision,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0
            THEN count(*) FILTER (WHERE s >= c AND label = 1) / count(*) FILTER (WHERE label = 1) END AS bugs_found_share
FROM s JOIN cut USING (model_version) GROUP BY model_version
