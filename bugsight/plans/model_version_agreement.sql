-- Agreement between each pair of model versions on records both scored.
WITH s AS (SELECT DISTINCT model_version, record_id, label, prediction
           FROM (SELECT DISTINCT * FROM defect_scores) WHERE prediction IS NOT NULL)
SELECT a.model_version AS version_a, b.model_version AS version_b,
       CAST(count(*) AS BIGINT) AS common_records,
       CAST(count(*) FILTER (WHERE a.prediction = b.prediction) AS BIGINT) AS agree,
       CAST(count(*) FILTER (WHERE a.label IS NOT NULL AND b.label IS NOT NULL
                                AND a.prediction = a.label AND b.prediction <> b.label) AS BIGINT) AS a_right_b_wrong,
       CAST(count(*) FILTER (WHERE a.label IS NOT NULL AND b.label IS NOT NULL
                                AND b.prediction = b.label AND a.prediction <> a.label) AS BIGINT) AS b_right_a_wrong
FROM s a JOIN s b ON a.record_id = b.record_id AND a.model_version < b.model_version
GROUP BY 1, 2
