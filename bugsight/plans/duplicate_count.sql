-- Rows, distinct rows and repeats.
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM method_metrics)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM method_metrics)) AS BIGINT) AS duplicates
FROM method_metrics
