-- Class sizes after removing repeated rows.
WITH m AS (SELECT DISTINCT * FROM method_metrics)
SELECT CAST(count(*) FILTER (WHERE n_bugs = 0) AS BIGINT) AS clean_rows,
       CAST(count(*) FILTER (WHERE n_bugs <> 0) AS BIGINT) AS buggy_rows,
       CAST(count(*) FILTER (WHERE n_bugs IS NULL) AS BIGINT) AS unknown_rows,
       CAST(least(count(*) FILTER (WHERE n_bugs = 0), count(*) FILTER (WHERE n_bugs <> 0)) AS BIGINT) AS minority_rows
FROM m
