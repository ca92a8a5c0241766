-- Project codes of the cleaned rows indexed by falling row count, ties by code.
WITH m AS (SELECT DISTINCT * FROM method_metrics)
SELECT project, CAST(count(*) AS BIGINT) AS row_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, project) - 1 AS INTEGER) AS project_index
FROM m GROUP BY project
