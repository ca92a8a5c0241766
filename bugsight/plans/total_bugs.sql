-- Sum of bug counts, rows with bugs and rows with an unknown count.
SELECT CAST(sum(n_bugs) AS BIGINT) AS total_bugs,
       CAST(count(*) FILTER (WHERE n_bugs > 0) AS BIGINT) AS rows_with_bugs,
       CAST(count(*) FILTER (WHERE n_bugs IS NULL) AS BIGINT) AS rows_unknown
FROM method_metrics
