-- Exact distinct values per name column, null counted as one value.
SELECT 'project' AS column_name, CAST(count(DISTINCT project) + max(CASE WHEN project IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM method_metrics
UNION ALL
SELECT 'commit_hash', CAST(count(DISTINCT commit_hash) + max(CASE WHEN commit_hash IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM method_metrics
UNION ALL
SELECT 'long_name', CAST(count(DISTINCT long_name) + max(CASE WHEN long_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM method_metrics
UNION ALL
SELECT 'parent', CAST(count(DISTINCT parent) + max(CASE WHEN parent IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM method_metrics
