-- Per project, distinct metric rows whose commit is absent from commits.
WITH m AS (SELECT DISTINCT * FROM method_metrics)
SELECT project, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT commit_hash) AS BIGINT) AS orphan_commits
FROM m WHERE commit_hash NOT IN (SELECT commit_hash FROM commits WHERE commit_hash IS NOT NULL)
GROUP BY project
