-- Per commit in the metrics: its current commit time, rows, buggy rows and bugs.
WITH m AS (SELECT DISTINCT * FROM method_metrics),
c AS (SELECT commit_hash, committed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY commit_hash ORDER BY ingested_at DESC) AS rn FROM commits)
      WHERE rn = 1)
SELECT m.commit_hash, min(m.project) AS project, any_value(c.committed_at) AS committed_at,
       CAST(count(*) AS BIGINT) AS method_rows,
       CAST(count(*) FILTER (WHERE n_bugs > 0) AS BIGINT) AS buggy_rows,
       CAST(coalesce(sum(n_bugs), 0) AS BIGINT) AS total_bugs
FROM m LEFT JOIN c USING (commit_hash)
GROUP BY m.commit_hash
