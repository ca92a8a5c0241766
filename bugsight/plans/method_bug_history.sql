-- Per method: commits, buggy commits, bugs, first and last known commit time.
WITH m AS (SELECT DISTINCT * FROM method_metrics),
c AS (SELECT commit_hash, committed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY commit_hash ORDER BY ingested_at DESC) AS rn FROM commits)
      WHERE rn = 1)
SELECT m.project, m.long_name,
       CAST(count(DISTINCT m.commit_hash) AS BIGINT) AS commits,
       CAST(count(DISTINCT m.commit_hash) FILTER (WHERE n_bugs > 0) AS BIGINT) AS buggy_commits,
       CAST(coalesce(sum(n_bugs), 0) AS BIGINT) AS total_bugs,
       min(c.committed_at) AS first_seen, max(c.committed_at) AS last_seen
FROM m LEFT JOIN c USING (commit_hash)
GROUP BY m.project, m.long_name
