-- Commits, method rows, buggy rows and bugs per project and UTC month of commit.
WITH m AS (SELECT DISTINCT * FROM method_metrics),
c AS (SELECT commit_hash, committed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY commit_hash ORDER BY ingested_at DESC) AS rn FROM commits)
      WHERE rn = 1)
SELECT m.project, CAST(date_trunc('month', timezone('UTC', c.committed_at)) AS DATE) AS month,
       CAST(count(DISTINCT m.commit_hash) AS BIGINT) AS commits,
       CAST(count(*) AS BIGINT) AS method_rows,
       CAST(count(*) FILTER (WHERE n_bugs > 0) AS BIGINT) AS buggy_rows,
       CAST(coalesce(sum(n_bugs), 0) AS BIGINT) AS total_bugs
FROM m JOIN c USING (commit_hash)
GROUP BY 1, 2
