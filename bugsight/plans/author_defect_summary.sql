-- Per author: commits, analysed commits, buggy commits and bugs.
WITH m AS (SELECT DISTINCT * FROM method_metrics),
c AS (SELECT commit_hash, author_key FROM (
        SELECT *, row_number() OVER (PARTITION BY commit_hash ORDER BY ingested_at DESC) AS rn FROM commits)
      WHERE rn = 1),
per AS (SELECT commit_hash, count(*) AS r, count(*) FILTER (WHERE n_bugs > 0) AS b, sum(n_bugs) AS s
        FROM m GROUP BY commit_hash)
SELECT author_key, CAST(count(DISTINCT c.commit_hash) AS BIGINT) AS commits,
       CAST(count(*) FILTER (WHERE per.r > 0) AS BIGINT) AS analysed_commits,
       CAST(count(*) FILTER (WHERE per.b > 0) AS BIGINT) AS buggy_commits,
       CAST(coalesce(sum(per.s), 0) AS BIGINT) AS total_bugs
FROM c LEFT JOIN per USING (commit_hash)
GROUP BY author_key
