-- Commits per project and ISO week (Monday, UTC) of commit time, and those first delivered over 7 days late.
WITH per AS (
  SELECT commit_hash, arg_min(project, ingested_at) AS project, arg_min(committed_at, ingested_at) AS committed_at,
         min(ingested_at) AS arrived
  FROM commits GROUP BY commit_hash)
SELECT project, CAST(date_trunc('week', timezone('UTC', committed_at)) AS DATE) AS week,
       CAST(count(*) AS BIGINT) AS commits,
       CAST(count(*) FILTER (WHERE epoch_us(arrived) - epoch_us(committed_at) > 7 * 86400000000) AS BIGINT) AS late_commits
FROM per GROUP BY 1, 2
