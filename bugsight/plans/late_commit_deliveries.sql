-- Per project: commits, commits first delivered over a day late, largest lag, redelivered commits.
WITH per AS (
  SELECT commit_hash, arg_min(project, ingested_at) AS project,
         arg_min(committed_at, ingested_at) AS committed_at, min(ingested_at) AS arrived, count(*) AS n
  FROM commits GROUP BY commit_hash)
SELECT project, CAST(count(*) AS BIGINT) AS commits,
       CAST(count(*) FILTER (WHERE epoch_us(arrived) - epoch_us(committed_at) > 86400000000) AS BIGINT) AS late_commits,
       max((epoch_us(arrived) - epoch_us(committed_at)) / 86400000000.0) AS max_lag_days,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS redelivered_commits
FROM per GROUP BY project
