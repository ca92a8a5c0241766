-- The latest delivery of each commit.
SELECT commit_hash, project, committed_at, ingested_at, author_key, message, files_changed, parent_hashes
FROM (SELECT *, row_number() OVER (PARTITION BY commit_hash ORDER BY ingested_at DESC) AS rn FROM commits)
WHERE rn = 1
