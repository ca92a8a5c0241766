-- Total bugs per commit_hash, the 20 largest first (null totals last, ties by commit_hash).
SELECT CAST(row_number() OVER (ORDER BY total_bugs DESC NULLS LAST, commit_hash ASC NULLS LAST) AS INTEGER) AS rank,
       commit_hash, total_bugs
FROM (SELECT commit_hash, CAST(sum(n_bugs) AS BIGINT) AS total_bugs FROM method_metrics GROUP BY commit_hash)
ORDER BY rank
LIMIT 20
