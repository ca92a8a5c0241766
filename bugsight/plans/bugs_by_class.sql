-- Total bugs per parent, the 20 largest first (null totals last, ties by parent).
SELECT CAST(row_number() OVER (ORDER BY total_bugs DESC NULLS LAST, parent ASC NULLS LAST) AS INTEGER) AS rank,
       parent, total_bugs
FROM (SELECT parent, CAST(sum(n_bugs) AS BIGINT) AS total_bugs FROM method_metrics GROUP BY parent)
ORDER BY rank
LIMIT 20
