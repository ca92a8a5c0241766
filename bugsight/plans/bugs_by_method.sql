-- Total bugs per long_name, the 20 largest first (null totals last, ties by long_name).
SELECT CAST(row_number() OVER (ORDER BY total_bugs DESC NULLS LAST, long_name ASC NULLS LAST) AS INTEGER) AS rank,
       long_name, total_bugs
FROM (SELECT long_name, CAST(sum(n_bugs) AS BIGINT) AS total_bugs FROM method_metrics GROUP BY long_name)
ORDER BY rank
LIMIT 20
