-- Each method's versions in commit order, with the change since the version before.
WITH c AS (SELECT commit_hash, arg_max(committed_at, ingested_at) AS committed_at FROM commits GROUP BY commit_hash),
v AS (SELECT project, long_name, commit_hash, max(record_id) AS record_id FROM method_metrics GROUP BY ALL),
d AS (SELECT DISTINCT v.*, c.committed_at, m.loc, m.mccc, m.n_bugs
      FROM v JOIN c USING (commit_hash) JOIN method_metrics m USING (record_id))
SELECT project, long_name, commit_hash, record_id, committed_at,
       row_number() OVER w AS version,
       (epoch_us(committed_at) - epoch_us(lag(committed_at) OVER w)) / 86400000000.0 AS days_since_previous,
       loc - lag(loc) OVER w AS loc_change,
       mccc - lag(mccc) OVER w AS mccc_change,
       count(*) FILTER (n_bugs > 0) OVER (PARTITION BY project, long_name ORDER BY committed_at, record_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_buggy_versions
FROM d WINDOW w AS (PARTITION BY project, long_name ORDER BY committed_at, record_id)
