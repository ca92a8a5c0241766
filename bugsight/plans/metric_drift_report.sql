-- Largest gap between the distributions of earlier and recent values of each numeric metric.
WITH c AS (SELECT commit_hash, arg_max(committed_at, ingested_at) AS committed_at FROM commits GROUP BY commit_hash),
m AS (SELECT m.* EXCLUDE (record_id, project, commit_hash, long_name, parent), committed_at
      FROM (SELECT DISTINCT * FROM method_metrics) m JOIN c USING (commit_hash)),
cut AS (SELECT committed_at AS cut_at FROM m
        QUALIFY row_number() OVER (ORDER BY committed_at) = (4 * count(*) OVER () + 4) // 5),
cells AS (UNPIVOT (SELECT committed_at > cut_at AS recent, COLUMNS(* EXCLUDE (committed_at, cut_at))::DOUBLE FROM m, cut)
          ON COLUMNS(* EXCLUDE (recent)) INTO NAME column_name VALUE x),
counts AS (SELECT column_name, x + 0.0 AS x, count(*) FILTER (recent) AS r, count(*) FILTER (NOT recent) AS e
           FROM cells WHERE NOT isnan(x) GROUP BY ALL),
curve AS (SELECT column_name, sum(r) OVER w AS r, sum(e) OVER w AS e,
                 sum(r) OVER (PARTITION BY column_name) AS rs, sum(e) OVER (PARTITION BY column_name) AS es
          FROM counts WINDOW w AS (PARTITION BY column_name ORDER BY x))
SELECT column_name, max(es)::BIGINT AS earlier_values, max(rs)::BIGINT AS recent_values,
       max(abs(r / nullif(rs, 0) - e / nullif(es, 0))) AS drift
FROM curve GROUP BY column_name
