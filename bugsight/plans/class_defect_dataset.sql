-- Size, complexity, violations and bugs of every class at every commit, from each method's latest record.
WITH m AS (SELECT DISTINCT * FROM method_metrics WHERE parent <> ''),
latest AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY project, commit_hash, parent, long_name ORDER BY record_id DESC) = 1),
c AS (SELECT project, commit_hash, parent, count(*) AS methods, sum(loc) AS loc, sum(nos) AS nos, sum(mccc) AS mccc,
             max(mccc) AS max_mccc, max(nl) AS max_nl,
             sum(CASE WHEN coalesce(warning_critical, warning_major, warning_minor) IS NOT NULL
                 THEN coalesce(warning_critical, 0) + coalesce(warning_major, 0) + coalesce(warning_minor, 0) END) AS violations,
             sum(n_bugs) FILTER (WHERE n_bugs >= 0) AS n_bugs
      FROM latest GROUP BY ALL)
SELECT project, commit_hash, parent, methods, CAST(loc AS BIGINT) AS loc, CAST(nos AS BIGINT) AS nos, CAST(mccc AS BIGINT) AS mccc,
       max_mccc, max_nl, CAST(violations AS BIGINT) AS violations, CAST(n_bugs AS BIGINT) AS n_bugs, CAST(n_bugs > 0 AS DOUBLE) AS label
FROM c
