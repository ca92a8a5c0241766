-- Per method, the row of its latest commit (ties by greatest record id).
WITH m AS (SELECT DISTINCT * FROM method_metrics),
c AS (SELECT commit_hash, committed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY commit_hash ORDER BY ingested_at DESC) AS rn FROM commits)
      WHERE rn = 1),
d AS (SELECT m.project, m.long_name, m.commit_hash, c.committed_at, m.record_id, m.loc, m.mccc, m.n_bugs,
             row_number() OVER (PARTITION BY m.project, m.long_name
                                ORDER BY c.committed_at DESC, m.record_id DESC) AS rn
      FROM m JOIN c USING (commit_hash))
SELECT project, long_name, commit_hash, committed_at, record_id, loc, mccc, n_bugs FROM d WHERE rn = 1
