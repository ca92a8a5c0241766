-- For each stored score, the newest commit of its project delivered by then, ties by the greatest hash.
WITH s AS (SELECT DISTINCT record_id, model_version, scored_at FROM defect_scores),
p AS (SELECT DISTINCT record_id, project FROM method_metrics),
known AS (SELECT s.record_id, s.model_version, p.project, s.scored_at,
                 max(struct_pack(committed_at := c.committed_at, commit_hash := c.commit_hash)) AS best
          FROM s JOIN p USING (record_id)
          LEFT JOIN commits c ON c.project = p.project AND c.ingested_at <= s.scored_at
          GROUP BY ALL)
SELECT record_id, model_version, project, scored_at, best.commit_hash AS commit_hash, best.committed_at AS committed_at,
       date_diff('microsecond', best.committed_at, scored_at) / 86400000000.0 AS age_days
FROM known
