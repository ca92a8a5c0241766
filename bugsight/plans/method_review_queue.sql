-- Each project's current methods by the latest stored defect risk, with running lines of code.
WITH c AS (SELECT commit_hash, arg_max(committed_at, ingested_at) AS committed_at FROM commits GROUP BY commit_hash),
m AS (SELECT DISTINCT project, long_name, record_id, loc, committed_at FROM method_metrics JOIN c USING (commit_hash)),
snapshot AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY project, long_name
                                                        ORDER BY committed_at DESC, record_id DESC) = 1),
risk AS (SELECT record_id, model_version, probability[2] AS probability_buggy FROM defect_scores
         WHERE probability[2] IS NOT NULL AND NOT isnan(probability[2])
         QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY scored_at DESC, model_version DESC) = 1)
SELECT project, row_number() OVER w AS review_rank, long_name, record_id, model_version, probability_buggy, loc,
       coalesce(sum(loc) OVER w, 0)::BIGINT AS cumulative_loc
FROM snapshot LEFT JOIN risk USING (record_id)
WINDOW w AS (PARTITION BY project ORDER BY probability_buggy DESC NULLS LAST, long_name ROWS UNBOUNDED PRECEDING)
