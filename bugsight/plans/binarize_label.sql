-- The bug count of each cleaned row as a 0/1 label.
SELECT record_id, n_bugs, CASE WHEN n_bugs > 0 THEN 1.0 ELSE 0.0 END AS label
FROM (SELECT DISTINCT * FROM method_metrics)
