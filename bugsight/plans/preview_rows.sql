-- The first 15 metric rows by record id.
SELECT * FROM method_metrics ORDER BY record_id LIMIT 15
