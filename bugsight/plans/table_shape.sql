-- Columns of the metrics table with the table's row and column counts.
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       (SELECT CAST(count(*) AS BIGINT) FROM method_metrics) AS table_rows,
       CAST(count(*) OVER () AS INTEGER) AS table_columns
FROM information_schema.columns
WHERE table_name = 'method_metrics'
