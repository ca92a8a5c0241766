-- Share of zeros of every numeric column (except record_id) per project, over all rows.
-- Nulls become NaN so that unpivoting keeps them in the row count; neither is a zero.
WITH s AS (
  SELECT project,
         coalesce(COLUMNS(lambda c: c NOT IN ('record_id', 'project', 'commit_hash', 'long_name', 'parent'))::DOUBLE,
                  'NaN'::DOUBLE)
  FROM method_metrics),
u AS (UNPIVOT s ON COLUMNS(* EXCLUDE (project)) INTO NAME column_name VALUE v)
SELECT project, column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE v = 0) AS BIGINT) AS zeros,
       100.0 * count(*) FILTER (WHERE v = 0) / count(*) AS zero_pct
FROM u GROUP BY project, column_name
