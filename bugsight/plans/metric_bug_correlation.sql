-- Pearson correlation of each numeric metric with the bug count over distinct rows.
-- Nulls become NaN so that unpivoting keeps every column; pairs need both sides present.
WITH m AS (SELECT DISTINCT * FROM method_metrics),
s AS (
  SELECT n_bugs::DOUBLE AS y,
         coalesce(COLUMNS(lambda c: c NOT IN ('record_id', 'project', 'commit_hash', 'long_name', 'parent', 'n_bugs'))::DOUBLE,
                  'NaN'::DOUBLE)
  FROM m),
u AS (UNPIVOT s ON COLUMNS(* EXCLUDE (y)) INTO NAME column_name VALUE x),
p AS (SELECT column_name,
             CASE WHEN x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y) THEN x END AS x,
             CASE WHEN x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y) THEN y END AS y
      FROM u)
SELECT column_name, CAST(count(x) AS BIGINT) AS pairs,
       CASE WHEN count(x) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS correlation
FROM p GROUP BY column_name
