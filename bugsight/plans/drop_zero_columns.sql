-- Numeric columns that are 0 in every row, with their 1-based positions.
-- Nulls become NaN so that unpivoting keeps them; neither is a zero.
WITH s AS (
  SELECT coalesce(COLUMNS(lambda c: c NOT IN ('project', 'commit_hash', 'long_name', 'parent'))::DOUBLE, 'NaN'::DOUBLE)
  FROM method_metrics),
u AS (UNPIVOT s ON COLUMNS(*) INTO NAME column_name VALUE v),
z AS (SELECT column_name FROM u GROUP BY column_name
      HAVING count(*) > 0 AND count(*) FILTER (WHERE v = 0) = count(*))
SELECT z.column_name, CAST(c.ordinal_position AS INTEGER) AS position
FROM z JOIN information_schema.columns c ON c.table_name = 'method_metrics' AND c.column_name = z.column_name
