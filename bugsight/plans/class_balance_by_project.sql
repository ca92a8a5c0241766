-- Clean, buggy and invalid rows per project after removing repeated rows.
WITH m AS (SELECT DISTINCT * FROM method_metrics),
per AS (SELECT project,
               count(*) FILTER (WHERE n_bugs = 0) AS clean_rows,
               count(*) FILTER (WHERE n_bugs > 0) AS buggy_rows,
               count(*) FILTER (WHERE n_bugs IS NULL OR n_bugs < 0) AS invalid_rows
        FROM m GROUP BY project)
SELECT project, CAST(clean_rows AS BIGINT) AS clean_rows, CAST(buggy_rows AS BIGINT) AS buggy_rows,
       CAST(invalid_rows AS BIGINT) AS invalid_rows,
       CASE WHEN clean_rows + buggy_rows > 0 THEN buggy_rows / (clean_rows + buggy_rows) END AS buggy_share
FROM per
