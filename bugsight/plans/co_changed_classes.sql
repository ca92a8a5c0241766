WITH changes AS (SELECT DISTINCT project, parent, commit_hash FROM method_metrics WHERE parent != ''),
     totals AS (SELECT project, parent, COUNT(*) AS commits FROM changes GROUP BY ALL),
     pairs AS (SELECT a.project, a.parent AS class_a, b.parent AS class_b, COUNT(*) AS common_commits
               FROM changes a JOIN changes b ON a.project = b.project AND a.commit_hash = b.commit_hash AND a.parent < b.parent
               GROUP BY ALL HAVING COUNT(*) >= 5)
SELECT p.project, class_a, class_b, common_commits, a.commits AS commits_a, b.commits AS commits_b,
       common_commits / (a.commits + b.commits - common_commits)::DOUBLE AS overlap
FROM pairs p JOIN totals a ON a.project = p.project AND a.parent = class_a JOIN totals b ON b.project = p.project AND b.parent = class_b
