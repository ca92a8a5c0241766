-- Distinct rows without the commit column and the always-zero rule columns.
SELECT * EXCLUDE (commit_hash, warning_blocker, warning_info, android_rules, code_size_rules,
                  finalizer_rules, comment_rules, coupling_rules, javabean_rules,
                  migrating_to_junit4_rules, migration13_rules, migration14_rules,
                  migration15_rules, vulnerability_rules)
FROM (SELECT DISTINCT * FROM method_metrics)
