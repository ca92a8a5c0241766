-- Rows, and rows with a null anywhere or NaN in a double column.
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE
    record_id IS NULL
    OR project IS NULL
    OR commit_hash IS NULL
    OR long_name IS NULL
    OR parent IS NULL
    OR loc IS NULL
    OR lloc IS NULL
    OR cloc IS NULL
    OR tloc IS NULL
    OR tlloc IS NULL
    OR tcloc IS NULL
    OR nos IS NULL
    OR tnos IS NULL
    OR mccc IS NULL
    OR nl IS NULL
    OR nle IS NULL
    OR numpar IS NULL
    OR nii IS NULL
    OR noi IS NULL
    OR cd IS NULL OR isnan(cd)
    OR tcd IS NULL OR isnan(tcd)
    OR hcpl IS NULL OR isnan(hcpl)
    OR hdif IS NULL OR isnan(hdif)
    OR heff IS NULL OR isnan(heff)
    OR hndb IS NULL OR isnan(hndb)
    OR hpl IS NULL OR isnan(hpl)
    OR hpv IS NULL OR isnan(hpv)
    OR htrp IS NULL OR isnan(htrp)
    OR hvol IS NULL OR isnan(hvol)
    OR mi IS NULL OR isnan(mi)
    OR misei IS NULL OR isnan(misei)
    OR mism IS NULL OR isnan(mism)
    OR mims IS NULL OR isnan(mims)
    OR cc IS NULL OR isnan(cc)
    OR ci IS NULL OR isnan(ci)
    OR cli IS NULL OR isnan(cli)
    OR ldc IS NULL OR isnan(ldc)
    OR lldc IS NULL OR isnan(lldc)
    OR ccl IS NULL
    OR cco IS NULL
    OR cllc IS NULL
    OR basic_rules IS NULL
    OR brace_rules IS NULL
    OR clone_implementation_rules IS NULL
    OR controversial_rules IS NULL
    OR design_rules IS NULL
    OR empty_code_rules IS NULL
    OR import_statement_rules IS NULL
    OR junit_rules IS NULL
    OR naming_rules IS NULL
    OR optimization_rules IS NULL
    OR security_code_guideline_rules IS NULL
    OR strict_exception_rules IS NULL
    OR string_and_stringbuffer_rules IS NULL
    OR type_resolution_rules IS NULL
    OR unnecessary_and_unused_code_rules IS NULL
    OR warning_critical IS NULL
    OR warning_major IS NULL
    OR warning_minor IS NULL
    OR warning_blocker IS NULL
    OR warning_info IS NULL
    OR android_rules IS NULL
    OR code_size_rules IS NULL
    OR finalizer_rules IS NULL
    OR comment_rules IS NULL
    OR coupling_rules IS NULL
    OR javabean_rules IS NULL
    OR migrating_to_junit4_rules IS NULL
    OR migration13_rules IS NULL
    OR migration14_rules IS NULL
    OR migration15_rules IS NULL
    OR vulnerability_rules IS NULL
    OR n_bugs IS NULL
       ) AS BIGINT) AS incomplete_rows
FROM method_metrics
