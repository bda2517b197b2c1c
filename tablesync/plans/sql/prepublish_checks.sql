-- uses: change_verdict, check_findings, side_counts
SELECT table_owner, table_name, code AS error,
    different AND (code IS NULL OR code IN ('too_few', 'too_many', 'partial_registration')) AS different,
    coalesce(source_count, 0) AS row_count, newest_xmin AS xmin_num
FROM change_verdict
LEFT JOIN (FROM check_findings WHERE finding_no = 1) USING (table_owner, table_name)
LEFT JOIN side_counts USING (table_owner, table_name)
