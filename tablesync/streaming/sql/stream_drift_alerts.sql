-- uses: change_history
SELECT table_owner, table_name, run_id, row_count, row_count - count_change AS previous_count,
    if(row_count < 50 AND previous_count < 50, 200, 15) AS used_pct,
    CASE WHEN row_count > trunc(previous_count * (1 + used_pct * 0.01::DOUBLE)) THEN 'too_many'
         WHEN row_count < trunc(previous_count * (1 - used_pct * 0.01::DOUBLE)) THEN 'too_few' END AS alert
FROM change_history
WHERE alert IS NOT NULL
