-- uses: check_runs
SELECT table_owner, table_name, run_id, row_number() OVER in_order AS run_no, checked_at, row_count,
    row_count - lag(row_count) OVER in_order AS count_change,
    xmin_num < max(xmin_num) OVER in_order AS xmin_went_back,
    max(if(different, checked_at, NULL)) OVER in_order AS data_last_updated
FROM check_runs
WHERE complete
WINDOW in_order AS (PARTITION BY table_owner, table_name ORDER BY checked_at, run_id)
