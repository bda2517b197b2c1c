-- uses: change_history
WITH RECURSIVE replay AS (
    SELECT table_owner, table_name, unnest([5, 15, 50, 200]) AS threshold_pct, run_no, row_count AS accepted,
        0 AS in_a_row
    FROM change_history WHERE run_no = 1
    UNION ALL
    SELECT table_owner, table_name, threshold_pct, run_no, if(passes, row_count, accepted), if(passes, 0, in_a_row + 1)
    FROM (
        SELECT h.*, threshold_pct, accepted, in_a_row,
            row_count BETWEEN trunc(accepted * (1 - threshold_pct * 0.01::DOUBLE))
                AND trunc(accepted * (1 + threshold_pct * 0.01::DOUBLE)) AS passes
        FROM replay r JOIN change_history h
            ON h.table_owner = r.table_owner AND h.table_name = r.table_name AND h.run_no = r.run_no + 1
    )
)
SELECT table_owner, table_name, threshold_pct, count(*) AS runs, count(*) FILTER (in_a_row > 0) AS blocked,
    max(in_a_row)::BIGINT AS longest_block, arg_max(accepted, run_no) AS final_count
FROM replay
GROUP BY ALL
