-- Valid punches per attendance date (DuckDB).
SELECT attendance_date, CAST(sum(valid_punch_count) AS BIGINT) AS log_count FROM summary GROUP BY 1
