-- The cleaned raw log as exported text (DuckDB).
SELECT file_id, source_row, employee_code, employee_name,
       strftime(attendance_date, '%Y-%m-%d') AS attendance_date, week_day,
       strftime(time_in, '%Y-%m-%d %H:%M:%S') AS time_in,
       strftime(time_out, '%Y-%m-%d %H:%M:%S') AS time_out
FROM raw
