-- One row per non-null punch cell of the cleaned log (DuckDB).
SELECT file_id, source_row, employee_code, employee_name, attendance_date, time_in AS punch_time, 'TIME IN' AS punch_source
FROM raw WHERE time_in IS NOT NULL
UNION ALL
SELECT file_id, source_row, employee_code, employee_name, attendance_date, time_out, 'TIME OUT'
FROM raw WHERE time_out IS NOT NULL
