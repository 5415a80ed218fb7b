-- Summary rows numbered by code as text, date, then name with null first (DuckDB).
SELECT CAST(row_number() OVER (ORDER BY employee_code COLLATE "binary", attendance_date,
                                employee_name COLLATE "binary" NULLS FIRST) AS BIGINT) AS row_number,
       employee_code, employee_name, attendance_date, first_in_time, last_out_time, duration_minutes
FROM summary
