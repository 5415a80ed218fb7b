-- Cleaned rows per code, name and date (DuckDB).
SELECT employee_code, employee_name, attendance_date, CAST(count(*) AS BIGINT) AS raw_row_count
FROM raw GROUP BY ALL
