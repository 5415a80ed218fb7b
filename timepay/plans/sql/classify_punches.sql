-- Distinct punch instants per code and date with their class and copies (DuckDB).
WITH p AS (
    SELECT employee_code, attendance_date, unnest([time_in, time_out]) AS punch_time FROM raw
), i AS (
    SELECT employee_code, attendance_date, punch_time, count(*) AS copies
    FROM p WHERE punch_time IS NOT NULL GROUP BY ALL
), b AS (
    SELECT employee_code, attendance_date, min(punch_time) AS lo, max(punch_time) AS hi FROM i GROUP BY ALL
)
SELECT i.employee_code, i.attendance_date, i.punch_time,
       CASE WHEN lo = hi THEN 'ONLY' WHEN punch_time = lo THEN 'FIRST'
            WHEN punch_time = hi THEN 'LAST' ELSE 'INTERMEDIATE' END AS punch_class,
       CAST(copies AS BIGINT) AS copies, CAST(copies - 1 AS BIGINT) AS duplicate_count
FROM i JOIN b USING (employee_code, attendance_date)
