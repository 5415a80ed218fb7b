-- Earliest and latest punch of either column per code, name and date (DuckDB).
WITH p AS (
    SELECT employee_code, employee_name, attendance_date, unnest([time_in, time_out]) AS punch_time FROM raw
)
SELECT employee_code, employee_name, attendance_date,
       min(punch_time) AS first_punch, max(punch_time) AS last_punch, CAST(count(punch_time) AS BIGINT) AS punch_count
FROM p GROUP BY ALL HAVING count(punch_time) > 0
