-- Earliest TIME IN and latest TIME OUT per code and date, punchless days kept (DuckDB).
WITH d AS (
    SELECT employee_code, attendance_date, min(employee_name) AS employee_name,
           min(time_in) AS first_punch, max(time_out) AS last_punch,
           count(time_in) + count(time_out) AS n, count(*) AS raw_row_count
    FROM raw GROUP BY employee_code, attendance_date
), m AS (
    SELECT *, CASE WHEN epoch(last_punch) - epoch(first_punch) >= 0
                   THEN CAST(round_even((epoch(last_punch) - epoch(first_punch)) / 60.0, 0) AS BIGINT) END AS minutes
    FROM d
)
SELECT employee_code, employee_name, attendance_date,
       strftime(first_punch, '%H:%M:%S') AS first_in_time,
       strftime(last_punch, '%H:%M:%S') AS last_out_time,
       CASE WHEN minutes IS NULL THEN '' ELSE printf('%02d:%02d', minutes // 60, minutes % 60) END AS duration_hhmm,
       CAST(round_even(minutes / 60.0, 2) AS DOUBLE) AS duration_hours,
       minutes AS duration_minutes,
       CAST(n AS BIGINT) AS valid_punch_count,
       CAST(raw_row_count AS BIGINT) AS raw_row_count,
       first_punch IS NULL OR last_punch IS NULL AS has_missing_time
FROM m
