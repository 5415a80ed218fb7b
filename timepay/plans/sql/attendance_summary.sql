-- Daily first-in / last-out per code, name and date (DuckDB), written as the
-- union of both punch columns, a punch-side aggregate and a join to row counts.
WITH punches AS (
    SELECT employee_code, employee_name, attendance_date, time_in AS punch_time FROM raw WHERE time_in IS NOT NULL
    UNION ALL
    SELECT employee_code, employee_name, attendance_date, time_out FROM raw WHERE time_out IS NOT NULL
), fl AS (
    SELECT employee_code, employee_name, attendance_date,
           min(punch_time) AS first_punch, max(punch_time) AS last_punch, count(*) AS n
    FROM punches GROUP BY ALL
), rc AS (
    SELECT employee_code, employee_name, attendance_date, count(*) AS raw_row_count FROM raw GROUP BY ALL
), m AS (
    SELECT fl.*, rc.raw_row_count,
           CASE WHEN epoch(last_punch) - epoch(first_punch) >= 0
                THEN CAST(round_even((epoch(last_punch) - epoch(first_punch)) / 60.0, 0) AS BIGINT) END AS minutes
    FROM fl JOIN rc
      ON fl.employee_code = rc.employee_code
     AND fl.employee_name IS NOT DISTINCT FROM rc.employee_name
     AND fl.attendance_date = rc.attendance_date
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
