-- Rounded hours per attendance date, in cents (DuckDB).
SELECT attendance_date,
       CAST(coalesce(sum(CAST(round(duration_hours * 100) AS BIGINT)), 0) / 100 AS DECIMAL(18, 2)) AS tracked_hours
FROM summary GROUP BY 1
