-- Sum of rounded daily hours, in cents (DuckDB).
SELECT CAST(coalesce(sum(CAST(round(duration_hours * 100) AS BIGINT)), 0) / 100 AS DECIMAL(18, 2)) AS total_hours
FROM summary
