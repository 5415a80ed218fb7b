-- Distinct codes with a summary row (DuckDB).
SELECT CAST(count(DISTINCT employee_code) AS BIGINT) AS employees FROM summary
