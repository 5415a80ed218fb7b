-- Counts of a DTR run (DuckDB).
SELECT (SELECT CAST(count(*) AS BIGINT) FROM raw) AS raw_rows,
       (SELECT CAST(count(time_in) + count(time_out) AS BIGINT) FROM raw) AS valid_punches,
       (SELECT CAST(count(*) AS BIGINT) FROM summary) AS summary_rows,
       (SELECT CAST(count(DISTINCT employee_code) AS BIGINT) FROM summary) AS employees
