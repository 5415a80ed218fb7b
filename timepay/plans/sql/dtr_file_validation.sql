-- Header check per landed file (DuckDB): required names no normalized header matches.
WITH norm AS (
    SELECT file_id, source_file,
           list_transform(header_cells, lambda h: upper(regexp_replace(h,
               '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'))) AS hs
    FROM dtr_files
), missing AS (
    SELECT file_id, source_file,
           list_filter(['EMPLOYEE CODE', 'EMPLOYEE NAME', 'DATE', 'TIME IN', 'TIME OUT'],
                       lambda x: NOT list_contains(hs, x)) AS missing_columns
    FROM norm
)
SELECT CAST(file_id AS BIGINT) AS file_id, source_file, len(missing_columns) = 0 AS accepted, missing_columns
FROM missing
