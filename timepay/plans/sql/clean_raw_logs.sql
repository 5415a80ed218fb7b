-- Cleaned DTR rows (DuckDB): typed rows of files whose header row carries every
-- required column; rows without a code or a valid date are left out.
WITH norm AS (
    SELECT file_id,
           list_transform(header_cells, lambda h: upper(regexp_replace(h,
               '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g'))) AS hs
    FROM dtr_files
), layout AS (
    SELECT file_id,
           list_position(hs, 'EMPLOYEE CODE') AS p_code,
           list_position(hs, 'EMPLOYEE NAME') AS p_name,
           list_position(hs, 'DATE') AS p_date,
           list_position(hs, 'TIME IN') AS p_in,
           list_position(hs, 'TIME OUT') AS p_out,
           list_position(hs, 'WEEK DAY') AS p_wd,
           list_position(hs, 'REMARKS') AS p_rem,
           list_position(hs, 'DEPARTMENT') AS p_dep
    FROM norm
), cells AS (
    SELECT r.file_id, r.source_row,
           regexp_replace(r.cells[l.p_code], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS code,
           regexp_replace(r.cells[l.p_name], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS name,
           regexp_replace(r.cells[l.p_date], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS d,
           regexp_replace(r.cells[l.p_wd], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS week_day,
           regexp_replace(r.cells[l.p_rem], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS remarks,
           regexp_replace(r.cells[l.p_dep], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS department,
           regexp_replace(r.cells[l.p_in], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS tin,
           regexp_replace(r.cells[l.p_out], '^[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+|[\s\pZ\x{85}\x{0b}\x{1c}-\x{1f}]+$', '', 'g') AS tout
    FROM dtr_rows r
    JOIN layout l ON r.file_id = l.file_id
    WHERE l.p_code IS NOT NULL AND l.p_name IS NOT NULL AND l.p_date IS NOT NULL
      AND l.p_in IS NOT NULL AND l.p_out IS NOT NULL
), dated AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(d, '(\d{4})-(\d{1,2})-(\d{1,2})([ T].*)?') THEN
                try(make_date(CAST(regexp_extract(d, '^(\d{4})-(\d{1,2})-(\d{1,2})', 1) AS BIGINT),
                              CAST(regexp_extract(d, '^(\d{4})-(\d{1,2})-(\d{1,2})', 2) AS BIGINT),
                              CAST(regexp_extract(d, '^(\d{4})-(\d{1,2})-(\d{1,2})', 3) AS BIGINT)))
            WHEN regexp_full_match(d, '(\d{1,2})/(\d{1,2})/(\d{4})([ T].*)?') THEN
                try(make_date(CAST(regexp_extract(d, '^(\d{1,2})/(\d{1,2})/(\d{4})', 3) AS BIGINT),
                              CAST(regexp_extract(d, '^(\d{1,2})/(\d{1,2})/(\d{4})', 1) AS BIGINT),
                              CAST(regexp_extract(d, '^(\d{1,2})/(\d{1,2})/(\d{4})', 2) AS BIGINT)))
            WHEN regexp_full_match(d, '(\d{4})/(\d{1,2})/(\d{1,2})([ T].*)?') THEN
                try(make_date(CAST(regexp_extract(d, '^(\d{4})/(\d{1,2})/(\d{1,2})', 1) AS BIGINT),
                              CAST(regexp_extract(d, '^(\d{4})/(\d{1,2})/(\d{1,2})', 2) AS BIGINT),
                              CAST(regexp_extract(d, '^(\d{4})/(\d{1,2})/(\d{1,2})', 3) AS BIGINT)))
        END AS attendance_date
    FROM cells
), clocks AS (
    SELECT *,
        CASE
            WHEN tin IS NULL OR lower(tin) IN ('', 'nan', 'nat', 'none', 'null', '-') THEN NULL
            WHEN regexp_full_match(tin, '[+-]?(\d+\.?\d*|\.\d+)') THEN NULL
            WHEN regexp_full_match(tin, '(\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}/\d{1,2}/\d{4})') THEN '00:00:00'
            WHEN regexp_full_match(tin, '(\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}/\d{1,2}/\d{4})[ T]+(\S.*)')
                THEN regexp_extract(tin, '^(?:\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}/\d{1,2}/\d{4})[ T]+(\S.*)$', 1)
            ELSE tin
        END AS cin,
        CASE
            WHEN tout IS NULL OR lower(tout) IN ('', 'nan', 'nat', 'none', 'null', '-') THEN NULL
            WHEN regexp_full_match(tout, '[+-]?(\d+\.?\d*|\.\d+)') THEN NULL
            WHEN regexp_full_match(tout, '(\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}/\d{1,2}/\d{4})') THEN '00:00:00'
            WHEN regexp_full_match(tout, '(\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}/\d{1,2}/\d{4})[ T]+(\S.*)')
                THEN regexp_extract(tout, '^(?:\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}/\d{1,2}/\d{4})[ T]+(\S.*)$', 1)
            ELSE tout
        END AS cout
    FROM dated
), secs AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(tin, '[+-]?(\d+\.?\d*|\.\d+)') THEN
                CASE WHEN CAST(tin AS DOUBLE) < 0 THEN NULL
                     WHEN CAST(tin AS DOUBLE) >= 1 THEN 0
                     ELSE CAST(round_even(CAST(tin AS DOUBLE) * 86400, 0) AS BIGINT) % 86400 END
            WHEN regexp_full_match(cin, '(\d{1,2}):(\d{2})(:(\d{2}))?') THEN
                CASE WHEN CAST(split_part(cin, ':', 1) AS INT) <= 23 AND CAST(split_part(cin, ':', 2) AS INT) <= 59
                          AND coalesce(try_cast(nullif(split_part(cin, ':', 3), '') AS INT), 0) <= 59
                     THEN CAST(split_part(cin, ':', 1) AS INT) * 3600 + CAST(split_part(cin, ':', 2) AS INT) * 60
                          + coalesce(try_cast(nullif(split_part(cin, ':', 3), '') AS INT), 0) END
            WHEN regexp_full_match(cin, '(\d{1,2}):(\d{2})(:(\d{2}))?\s*[AaPp][Mm]') THEN
                CASE WHEN CAST(regexp_extract(cin, '^(\d{1,2}):(\d{2})', 1) AS INT) BETWEEN 1 AND 12
                          AND CAST(regexp_extract(cin, '^(\d{1,2}):(\d{2})', 2) AS INT) <= 59
                          AND coalesce(try_cast(nullif(regexp_extract(cin, '^\d{1,2}:\d{2}:(\d{2})', 1), '') AS INT), 0) <= 59
                     THEN (CAST(regexp_extract(cin, '^(\d{1,2}):(\d{2})', 1) AS INT) % 12
                           + CASE WHEN upper(regexp_extract(cin, '([AaPp][Mm])$', 1)) = 'PM' THEN 12 ELSE 0 END) * 3600
                          + CAST(regexp_extract(cin, '^(\d{1,2}):(\d{2})', 2) AS INT) * 60
                          + coalesce(try_cast(nullif(regexp_extract(cin, '^\d{1,2}:\d{2}:(\d{2})', 1), '') AS INT), 0) END
        END AS s_in,
        CASE
            WHEN regexp_full_match(tout, '[+-]?(\d+\.?\d*|\.\d+)') THEN
                CASE WHEN CAST(tout AS DOUBLE) < 0 THEN NULL
                     WHEN CAST(tout AS DOUBLE) >= 1 THEN 0
                     ELSE CAST(round_even(CAST(tout AS DOUBLE) * 86400, 0) AS BIGINT) % 86400 END
            WHEN regexp_full_match(cout, '(\d{1,2}):(\d{2})(:(\d{2}))?') THEN
                CASE WHEN CAST(split_part(cout, ':', 1) AS INT) <= 23 AND CAST(split_part(cout, ':', 2) AS INT) <= 59
                          AND coalesce(try_cast(nullif(split_part(cout, ':', 3), '') AS INT), 0) <= 59
                     THEN CAST(split_part(cout, ':', 1) AS INT) * 3600 + CAST(split_part(cout, ':', 2) AS INT) * 60
                          + coalesce(try_cast(nullif(split_part(cout, ':', 3), '') AS INT), 0) END
            WHEN regexp_full_match(cout, '(\d{1,2}):(\d{2})(:(\d{2}))?\s*[AaPp][Mm]') THEN
                CASE WHEN CAST(regexp_extract(cout, '^(\d{1,2}):(\d{2})', 1) AS INT) BETWEEN 1 AND 12
                          AND CAST(regexp_extract(cout, '^(\d{1,2}):(\d{2})', 2) AS INT) <= 59
                          AND coalesce(try_cast(nullif(regexp_extract(cout, '^\d{1,2}:\d{2}:(\d{2})', 1), '') AS INT), 0) <= 59
                     THEN (CAST(regexp_extract(cout, '^(\d{1,2}):(\d{2})', 1) AS INT) % 12
                           + CASE WHEN upper(regexp_extract(cout, '([AaPp][Mm])$', 1)) = 'PM' THEN 12 ELSE 0 END) * 3600
                          + CAST(regexp_extract(cout, '^(\d{1,2}):(\d{2})', 2) AS INT) * 60
                          + coalesce(try_cast(nullif(regexp_extract(cout, '^\d{1,2}:\d{2}:(\d{2})', 1), '') AS INT), 0) END
        END AS s_out
    FROM clocks
)
SELECT CAST(file_id AS BIGINT) AS file_id,
       CAST(source_row AS INT) AS source_row,
       code AS employee_code,
       name AS employee_name,
       attendance_date,
       week_day,
       CAST(attendance_date AS TIMESTAMP) + to_seconds(s_in) AS time_in,
       CAST(attendance_date AS TIMESTAMP) + to_seconds(s_out) AS time_out,
       remarks,
       department
FROM secs
WHERE code IS NOT NULL AND code <> '' AND attendance_date IS NOT NULL
