"""Cleaning of DTR sheet rows into typed raw logs.

A sheet row is validated, stripped and parsed in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepay.functions.parsing import at_seconds, parse_date_text, punch_seconds, strip_text
from timepay.sources.dtr import accepted_sheet_rows

RAW_LOG_COLUMNS = [
    "file_id", "source_row", "employee_code", "employee_name", "attendance_date",
    "week_day", "time_in", "time_out", "remarks", "department",
]


def typed_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """Add typed columns to the rows of :func:`accepted_sheet_rows` without dropping any.

    Adds ``employee_code``, ``employee_name`` (stripped, case kept),
    ``attendance_date`` (null when unparseable), ``week_day``, ``remarks``,
    ``department`` (stripped) and the punch timestamps ``time_in`` and
    ``time_out`` placed on the row's date.
    """
    # Cells are parsed in one projection, so that they go to Python and back once.
    typed = sheet_rows.withColumns({
        "employee_code": strip_text(F.col("code_text")),
        "attendance_date": parse_date_text(F.col("date_text")),
        "_in_seconds": punch_seconds(F.col("time_in_text")),
        "_out_seconds": punch_seconds(F.col("time_out_text")),
        "employee_name": strip_text(F.col("name_text")),
        "week_day": strip_text(F.col("week_day_text")),
        "remarks": strip_text(F.col("remarks_text")),
        "department": strip_text(F.col("department_text")),
    })
    return typed.withColumns({
        "time_in": at_seconds(F.col("attendance_date"), F.col("_in_seconds")),
        "time_out": at_seconds(F.col("attendance_date"), F.col("_out_seconds")),
    }).drop("_in_seconds", "_out_seconds")


def is_kept(code: str = "employee_code", day: str = "attendance_date"):
    """Rows cleaning keeps: a non-empty code and a parseable date."""
    return F.col(code).isNotNull() & (F.col(code) != "") & F.col(day).isNotNull()


def clean_raw_logs(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Typed DTR rows of accepted files; rows without a code or a valid date are dropped.

    Repeated rows and re-uploaded files all stay: one output row per kept
    input row.
    """
    typed = typed_sheet_rows(accepted_sheet_rows(files, rows))
    return typed.where(is_kept()).select(*RAW_LOG_COLUMNS)


def parse_punch_times(files: DataFrame, rows: DataFrame) -> DataFrame:
    """The TIME IN / TIME OUT texts of each kept row beside their parsed timestamps."""
    typed = typed_sheet_rows(accepted_sheet_rows(files, rows))
    return typed.where(is_kept()).select(
        "file_id", "source_row", "time_in_text", "time_in", "time_out_text", "time_out")
