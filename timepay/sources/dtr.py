"""DTR landing tables: header validation and cell extraction.

A landed workbook arrives as one ``dtr_files`` row (its header row as typed)
and many ``dtr_rows`` rows (each sheet row as an array of cell texts, cell i
under header i). Header positions differ per file, so every file is reduced to
a small *layout* row holding the 1-based position of each known column; rows
then pick their cells by position after one equi-join on ``file_id``.

The layout has one row per file, far fewer than sheet rows. The join is left
to adaptive execution: it broadcasts the layout while it is small and falls
back to a shuffle join on ``file_id`` when the file count grows past the
broadcast threshold, so no size is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepay.functions.parsing import normalize_header

# Columns every DTR sheet must carry, in the order a rejection names them.
REQUIRED_COLUMNS = ["EMPLOYEE CODE", "EMPLOYEE NAME", "DATE", "TIME IN", "TIME OUT"]
# Columns used when present.
OPTIONAL_COLUMNS = ["WEEK DAY", "REMARKS", "DEPARTMENT"]

# Layout column holding the position of each known header.
POSITION_COLUMNS = {
    "EMPLOYEE CODE": "pos_code",
    "EMPLOYEE NAME": "pos_name",
    "DATE": "pos_date",
    "TIME IN": "pos_time_in",
    "TIME OUT": "pos_time_out",
    "WEEK DAY": "pos_week_day",
    "REMARKS": "pos_remarks",
    "DEPARTMENT": "pos_department",
}


def normalized_headers(header_cells: Column) -> Column:
    return F.transform(header_cells, normalize_header)


def validate_files(files: DataFrame) -> DataFrame:
    """One row per landed file: whether its header row carries every required column.

    Headers are compared after stripping surrounding white space and
    upper-casing; inner spaces count, so a misspelt ``TIMEOUT`` does not
    satisfy ``TIME OUT``. Extra headers never cause a rejection.
    """
    headers = normalized_headers(F.col("header_cells"))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.filter(required, lambda name: ~F.array_contains(headers, name))
    return files.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("source_file"),
        (F.size(missing) == 0).alias("accepted"),
        missing.alias("missing_columns"),
    )


def file_layouts(files: DataFrame, accepted_only: bool = True) -> DataFrame:
    """Positions of the known headers in each *accepted* file (every file if not ``accepted_only``).

    A header named twice resolves to its first occurrence; an absent optional
    header gives a null position.
    """
    headers = normalized_headers(F.col("header_cells"))
    required_ok = F.forall(
        F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]),
        lambda name: F.array_contains(headers, name),
    )
    positions = [
        F.nullif(F.array_position(headers, F.lit(name)), F.lit(0)).cast("int").alias(col)
        for name, col in POSITION_COLUMNS.items()
    ]
    return ((files.where(required_ok) if accepted_only else files)
            .select(F.col("file_id").cast("bigint").alias("file_id"), F.col("source_file"),
                    required_ok.alias("accepted"), *positions))


def cell(position: str) -> Column:
    """The text of the cell at a layout position; null when the row is shorter."""
    return F.try_element_at(F.col("cells"), F.col(position))


def accepted_sheet_rows(files: DataFrame, rows: DataFrame, accepted_only: bool = True
                        ) -> DataFrame:
    """Sheet rows of accepted files with their known cells as named text columns.

    Output: ``file_id, source_file, source_row, cells, accepted`` and one raw-text column per
    known header (``code_text, name_text, date_text, week_day_text,
    time_in_text, time_out_text, remarks_text, department_text``).
    """
    layout = file_layouts(files, accepted_only)
    joined = rows.select("file_id", "source_row", "cells").join(layout, "file_id")
    return joined.select(
        F.col("file_id"),
        F.col("source_file"),
        F.col("source_row").cast("int").alias("source_row"),
        F.col("cells"),
        F.col("accepted"),
        cell("pos_code").alias("code_text"),
        cell("pos_name").alias("name_text"),
        cell("pos_date").alias("date_text"),
        cell("pos_week_day").alias("week_day_text"),
        cell("pos_time_in").alias("time_in_text"),
        cell("pos_time_out").alias("time_out_text"),
        cell("pos_remarks").alias("remarks_text"),
        cell("pos_department").alias("department_text"),
    )
