"""Lossless audit of imported DTR rows, with the reason cleaning rejects a row.

Only each source file's current import counts: among ``dtr_files`` rows
sharing a ``source_file`` text, the latest ``landed_at`` wins, ties to the
higher file_id. The choice is one ``max(struct)`` per source file over the
file table (one row per file), then a semi-join keeps that import's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepay.operators.cleaning import typed_sheet_rows
from timepay.sources.dtr import accepted_sheet_rows

AUDIT_COLUMNS = [
    "file_id", "source_file", "source_row", "cells", "employee_code", "attendance_date",
    "time_in", "time_out", "reason",
]


def current_imports(files: DataFrame) -> DataFrame:
    """The ``dtr_files`` rows that are the latest import of their source file."""
    latest = files.groupBy("source_file").agg(
        F.max(F.struct("landed_at", F.col("file_id").cast("bigint").alias("file_id")))
        .alias("w")).select(F.col("w.file_id").alias("file_id"))
    return files.join(latest, "file_id", "left_semi")


def audit_log(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every sheet row of each current import with parsed values and a rejection reason.

    Rows of files missing a required column keep what their present headers
    allow to parse.
    """
    sheet = accepted_sheet_rows(current_imports(files), rows, accepted_only=False)
    typed = typed_sheet_rows(sheet)
    code = F.col("employee_code")
    reason = (F.when(~F.col("accepted"), F.lit("MISSING_COLUMNS"))
              .when(code.isNull() | (code == ""), F.lit("NO_CODE"))
              .when(F.col("attendance_date").isNull(), F.lit("BAD_DATE")))
    return typed.select(*AUDIT_COLUMNS[:-1], reason.alias("reason"))
