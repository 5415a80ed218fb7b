"""DTR jobs over landed tables: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. They read only the columns and
tables they need; everything downstream of the scan is one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.functions.ordering import with_row_number
from timepay.operators import attendance, metrics
from timepay.operators.cleaning import clean_raw_logs, parse_punch_times
from timepay.operators.audit import AUDIT_COLUMNS, audit_log
from timepay.operators.uploads import duplicate_uploads
from timepay.sinks.exports import (PUNCH_HEADERS, RAW_HEADERS, SUMMARY_HEADERS, punch_log_text,
                                   raw_log_text, with_headers, write_csv)
from timepay.sinks.tables import replace_partitions
from timepay.session import saved, scratch_folder
from timepay.sources.dtr import validate_files
from timepay.sources.tables import read_table, spread


def landed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The ``dtr_files`` and ``dtr_rows`` tables under ``base_dir``."""
    return (read_table(spark, base_dir, "dtr_files"),
            spread(read_table(spark, base_dir, "dtr_rows"), "file_id", "source_row"))


def raw_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_raw_logs(*landed(spark, base_dir))


def summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return attendance.attendance_summary(raw_logs(spark, base_dir))


def file_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_files(read_table(spark, base_dir, "dtr_files"))


def duplicate_uploads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files uploaded again, each with the file that it repeats."""
    return duplicate_uploads(*landed(spark, base_dir))


def clean_raw_logs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_logs(spark, base_dir)


def parse_punch_times_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_punch_times(*landed(spark, base_dir))


def punch_logs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return attendance.punch_logs(raw_logs(spark, base_dir))


def attendance_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary(spark, base_dir)


def directional_in_out_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return attendance.directional_in_out(raw_logs(spark, base_dir))


def classify_punches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return attendance.classify_punches(attendance.punch_logs(raw_logs(spark, base_dir)))


def first_in_last_out_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return attendance.first_in_last_out(attendance.punch_logs(raw_logs(spark, base_dir)))


def raw_row_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return attendance.raw_row_counts(raw_logs(spark, base_dir))


def run_statistics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.run_statistics(raw_logs(spark, base_dir))


def distinct_employees_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.distinct_employees(summary(spark, base_dir))


def total_tracked_hours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.total_tracked_hours(summary(spark, base_dir))


def daily_log_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.daily_log_counts(summary(spark, base_dir))


def daily_tracked_hours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.daily_tracked_hours(summary(spark, base_dir))


def ordered_outputs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary numbered in export order: code as text, date, then name (nulls first)."""
    rows = summary(spark, base_dir).select(
        "employee_code", "employee_name", "attendance_date", "first_in_time",
        "last_out_time", "duration_minutes")
    order = [F.col("employee_code").asc(), F.col("attendance_date").asc(),
             F.col("employee_name").asc_nulls_first()]
    numbered = with_row_number(rows, order)
    return numbered.select("row_number", *[c for c in rows.columns])


def raw_log_export_job(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """The raw log in export order, also written as CSV to ``output_path`` or a new scratch folder.

    The cleaned log is saved first: sorting reads its input twice, and both results are sorted.
    """
    export = raw_log_text(saved(raw_logs(spark, base_dir), "cleaned-log"))
    write_csv(with_headers(export, RAW_HEADERS), output_path or scratch_folder(spark, "raw-log"))
    return export


def biometric_audit_log_job(spark: SparkSession, base_dir: str,
                            output_path: str | None = None) -> DataFrame:
    """Audit of every current import's rows, saved by source file to ``output_path`` or a scratch folder.

    The partition key is a hash of the source file name, so writing a
    re-imported file replaces the partition holding its earlier import.
    """
    audit = audit_log(*landed(spark, base_dir))
    keyed = audit.withColumn("source_key", F.xxhash64("source_file"))
    replace_partitions(keyed, output_path or scratch_folder(spark, "audit-log"), ["source_key"])
    return audit.select(*AUDIT_COLUMNS)


def batch_import(spark: SparkSession, base_dir: str, output_dir: str
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The whole DTR run: validate, clean, reshape, summarize and export.

    Returns the daily summary, the rejected files with their missing columns and the
    run's counts. All three and the raw and punch logs are written under ``output_dir``,
    replacing earlier contents. The cleaned log is saved once and read for each.
    """
    files, rows = landed(spark, base_dir)
    raw = saved(clean_raw_logs(files, rows), "cleaned-log")
    day_summary = attendance.attendance_summary(raw)
    rejected = validate_files(files).where(~F.col("accepted")).select(
        "file_id", "source_file", F.array_join("missing_columns", ",").alias("missing_columns"))
    counts = metrics.run_statistics(raw)
    base = output_dir.rstrip("/")
    write_csv(with_headers(raw_log_text(raw), RAW_HEADERS), f"{base}/raw_logs")
    write_csv(with_headers(punch_log_text(attendance.punch_logs(raw)), PUNCH_HEADERS), f"{base}/punch_logs")
    write_csv(with_headers(day_summary.orderBy("employee_code", "attendance_date", "employee_name"),
                           SUMMARY_HEADERS), f"{base}/summary")
    write_csv(rejected, f"{base}/rejected_files")
    write_csv(counts, f"{base}/run_statistics")
    return day_summary, rejected, counts


def dtr_batch_import_job(spark: SparkSession, base_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    return batch_import(spark, base_dir, output_dir or scratch_folder(spark, "dtr-run"))[0]
