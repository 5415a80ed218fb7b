"""Attendance jobs: schedule calendar, shift attendance, minute measures and facts.

Each job takes a session and the folder holding the landed tables. They share
one lazy plan: cleaned DTR rows -> punch instants -> shifts -> measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.operators import absences as absence_ops
from timepay.operators import shifts as shift_ops
from timepay.operators.employees import employee_masterfile
from timepay.operators.periods import with_period
from timepay.operators.schedule import CALENDAR_COLUMNS, conform_schedules, schedule_calendar, schedule_spans
from timepay.operators.staffing import staffing_coverage
from timepay.plans.dtr import raw_logs
from timepay.session import saved, scratch_folder
from timepay.sinks.tables import replace_partitions, with_month
from timepay.sources.tables import read_table, spread_to_expand

YEAR_START = "2026-01-01"
YEAR_END = "2026-12-31"


def schedules_held(spark: SparkSession, base_dir: str) -> DataFrame:
    """The year's schedules in force as runs of days, for jobs that need no row per day."""
    return schedule_spans(read_table(spark, base_dir, "employee_schedules"), read_table(spark, base_dir, "schedules"),
                          YEAR_START, YEAR_END)


def calendar(spark: SparkSession, base_dir: str, date_from: str = YEAR_START,
             date_to: str = YEAR_END) -> DataFrame:
    return schedule_calendar(spread_to_expand(read_table(spark, base_dir, "employee_schedules"), "employee_id"),
                             read_table(spark, base_dir, "schedules"), date_from, date_to)


def shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shift rows with the calendar's break and workday flag."""
    return shift_ops.shift_attendance(raw_logs(spark, base_dir),
                                      read_table(spark, base_dir, "employees"),
                                      schedules_held(spark, base_dir))


def measures(spark: SparkSession, base_dir: str,
             grace: int = shift_ops.DEFAULT_GRACE_MINUTES) -> DataFrame:
    return shift_ops.shift_measures(shifts(spark, base_dir), grace)


def facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily attendance facts with ``worked_minutes`` and ``is_workday`` kept for pay jobs."""
    return shift_ops.attendance_facts(measures(spark, base_dir))


def conform_schedules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_schedules(read_table(spark, base_dir, "schedules"))


def schedule_calendar_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar(spark, base_dir).select(*CALENDAR_COLUMNS)


def shift_attendance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shifts(spark, base_dir).select(*shift_ops.SHIFT_COLUMNS)


def _measure(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return measures(spark, base_dir).select("employee_id", "shift_date", *columns)


def tardiness_minutes_job(spark: SparkSession, base_dir: str,
                          grace: int = shift_ops.DEFAULT_GRACE_MINUTES) -> DataFrame:
    return measures(spark, base_dir, grace).select("employee_id", "shift_date", "tardiness_minutes")


def undertime_minutes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _measure(spark, base_dir, "undertime_minutes")


def worked_minutes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Worked minutes of shifts with at least two punches."""
    return (measures(spark, base_dir).where(F.col("punch_count") >= 2)
            .select("employee_id", "shift_date", "span_minutes", "worked_minutes"))


def overtime_minutes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _measure(spark, base_dir, "overtime_minutes")


def night_diff_minutes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Night minutes of shifts with at least two punches."""
    return (measures(spark, base_dir).where(F.col("punch_count") >= 2)
            .select("employee_id", "shift_date", "night_minutes"))


def attendance_facts_job(spark: SparkSession, base_dir: str,
                         output_path: str | None = None) -> DataFrame:
    """The daily fact table, saved by month to ``output_path`` or a new scratch folder.

    Saving replaces only the months being rebuilt; only those are returned.
    """
    table = saved(facts(spark, base_dir).select(*shift_ops.FACT_COLUMNS), "facts")
    replace_partitions(with_month(table, "attendance_date"),
                       output_path or scratch_folder(spark, "attendance-facts"), ["month"])
    return table


def absences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return absence_ops.absences(
        calendar(spark, base_dir), shifts(spark, base_dir),
        read_table(spark, base_dir, "employees"),
        read_table(spark, base_dir, "employee_changes"),
        read_table(spark, base_dir, "leave_ledger"),
        read_table(spark, base_dir, "holidays"))


def staffing_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employees expected, present and missing per department and clock hour.

    Those are expected who would be absent if nobody came: not on leave, on holidays,
    before they are hired or after they left.
    """
    employees, changes = read_table(spark, base_dir, "employees"), read_table(spark, base_dir, "employee_changes")
    held = schedules_held(spark, base_dir)
    required = absence_ops.before_separation(absence_ops.required_days(
        calendar(spark, base_dir), employees, read_table(spark, base_dir, "leave_ledger"),
        read_table(spark, base_dir, "holidays")), changes)
    attended = shift_ops.shift_attendance(raw_logs(spark, base_dir), employees, held)
    return staffing_coverage(required, held, attended, employee_masterfile(employees, changes))


PERIOD_MEASURES = ["worked_minutes", "tardiness_minutes", "undertime_minutes",
                   "overtime_minutes", "night_diff_minutes"]


def period_attendance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact days and minute totals per employee and payroll period."""
    dated = with_period(facts(spark, base_dir), "attendance_date",
                        read_table(spark, base_dir, "payroll_periods"))
    return dated.groupBy("employee_id", "payroll_period_id").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in PERIOD_MEASURES])
