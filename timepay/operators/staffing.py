"""Staffing: who was expected on shift and who was there, hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepay.functions.parsing import seconds_between, strip_text
from timepay.operators.shifts import calendar_by_employee, scheduled_on, shift_columns

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24


def _origin() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def clock_hours(start: Column, end: Column) -> Column:
    """Every clock hour that shares time with ``[start, end)``: for each ``day`` since 1970 its ``hours`` as bits.

    A span without length lies in the hour that holds it.
    """
    first = F.floor(seconds_between(_origin(), start) / SECONDS_PER_HOUR)
    last = F.greatest(first, F.ceil(seconds_between(_origin(), end) / SECONDS_PER_HOUR) - 1)

    def hours_of(day: Column) -> Column:
        low = F.greatest(first - day * HOURS_PER_DAY, F.lit(0)).cast("int")
        high = F.least(last - day * HOURS_PER_DAY, F.lit(HOURS_PER_DAY - 1)).cast("int")
        return F.struct(day.alias("day"), (_bit(high + 1) - _bit(low)).alias("hours"))

    return F.transform(F.sequence(F.floor(first / HOURS_PER_DAY), F.floor(last / HOURS_PER_DAY)), hours_of)


def _bit(hour: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), hour)


def staffing_coverage(required: DataFrame, calendar: DataFrame, shifts: DataFrame,
                      masterfile: DataFrame) -> DataFrame:
    """Employees expected, present and missing per department and ``hour_start``.

    ``required`` holds the (employee_id, day) on which somebody has to come. ``calendar`` may
    hold runs of days, as for :func:`timepay.operators.shifts.calendar_by_employee`. An employee
    counts once in an hour, also where two of their shifts meet in it. Departments differing
    only in case or outer white space are one; null and blank are one null department.

    An employee's day is one row with its hours as bits. Days that look alike are counted
    before they are taken apart into hours.
    """
    none = F.lit(0)
    due = required.join(calendar_by_employee(calendar), "employee_id").withColumn("shift", scheduled_on("day"))
    shift = shift_columns("shift", "day")
    expected = due.where("shift is not null").select("employee_id", F.inline(clock_hours(
        shift["shift_start"], shift["shift_end"]))).select("*", none.alias("there"))
    present = shifts.select("employee_id", F.inline(clock_hours(F.col("first_in"), F.col("last_out")))).select(
        "employee_id", "day", none.alias("hours"), F.col("hours").alias("there"))
    days = expected.union(present).groupBy("employee_id", "day").agg(
        F.bit_or("hours").alias("due"), F.bit_or("there").alias("there"))
    departments = masterfile.select(
        F.col("id").alias("employee_id"),
        F.nullif(F.upper(strip_text(F.col("department"))), F.lit("")).alias("department")).distinct()
    alike = days.join(departments, "employee_id").groupBy("department", "day", "due", "there").agg(F.count("*").alias("n"))
    hours = alike.select("*", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))).alias("hour"))
    is_due, is_there = (F.col(c).bitwiseAND(_bit(F.col("hour"))) != 0 for c in ("due", "there"))
    count = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    return hours.where(is_due | is_there).groupBy("department", "day", "hour").agg(
        count(is_due).alias("expected"), count(is_there).alias("present"),
        count(is_due & ~is_there).alias("missing")).select(
        "department", F.timestamp_add("HOUR", F.col("day") * HOURS_PER_DAY + F.col("hour"), _origin()).alias("hour_start"),
        "expected", "present", "missing")
