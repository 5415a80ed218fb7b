"""Work schedules: the conformed schedule table and the per-day schedule calendar.

The calendar holds one row per employee and calendar day covered by an
assignment. Only assignments are shuffled, by employee: an employee has few of them, which
become runs of days without overlap. Jobs that only look days up take these runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepay.functions.parsing import at_seconds, seconds_between

DEFAULT_BREAK_MINUTES = 60
SECONDS_PER_DAY = 86400

CALENDAR_COLUMNS = [
    "employee_id", "calendar_date", "schedule_id", "shift_start", "shift_end",
    "break_minutes", "is_shifting", "is_workday",
]


def conform_schedules(schedules: DataFrame) -> DataFrame:
    """Schedules cast to their declared types, break 60 and shifting false where unset."""
    return schedules.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("schedule_name").cast("string").alias("schedule_name"),
        F.col("time_in").cast("int").alias("time_in"),
        F.col("time_out").cast("int").alias("time_out"),
        F.coalesce(F.col("break_minutes").cast("int"), F.lit(DEFAULT_BREAK_MINUTES))
        .alias("break_minutes"),
        F.coalesce(F.col("is_shifting").cast("boolean"), F.lit(False)).alias("is_shifting"),
    )


def is_weekday(day: Column) -> Column:
    """Monday to Friday (``dayofweek`` counts Sunday as 1)."""
    return F.dayofweek(day).between(2, 6)


def shift_bounds(day: Column, time_in: Column, time_out: Column) -> tuple[Column, Column]:
    """Start and end instants of a shift on ``day``; an end at or before the start is next day."""
    end_offset = time_out + F.when(time_out <= time_in, F.lit(SECONDS_PER_DAY)).otherwise(0)
    return at_seconds(day, time_in), at_seconds(day, end_offset)


def schedule_spans(assignments: DataFrame, schedules: DataFrame,
                   date_from: dt.date | str = "2026-01-01",
                   date_to: dt.date | str = "2026-12-31") -> DataFrame:
    """The schedules in force per employee in ``[date_from, date_to]``, as runs of days that share none.

    A row holds for every day from ``calendar_date`` to ``last_date``, with ``shift_start`` and
    ``shift_end`` of the first of them. There are about as many rows as assignments.

    An assignment covers ``effective_date..end_date`` (null end: open). Rows
    naming an unknown schedule or ending before they start cover nothing.
    Where assignments overlap, the latest effective_date wins, then the
    highest assignment id.
    """
    lo, hi = F.lit(date_from).cast("date"), F.lit(date_to).cast("date")
    sched = conform_schedules(schedules).withColumnRenamed("id", "schedule_id")
    covering = (assignments.select("id", "employee_id", "schedule_id", "effective_date", "end_date")
                .join(sched, "schedule_id")
                .where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("effective_date"))))
    first = F.greatest(F.col("effective_date"), lo)
    last = F.least(F.coalesce(F.col("end_date"), hi), hi)
    held = covering.where(first <= last).select(
        F.col("employee_id").cast("bigint").alias("employee_id"), first.alias("first"), last.alias("last"),
        F.struct(
            F.col("effective_date"), F.col("id"), F.col("schedule_id"), F.col("time_in"),
            F.col("time_out"), F.col("break_minutes"), F.col("is_shifting"),
        ).alias("a"),
    ).groupBy("employee_id").agg(F.collect_list(F.struct("first", "last", "a")).alias("held"))
    # What is in force changes only where an assignment starts or has ended.
    turns = F.array_sort(F.array_distinct(F.flatten(F.transform(
        "held", lambda h: F.array(h["first"], F.date_add(h["last"], 1))))))

    def in_force(day: Column) -> Column:
        return F.array_max(F.transform(
            F.filter("held", lambda h: day.between(h["first"], h["last"])), lambda h: h["a"]))

    runs = held.withColumn("turns", turns).select("employee_id", F.inline(F.transform(
        "turns", lambda day, i: F.struct(day.alias("calendar_date"), F.date_sub(F.get("turns", i + 1), 1).alias("last_date"),
                                         in_force(day).alias("a"))))).where(F.col("a").isNotNull())
    start, end = shift_bounds(F.col("calendar_date"), F.col("a.time_in"), F.col("a.time_out"))
    return runs.select(
        "employee_id", "calendar_date", "last_date",
        F.col("a.schedule_id").cast("bigint").alias("schedule_id"),
        start.alias("shift_start"), end.alias("shift_end"),
        F.col("a.break_minutes").alias("break_minutes"),
        F.col("a.is_shifting").alias("is_shifting"))


def span_days(spans: DataFrame) -> DataFrame:
    """The calendar of :func:`schedule_spans`: one row per employee and day."""
    bounds = {c: seconds_between(F.col("calendar_date").cast("timestamp_ntz"), F.col(c)) for c in ("shift_start", "shift_end")}
    days = spans.select("employee_id", "schedule_id", "break_minutes", "is_shifting",
                        *[seconds.alias(c) for c, seconds in bounds.items()],
                        F.explode(F.sequence("calendar_date", "last_date")).alias("calendar_date"))
    return days.withColumns({c: at_seconds(F.col("calendar_date"), F.col(c)) for c in bounds}).withColumn(
        "is_workday", is_weekday(F.col("calendar_date"))).select(*CALENDAR_COLUMNS)


def schedule_calendar(assignments: DataFrame, schedules: DataFrame,
                      date_from: dt.date | str = "2026-01-01",
                      date_to: dt.date | str = "2026-12-31") -> DataFrame:
    """The schedule in force per employee and day of ``[date_from, date_to]``; see :func:`schedule_spans`."""
    return span_days(schedule_spans(assignments, schedules, date_from, date_to))
