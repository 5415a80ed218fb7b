"""Shift attendance: punches assigned to the scheduled shift they belong to.

A punch belongs to the calendar shift of its employee with the latest
``shift_start`` whose window ``[shift_start - 4 h, shift_start + 20 h)``
contains it. Log rows meet the schedules once, in an *equi*-join on the employee code: an
employee's few schedules are one list, from which both punches of a row compute theirs.

Skew: a shared guard-pool badge may carry a large share of all rows. The joined side has one
small row per employee. Tasks keep it in a hash table, so log rows need no sorting, and adaptive
execution can split the badge's rows. Spans are combined map-side before the shuffle on
(employee, shift date).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepay.functions.parsing import seconds_between
from timepay.operators.policy import IN_FORCE
from timepay.operators.schedule import SECONDS_PER_DAY, is_weekday

WINDOW_BEFORE_SECONDS = 4 * 3600
WINDOW_AFTER_SECONDS = 20 * 3600
DEFAULT_GRACE_MINUTES = IN_FORCE.grace_minutes
LONG_SPAN_MINUTES = IN_FORCE.long_span_minutes
DEFAULT_BREAK_MINUTES = 60

SHIFT_COLUMNS = [
    "employee_id", "shift_date", "shift_start", "shift_end", "first_in", "last_out",
    "punch_count",
]


# What a shift row takes from the calendar row of its date.
SCHEDULE_COLUMNS = ["shift_start", "shift_end", "break_minutes", "is_workday"]


def _seconds(instant: Column) -> Column:
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), instant)


def calendar_by_employee(calendar: DataFrame) -> DataFrame:
    """One row per employee with ``held``, the list of their schedules.

    ``calendar`` is that of :func:`timepay.operators.schedule.schedule_calendar` or, much
    smaller, the runs of days of ``schedule_spans``, which have a ``last_date``. Instants are
    whole seconds since 1970, as looking up a shift takes a few sums then.
    """
    optional = {c: F.col(c) if c in calendar.columns else F.lit(None).cast(kind)
                for c, kind in {"last_date": "date", "break_minutes": "int", "is_workday": "boolean"}.items()}
    day, start = F.col("calendar_date"), _seconds(F.col("shift_start"))
    more_days = F.coalesce(F.date_diff(optional["last_date"], day), F.lit(0))
    return calendar.groupBy("employee_id").agg(F.collect_list(F.struct(
        start.alias("first"), (start + more_days * SECONDS_PER_DAY).alias("last"),
        (start - F.unix_date(day) * SECONDS_PER_DAY).alias("time_in"),
        (_seconds(F.col("shift_end")) - start).alias("length"),
        optional["break_minutes"].alias("break_minutes"), optional["is_workday"].alias("is_workday"))).alias("held"))


def _latest_shift(start: Callable[[Column], Column]) -> Column:
    """The latest of the shifts that start at ``start`` of an entry of ``held``, where that entry holds then."""
    return F.array_max(F.transform("held", lambda h: F.when(
        (start(h) >= h["first"]) & (start(h) <= h["last"]),
        F.struct(start(h).alias("start"), *[h[c].alias(c) for c in ("time_in", "length", "break_minutes", "is_workday")]))))


def scheduled_on(day: str) -> Column:
    """The shift of the date in column ``day`` by ``held`` (see :func:`calendar_by_employee`); null if it has none."""
    return _latest_shift(lambda h: F.unix_date(day) * SECONDS_PER_DAY + h["time_in"])


def shift_columns(shift: str, day: str) -> dict[str, Column]:
    """:data:`SCHEDULE_COLUMNS` and ``shift_date`` of a shift found in ``held``; without one, the date is ``day``."""
    start, at = F.col(shift)["start"], lambda s: F.timestamp_add("SECOND", s, F.lit("1970-01-01").cast("timestamp_ntz"))
    date = F.date_from_unix_date(F.floor((start - F.col(shift)["time_in"]) / SECONDS_PER_DAY).cast("int"))
    return {
        "shift_date": F.coalesce(date, F.col(day)), "shift_start": at(start), "shift_end": at(start + F.col(shift)["length"]),
        "break_minutes": F.col(shift)["break_minutes"],
        "is_workday": F.coalesce(F.col(shift)["is_workday"], is_weekday(date))}


def punches_by_shift(raw: DataFrame, employees: DataFrame, calendar: DataFrame, *more: str) -> DataFrame:
    """Punches of known employees with the ``shift_date`` that each belongs to and that date's shift.

    Columns ``more`` of the log are kept. A TIME OUT earlier than its own row's TIME IN is an
    overnight punch and moves one day later.
    """
    ids = employees.select(F.col("employee_code"), F.col("id").cast("bigint").alias("employee_id"))
    known = ids.join(calendar_by_employee(calendar), "employee_id", "left").hint("shuffle_hash")
    out_time = F.when(F.col("time_out") < F.col("time_in"),
                      F.timestamp_add("DAY", F.lit(1), F.col("time_out"))
                      ).otherwise(F.col("time_out"))
    rows = raw.select("employee_code", "attendance_date", "time_in", "time_out", *more).join(known, "employee_code")
    punches = rows.select("employee_id", "attendance_date", "held", *more, F.inline(F.array(*[
        F.struct(punch.alias("punch_time"), (_seconds(punch) + WINDOW_BEFORE_SECONDS).alias("reach"))
        for punch in (F.col("time_in"), out_time)]))).where(F.col("punch_time").isNotNull())
    # A window is 24 hours long, so of shifts at the same hour only the last to start within reach can hold the punch.
    open_shift = _latest_shift(lambda h: F.col("reach") - F.pmod(F.col("reach") - h["first"], F.lit(SECONDS_PER_DAY)))
    found = punches.withColumn("shift", F.coalesce(open_shift, scheduled_on("attendance_date")))
    columns = shift_columns("shift", "attendance_date")
    return found.select("employee_id", columns["shift_date"].alias("shift_date"), "punch_time", *more,
                        *[columns[c].alias(c) for c in SCHEDULE_COLUMNS])


def shift_spans(punches: DataFrame, *by: str) -> DataFrame:
    """First and last punch and punch count per employee, shift date and columns ``by``, with the date's shift."""
    return punches.groupBy("employee_id", "shift_date", *by).agg(
        F.min("punch_time").alias("first_in"),
        F.max("punch_time").alias("last_out"),
        F.count(F.lit(1)).alias("punch_count"),
        *[F.max(c).alias(c) for c in SCHEDULE_COLUMNS],
    ).select(*SHIFT_COLUMNS, *SCHEDULE_COLUMNS[2:], *by)


def merged_spans(spans: DataFrame, *by: str) -> DataFrame:
    """Spans of :func:`shift_spans` put together per employee, shift date and columns ``by``."""
    return spans.groupBy("employee_id", "shift_date", *by).agg(
        F.min("first_in").alias("first_in"), F.max("last_out").alias("last_out"),
        F.sum("punch_count").alias("punch_count"), *[F.max(c).alias(c) for c in SCHEDULE_COLUMNS],
    ).select(*SHIFT_COLUMNS, *SCHEDULE_COLUMNS[2:], *by)


def with_schedule(spans: DataFrame, calendar: DataFrame, *by: str) -> DataFrame:
    """Punch spans with what the calendar says of their shift, where it has one."""
    found = (spans.join(calendar_by_employee(calendar), "employee_id", "left")
             .withColumn("shift", scheduled_on("shift_date")))
    columns = shift_columns("shift", "shift_date")
    return found.select(*[columns[c].alias(c) if c in SCHEDULE_COLUMNS else F.col(c)
                          for c in [*SHIFT_COLUMNS, *SCHEDULE_COLUMNS[2:]]], *by)


def shift_attendance(raw: DataFrame, employees: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per employee and shift date with punches, plus the calendar's shift facts.

    Besides :data:`SHIFT_COLUMNS` the result carries ``break_minutes`` and
    ``is_workday`` of the shift date's calendar row (null without one).
    """
    return shift_spans(punches_by_shift(raw, employees, calendar))


def floor_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, floored."""
    return F.floor(seconds_between(start, end) / F.lit(60)).cast("int")


def _scheduled() -> Column:
    return F.col("shift_start").isNotNull() & (F.col("punch_count") >= 2)


def paid_minutes() -> Column:
    """Scheduled shift length less its break."""
    return floor_minutes(F.col("shift_start"), F.col("shift_end")) - F.col("break_minutes")


def tardiness(grace: int | Column = DEFAULT_GRACE_MINUTES) -> Column:
    """Late minutes beyond the grace period, counted in full, capped at paid minutes."""
    late = F.greatest(floor_minutes(F.col("shift_start"), F.col("first_in")), F.lit(0))
    counted = F.when(late <= grace, F.lit(0)).otherwise(F.least(late, paid_minutes()))
    return F.when(_scheduled(), counted).cast("int")


def undertime() -> Column:
    """Minutes left before shift end, capped so ``tardiness_minutes`` plus undertime fits the paid minutes."""
    early = F.greatest(floor_minutes(F.col("last_out"), F.col("shift_end")), F.lit(0))
    capped = F.least(early, paid_minutes() - F.col("tardiness_minutes"))
    return F.when(_scheduled(), capped).cast("int")


def span_minutes() -> Column:
    return F.when(F.col("punch_count") >= 2,
                  floor_minutes(F.col("first_in"), F.col("last_out")))


def worked(long_span: int | Column = LONG_SPAN_MINUTES) -> Column:
    """``span_minutes`` less the day's break (60 without a schedule) when they exceed ``long_span``."""
    span = F.col("span_minutes")
    brk = F.coalesce(F.col("break_minutes"), F.lit(DEFAULT_BREAK_MINUTES))
    return F.when(span > long_span, span - brk).otherwise(span).cast("int")


def overtime() -> Column:
    """Minutes after the later of shift end and first in on workdays; all ``worked_minutes`` on rest days."""
    after_end = F.greatest(
        floor_minutes(F.greatest(F.col("shift_end"), F.col("first_in")), F.col("last_out")),
        F.lit(0))
    value = F.when(F.col("is_workday"), after_end).otherwise(F.col("worked_minutes"))
    return F.when(_scheduled(), value).cast("int")


def _night_seconds_before(ts: Column) -> Column:
    """Seconds of 22:00-06:00 time between a fixed origin (a midnight) and ``ts``."""
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    total = seconds_between(origin, ts)
    days = F.floor(total / F.lit(86400))
    second_of_day = total - days * 86400
    return (days * (8 * 3600) + F.least(second_of_day, F.lit(6 * 3600))
            + F.greatest(second_of_day - F.lit(22 * 3600), F.lit(0)))


def night_minutes() -> Column:
    """Floored minutes of ``[first_in, last_out)`` inside any 22:00-06:00 window, breaks not deducted.

    A closed form (night seconds before last_out less those before first_in)
    replaces any per-day expansion.
    """
    secs = F.greatest(_night_seconds_before(F.col("last_out"))
                      - _night_seconds_before(F.col("first_in")), F.lit(0))
    return F.when(F.col("punch_count") >= 2, F.floor(secs / F.lit(60))).cast("int")


def shift_measures(shifts: DataFrame, grace: int | Column = DEFAULT_GRACE_MINUTES,
                   long_span: int | Column = LONG_SPAN_MINUTES) -> DataFrame:
    """All per-shift minute measures beside the shift row (nulls where a measure does not apply).

    Measures that others build on are columns first. This computes them once, and keeps the
    generated code small: the JVM compiles no method of over 8,000 bytes, and interprets it instead.
    """
    return shifts.withColumns({
        "tardiness_minutes": tardiness(grace),
        "span_minutes": span_minutes().cast("int"),
    }).withColumns({
        "undertime_minutes": undertime(),
        "worked_minutes": worked(long_span),
        "night_minutes": night_minutes(),
    }).withColumn("overtime_minutes", overtime())


FACT_COLUMNS = [
    "employee_id", "attendance_date", "first_in", "last_out", "tardiness_minutes",
    "undertime_minutes", "overtime_minutes", "night_diff_minutes",
]


def attendance_facts(measures: DataFrame, *more: str) -> DataFrame:
    """The daily fact table: one row per shift, absent measures as 0, with columns ``more``.

    Beyond :data:`FACT_COLUMNS` it keeps ``worked_minutes`` and ``is_workday``
    for the pay jobs; the saved table selects the declared columns.
    """
    zero = {c: F.coalesce(F.col(src), F.lit(0)).cast("int") for c, src in {
        "tardiness_minutes": "tardiness_minutes", "undertime_minutes": "undertime_minutes",
        "overtime_minutes": "overtime_minutes", "night_diff_minutes": "night_minutes"}.items()}
    return measures.select(
        "employee_id", F.col("shift_date").alias("attendance_date"), "first_in", "last_out",
        *[v.alias(k) for k, v in zero.items()], "worked_minutes", "is_workday", *more)
