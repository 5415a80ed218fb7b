"""Schedule calendar, shift assignment and minute measures on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from timepay.operators import shifts as S
from timepay.operators.schedule import schedule_calendar
from timepay.operators.employees import overlapping_assignments

D = dt.date
T = dt.datetime

SCHEDULES = [
    # id, name, time_in, time_out, break_minutes, is_shifting
    (1, "Day 08-17", 8 * 3600, 17 * 3600, 60, False),
    (2, "Night 22-07", 22 * 3600, 7 * 3600, None, None),
    (3, "Night 22-06", 22 * 3600, 6 * 3600, 60, True),
    (4, "Evening 20-06", 20 * 3600, 6 * 3600, 0, True),
]
SCHED_SCHEMA = ("id bigint, schedule_name string, time_in int, time_out int, "
                "break_minutes int, is_shifting boolean")
ASSIGN_SCHEMA = "id bigint, employee_id bigint, schedule_id bigint, effective_date date, end_date date"
RAW_SCHEMA = ("employee_code string, attendance_date date, time_in timestamp_ntz, "
              "time_out timestamp_ntz")


@pytest.fixture(scope="module")
def schedules(spark):
    return spark.createDataFrame(SCHEDULES, SCHED_SCHEMA)


def test_calendar_resolves_overlaps_and_ignores_bad_rows(spark, schedules):
    assignments = spark.createDataFrame([
        (10, 1, 1, D(2026, 3, 1), None),            # open-ended day shift
        (11, 1, 2, D(2026, 3, 4), D(2026, 3, 5)),   # later start wins on its days
        (12, 1, 99, D(2026, 3, 6), None),           # unknown schedule covers nothing
        (13, 2, 1, D(2026, 3, 9), D(2026, 3, 2)),   # ends before it starts
        (14, 1, 3, D(2026, 3, 4), D(2026, 3, 4)),   # same start, higher id wins
    ], ASSIGN_SCHEMA)
    cal = schedule_calendar(assignments, schedules, "2026-03-01", "2026-03-07")
    rows = {(r.employee_id, r.calendar_date): r for r in cal.collect()}
    assert sorted(rows) == [(1, D(2026, 3, d)) for d in range(1, 8)]
    assert rows[(1, D(2026, 3, 4))].schedule_id == 3
    assert rows[(1, D(2026, 3, 5))].schedule_id == 2
    night = rows[(1, D(2026, 3, 5))]
    assert night.shift_start == T(2026, 3, 5, 22) and night.shift_end == T(2026, 3, 6, 7)
    assert night.break_minutes == 60 and night.is_shifting is False
    assert rows[(1, D(2026, 3, 6))].schedule_id == 1
    assert rows[(1, D(2026, 3, 2))].is_workday and not rows[(1, D(2026, 3, 1))].is_workday


def _measures(spark, schedules, schedule_id, punches, day=D(2026, 3, 2)):
    """Measures of one employee on ``day`` (a Monday) under one schedule."""
    assignments = spark.createDataFrame([(1, 7, schedule_id, D(2026, 1, 1), None)], ASSIGN_SCHEMA)
    cal = schedule_calendar(assignments, schedules)
    employees = spark.createDataFrame([(7, "00000007")], "id bigint, employee_code string")
    raw = spark.createDataFrame(punches, RAW_SCHEMA)
    shifts = S.shift_attendance(raw, employees, cal)
    return {r.shift_date: r for r in S.shift_measures(shifts).collect()}


def test_grace_period(spark, schedules):
    on_time = _measures(spark, schedules, 1, [
        ("00000007", D(2026, 3, 2), T(2026, 3, 2, 8, 10, 59), T(2026, 3, 2, 17, 0))])
    late = _measures(spark, schedules, 1, [
        ("00000007", D(2026, 3, 2), T(2026, 3, 2, 8, 11), T(2026, 3, 2, 17, 0))])
    assert on_time[D(2026, 3, 2)].tardiness_minutes == 0
    assert late[D(2026, 3, 2)].tardiness_minutes == 11


def test_night_shift_split_over_two_rows(spark, schedules):
    got = _measures(spark, schedules, 2, [
        ("00000007", D(2026, 3, 2), T(2026, 3, 2, 22, 0), None),
        ("00000007", D(2026, 3, 3), None, T(2026, 3, 3, 6, 0)),
    ])
    row = got[D(2026, 3, 2)]
    assert list(got) == [D(2026, 3, 2)]
    assert row.punch_count == 2 and row.undertime_minutes == 60
    assert row.span_minutes == 540 - 60 and row.worked_minutes == 420
    assert row.night_minutes == 480


def test_overnight_out_on_same_row_moves_to_next_day(spark, schedules):
    got = _measures(spark, schedules, 3, [
        ("00000007", D(2026, 3, 2), T(2026, 3, 2, 22, 0), T(2026, 3, 2, 6, 0))])
    row = got[D(2026, 3, 2)]
    assert row.last_out == T(2026, 3, 3, 6, 0)
    assert (row.span_minutes, row.worked_minutes, row.night_minutes) == (480, 420, 480)
    assert row.undertime_minutes == 0 and row.overtime_minutes == 0


def test_evening_night_minutes_and_short_span(spark, schedules):
    got = _measures(spark, schedules, 4, [
        ("00000007", D(2026, 3, 2), T(2026, 3, 2, 20, 0), T(2026, 3, 2, 23, 30))])
    row = got[D(2026, 3, 2)]
    assert row.night_minutes == 90 and row.worked_minutes == 210


def test_single_punch_and_unscheduled_days(spark, schedules):
    got = _measures(spark, schedules, 1, [
        ("00000007", D(2026, 3, 2), T(2026, 3, 2, 8, 30), None),
        ("00000007", D(2025, 12, 30), T(2025, 12, 30, 9, 0), T(2025, 12, 30, 18, 0)),
        ("7", D(2026, 3, 2), T(2026, 3, 2, 9, 0), None),  # code without leading zeros: unknown
    ])
    one = got[D(2026, 3, 2)]
    assert one.punch_count == 1 and one.tardiness_minutes is None and one.worked_minutes is None
    free = got[D(2025, 12, 30)]
    assert free.shift_start is None and free.tardiness_minutes is None
    assert free.worked_minutes == 540 - 60 and free.overtime_minutes is None


def test_rest_day_overtime_is_all_worked(spark, schedules):
    got = _measures(spark, schedules, 1, [
        ("00000007", D(2026, 3, 7), T(2026, 3, 7, 8, 0), T(2026, 3, 7, 12, 0)),
        ("00000007", D(2026, 3, 7), T(2026, 3, 7, 8, 0), T(2026, 3, 7, 12, 0)),  # repeated line
    ], day=D(2026, 3, 7))
    row = got[D(2026, 3, 7)]
    assert row.punch_count == 4 and row.overtime_minutes == 240


def test_undertime_capped_with_tardiness(spark, schedules):
    got = _measures(spark, schedules, 1, [
        ("00000007", D(2026, 3, 2), T(2026, 3, 2, 16, 0), T(2026, 3, 2, 16, 30))])
    row = got[D(2026, 3, 2)]
    assert row.tardiness_minutes == 480 and row.undertime_minutes == 0


def _brute_overlaps(rows):
    hits = set()
    for a in rows:
        for b in rows:
            if a is b or a[1] != b[1]:
                continue
            a_end = a[4] or D(9999, 12, 31)
            b_end = b[4] or D(9999, 12, 31)
            if a_end < a[3] or b_end < b[3]:
                continue
            if a[3] <= b_end and b[3] <= a_end:
                hits.add(a[0])
    return hits


def test_overlaps_match_pairwise_check(spark):
    rows = [
        (1, 1, 1, D(2026, 1, 1), D(2026, 1, 31)),
        (2, 1, 1, D(2026, 1, 31), None),
        (3, 1, 1, D(2026, 3, 1), D(2026, 3, 5)),
        (4, 2, 1, D(2026, 1, 1), D(2026, 1, 10)),
        (5, 2, 1, D(2026, 1, 11), D(2026, 1, 20)),
        (6, 2, 1, D(2026, 1, 5), D(2026, 1, 1)),   # inverted: holds no day
        (7, 3, 1, D(2026, 1, 1), None),
        (8, 3, 1, D(2026, 1, 1), D(2026, 1, 1)),
        (9, 4, 1, D(2026, 1, 1), D(2026, 12, 31)),
        (10, 4, 1, D(2026, 2, 1), D(2026, 2, 2)),
        (11, 4, 1, D(2026, 3, 1), D(2026, 3, 2)),
    ]
    got = {r.row_id for r in overlapping_assignments(
        spark.createDataFrame(rows, ASSIGN_SCHEMA)).collect()}
    assert got == _brute_overlaps(rows)
