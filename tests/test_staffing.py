"""Staffing by hour on hand-built shifts."""

from __future__ import annotations

import datetime as dt

from timepay.operators.staffing import staffing_coverage

D, T = dt.date, dt.datetime
SHIFTS = "employee_id bigint, shift_date date, first_in timestamp_ntz, last_out timestamp_ntz"


def _coverage(spark, required, shifts, departments=((1, "Ops"), (2, " ops\t"), (3, " "), (4, None))):
    calendar = spark.createDataFrame(
        [(e, D(2026, 3, d), T(2026, 3, d, 8), T(2026, 3, d, 17)) for e in (1, 2, 3) for d in (2, 3)]
        + [(4, D(2026, 3, d), T(2026, 3, d, 22, 30), T(2026, 3, d + 1, 6)) for d in (2, 3)],
        "employee_id bigint, calendar_date date, shift_start timestamp_ntz, shift_end timestamp_ntz")
    rows = staffing_coverage(spark.createDataFrame(required, "employee_id bigint, day date"), calendar,
                             spark.createDataFrame(shifts, SHIFTS),
                             spark.createDataFrame(list(departments), "id bigint, department string")).collect()
    assert len({(r.department, r.hour_start) for r in rows}) == len(rows)
    return {(r.department, r.hour_start): (r.expected, r.present, r.missing) for r in rows}


def test_late_arrival_is_missing_only_in_full_hours(spark):
    day = D(2026, 3, 2)
    got = _coverage(spark, [(1, day)], [(1, day, T(2026, 3, 2, 9, 10), T(2026, 3, 2, 17))])
    assert got == {("OPS", T(2026, 3, 2, h)): (1, int(h > 8), int(h == 8)) for h in range(8, 17)}


def test_night_shift_and_one_punch(spark):
    day = D(2026, 3, 2)
    got = _coverage(spark, [(4, day)], [(3, day, T(2026, 3, 2, 23), T(2026, 3, 2, 23))])
    # Blank and null are one department: employee 3 was there at 23:00, but 4 was still missing.
    hours = [T(2026, 3, 2, 22) + dt.timedelta(hours=i) for i in range(8)]
    assert got == {(None, h): (1, int(h.hour == 23), 1) for h in hours}


def test_an_employee_counts_once_an_hour(spark):
    # Two shifts of one employee meet in the hour from 12:00; spellings of a department are one.
    shifts = [(1, D(2026, 3, 2), T(2026, 3, 2, 11), T(2026, 3, 2, 12, 20)),
              (1, D(2026, 3, 3), T(2026, 3, 2, 12, 40), T(2026, 3, 2, 13)),
              (2, D(2026, 3, 2), T(2026, 3, 2, 12), T(2026, 3, 2, 13))]
    assert _coverage(spark, [], shifts) == {
        ("OPS", T(2026, 3, 2, 11)): (0, 1, 0), ("OPS", T(2026, 3, 2, 12)): (0, 2, 0)}


def test_a_run_of_days_and_hours_past_midnight(spark):
    # One calendar row stands for three nights; only the second is required. The shift ends on the hour.
    calendar = spark.createDataFrame(
        [(1, D(2026, 3, 2), D(2026, 3, 4), T(2026, 3, 2, 23), T(2026, 3, 3, 2))],
        "employee_id bigint, calendar_date date, last_date date, shift_start timestamp_ntz, shift_end timestamp_ntz")
    got = staffing_coverage(spark.createDataFrame([(1, D(2026, 3, 3))], "employee_id bigint, day date"), calendar,
                            spark.createDataFrame([], SHIFTS),
                            spark.createDataFrame([(1, "Ops")], "id bigint, department string")).collect()
    assert sorted(tuple(r) for r in got) == [
        ("OPS", T(2026, 3, 3, 23) + dt.timedelta(hours=i), 1, 0, 1) for i in range(3)]
