"""Jobs do costly work once, and on all cores."""

from __future__ import annotations

import datetime as dt
import re
from contextlib import contextmanager

import pytest

from timepay.functions.parsing import with_punch_seconds
from timepay.operators import shifts
from timepay.operators.policy import IN_FORCE
from timepay.operators.schedule import schedule_calendar, schedule_spans
from timepay.plans import attendance, dtr
from timepay.plans.payroll import PROPOSED, PayRun


@contextmanager
def whole_plans(spark):
    """Gives a function that shows the whole plan of a DataFrame; adaptive plans show little before they run."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_export_sorts_a_saved_log_instead_of_parsing_again(spark, small_dir, tmp_path):
    export = dtr.raw_log_export_job(spark, small_dir, str(tmp_path / "log"))
    assert not [f for f in export.inputFiles() if "dtr_rows" in f]


def test_punch_texts_without_some_parts(spark):
    texts = {"12:05 AM": 300, "1:02:03 pm": 46_923, "07:30": 27_000, "-": None, "": None, "0.5": 43_200}
    found = with_punch_seconds(spark.createDataFrame([(t,) for t in texts], "text string"), "text", "seconds")
    assert {r.text: r.seconds for r in found.collect()} == texts


def test_calendar_is_expanded_by_many_tasks(spark, small_dir):
    assert attendance.calendar(spark, small_dir).rdd.getNumPartitions() == 8


def test_shifts_across_the_end_of_a_month(spark):
    day, at = dt.date, dt.datetime
    schedules = spark.createDataFrame(
        [(1, "Midnight", 0, 8 * 3600, 60, False)],
        "id bigint, schedule_name string, time_in int, time_out int, break_minutes int, is_shifting boolean")
    assignments = spark.createDataFrame(
        [(1, 7, 1, day(2026, 2, 1), None)],
        "id bigint, employee_id bigint, schedule_id bigint, effective_date date, end_date date")
    employees = spark.createDataFrame([(7, "00000007")], "id bigint, employee_code string")
    raw = spark.createDataFrame(
        [("00000007", day(2026, 1, 31), at(2026, 1, 31, 23, 50), at(2026, 1, 31, 8, 5)),
         ("00000007", day(2026, 1, 30), at(2026, 1, 30, 12), None),
         ("00000007", day(2026, 2, 28), at(2026, 2, 28, 21), at(2026, 2, 28, 20, 30))],
        "employee_code string, attendance_date date, time_in timestamp_ntz, time_out timestamp_ntz")
    found = shifts.shift_attendance(raw, employees, schedule_calendar(assignments, schedules))
    rows = {r.shift_date: (r.shift_start, r.first_in, r.last_out, r.punch_count) for r in found.collect()}
    assert rows == {
        day(2026, 1, 30): (None, at(2026, 1, 30, 12), at(2026, 1, 30, 12), 1),
        day(2026, 2, 1): (at(2026, 2, 1), at(2026, 1, 31, 23, 50), at(2026, 2, 1, 8, 5), 2),
        day(2026, 3, 1): (at(2026, 3, 1), at(2026, 2, 28, 21), at(2026, 2, 28, 21), 1),
        day(2026, 3, 2): (at(2026, 3, 2), at(2026, 3, 1, 20, 30), at(2026, 3, 1, 20, 30), 1)}


def test_runs_of_days_serve_for_a_calendar(spark):
    day, at = dt.date, dt.datetime
    schedules = spark.createDataFrame(
        [(1, "Day", 8 * 3600, 17 * 3600, 60, False), (2, "Night", 22 * 3600, 6 * 3600, 30, True)],
        "id bigint, schedule_name string, time_in int, time_out int, break_minutes int, is_shifting boolean")
    assignments = spark.createDataFrame(
        [(1, 7, 1, day(2025, 1, 1), None), (2, 7, 2, day(2026, 3, 4), day(2026, 3, 5))],
        "id bigint, employee_id bigint, schedule_id bigint, effective_date date, end_date date")
    spans = schedule_spans(assignments, schedules)
    assert sorted((r.calendar_date, r.last_date, r.schedule_id) for r in spans.collect()) == [
        (day(2026, 1, 1), day(2026, 3, 3), 1), (day(2026, 3, 4), day(2026, 3, 5), 2), (day(2026, 3, 6), day(2026, 12, 31), 1)]
    employees = spark.createDataFrame([(7, "00000007")], "id bigint, employee_code string")
    raw = spark.createDataFrame(
        [("00000007", day(2026, 3, d), at(2026, 3, d, h), at(2026, 3, d, (h + 9) % 24)) for d in range(1, 9) for h in (3, 8, 21)],
        "employee_code string, attendance_date date, time_in timestamp_ntz, time_out timestamp_ntz")
    by_run, by_day = (sorted(map(tuple, shifts.shift_attendance(raw, employees, c).collect()))
                      for c in (spans, schedule_calendar(assignments, schedules)))
    assert by_run == by_day and len(by_run) > 7


def test_pay_lines_are_computed_by_compiled_code(spark, small_dir, capsys):
    lines = PayRun(spark, small_dir).fact_lines()
    capsys.readouterr()
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows no code before it runs
    try:
        lines.select("*").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8_000  # the JVM interprets longer methods


@pytest.mark.parametrize("policies", [(IN_FORCE,), (IN_FORCE, PROPOSED)])
def test_pay_lines_are_moved_once_and_not_sorted_for_their_salary(spark, small_dir, policies):
    with whole_plans(spark) as plan_of:
        plan = plan_of(PayRun(spark, small_dir, policies).totals)
    assert "ShuffledHashJoin [employee_id" in plan
    assert not re.search(r"Exchange hashpartitioning\([^)]*scenario", plan)


def test_log_rows_are_not_sorted_to_find_their_employee(spark, small_dir):
    with whole_plans(spark) as plan_of:
        plan = plan_of(attendance.shifts(spark, small_dir))
    assert "ShuffledHashJoin [employee_code" in plan and "SortMergeJoin [employee_code" not in plan
