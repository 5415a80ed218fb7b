"""Whole payroll runs over one invented employee, with every expected amount worked out by hand.

A salary of 22,000.00 is 12,000.00 a day (x 12 / 22), 1,500.00 an hour and 25.00 a minute.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as Dec

import pytest

from timepay.operators.exceptions import dated_exceptions
from timepay.operators.policy import IN_FORCE, PayPolicy
from timepay.plans import payroll

D, T = dt.date, lambda *a: dt.datetime(*a, tzinfo=dt.timezone.utc)
HEADERS = ["EMPLOYEE CODE", "EMPLOYEE NAME", "DATE", "TIME IN", "TIME OUT"]
MONEY = "decimal(12,2)"
EMPLOYEES = (f"id bigint, employee_code string, first_name string, last_name string, department string, "
             f"position_title string, employment_status string, tax_status string, sss_no string, "
             f"philhealth_no string, pagibig_no string, monthly_salary {MONEY}, "
             f"pagibig_override_amount decimal(10,2), created_at timestamp, updated_at timestamp")
CHANGES = (f"change_id bigint, employee_id bigint, employee_code string, change_type string, department string, "
           f"position_title string, employment_status string, monthly_salary {MONEY}, tax_status string, "
           f"pagibig_override_amount decimal(10,2), effective_date date, updated_at timestamp")


def change(number, kind, effective, recorded, salary="22000.00"):
    return (number, 1, "00000001", kind, None, None, None, Dec(salary), None, None, effective, recorded)


@pytest.fixture
def folder(spark):
    """Writes the tables of a company with one employee, scheduled on two workdays and a Saturday."""

    def write(changes=(), second_landing=T(2026, 1, 16), salary="22000.00", leave=(), entries=()):
        tables = {
            "employees": ([(1, "00000001", "Ana", "Cruz", None, None, None, None, None, None, None, Dec(salary),
                            None, T(2025, 1, 1), T(2025, 1, 1))], EMPLOYEES),
            "employee_changes": (list(changes), CHANGES),
            "schedules": ([(1, "Day", 8 * 3600, 17 * 3600, 60, False)],
                          "id bigint, schedule_name string, time_in int, time_out int, break_minutes int, "
                          "is_shifting boolean"),
            "employee_schedules": ([(1, 1, 1, D(2026, 1, 5), D(2026, 1, 6)), (2, 1, 1, D(2026, 1, 10), D(2026, 1, 10))],
                                   "id bigint, employee_id bigint, schedule_id bigint, effective_date date, "
                                   "end_date date"),
            "payroll_periods": ([(1, "January 1", D(2026, 1, 1), D(2026, 1, 15), "OPEN")],
                                "id bigint, period_name string, date_from date, date_to date, status string"),
            "dtr_files": ([(1, "a.xlsx", "S", HEADERS, T(2026, 1, 8)), (2, "b.xlsx", "S", HEADERS, second_landing)],
                          "file_id bigint, source_file string, sheet_name string, header_cells array<string>, "
                          "landed_at timestamp"),
            "dtr_rows": ([(1, 2, ["00000001", "CRUZ, Ana", "2026-01-05", "08:12:00", "17:00:00"]),
                          (1, 3, ["00000001", "CRUZ, Ana", "2026-01-06", "08:00:00", "17:00:00"]),
                          (2, 2, ["00000001", "CRUZ, Ana", "2026-01-10", "08:00:00", "12:30:00"])],
                         "file_id bigint, source_row int, cells array<string>"),
            "holidays": ([], "holiday_id bigint, holiday_date date, holiday_type string, holiday_name string"),
            "leave_ledger": (list(leave), "leave_id bigint, employee_id bigint, entry_kind string, leave_type string, "
                                          "leave_date date, days decimal(5,2), status string"),
            "loans": ([], f"id bigint, employee_id bigint, loan_type string, principal_amount {MONEY}, "
                          f"monthly_amortization {MONEY}, balance {MONEY}, status string"),
            "pay_entries": (list(entries), f"entry_id bigint, employee_id bigint, payroll_period_id bigint, entry_type string, "
                                f"amount {MONEY}, note string"),
            "rate_bands": ([], f"band_id bigint, scheme string, year int, basis string, tax_status string, "
                               f"lower_bound {MONEY}, upper_bound {MONEY}, fixed_amount {MONEY}, rate decimal(7,4), "
                               f"base_floor {MONEY}, base_cap {MONEY}"),
        }
        path = tempfile.mkdtemp(prefix="run-payroll-", dir="/tmp")
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(path, f"{name}.parquet"))
        return path

    return write


def test_each_rule_changes_what_it_governs(spark, folder):
    path = folder()
    # 11,000 basic; 12 minutes late cost 300.00; 270 minutes on a Saturday earn x 1.25 = 8,437.50.
    expected = {
        IN_FORCE: "19137.50",
        PayPolicy(grace_minutes=15): "19437.50",     # 12 minutes are within the grace period
        PayPolicy(long_span_minutes=240): "17262.50",  # the Saturday loses its break: 210 minutes earn 6,562.50
        PayPolicy(rate_divisor=264): "11678.13",     # 2.08333 a minute: 25.00 late, 703.13 on Saturday
    }
    rows = payroll.PayRun(spark, path, tuple(expected)).run.select("scenario", "net_pay").collect()
    assert {r.scenario: r.net_pay for r in rows} == {i: Dec(v) for i, v in enumerate(expected.values())}
    same = payroll.payroll_policy_comparison_job(spark, path, proposed=IN_FORCE).collect()
    assert [tuple(r) for r in same] == [(1, 1, Dec("19137.50"), Dec("19137.50"), Dec("0.00"))]


def test_policies_computed_together_pay_what_each_pays_alone(spark, folder):
    # A change that comes twice, leave on a day without a shift, and entries of nobody on the schedule.
    raise_ = change(1, "SALARY", D(2026, 1, 6), T(2026, 1, 2), salary="33000.00")
    leave = [(1, 1, "FILING", "LWOP", D(2026, 1, 7), Dec("1.00"), "APPROVED")]
    entries = [(1, 1, 1, "BONUS", Dec("100.00"), None), (2, 2, 1, "BONUS", Dec("5.00"), None), (3, 1, 9, "BONUS", Dec("7.00"), None)]
    path = folder([raise_, raise_], leave=leave, entries=entries)
    money = ["employee_id", "payroll_period_id", "basic_pay", "overtime_pay", "bonus", "tardiness_deduction",
             "unpaid_leave_deduction", "net_pay"]
    alone = [tuple(payroll.PayRun(spark, path, (p,)).run.select(*money).collect()[0]) for p in (IN_FORCE, payroll.PROPOSED)]
    together = payroll.PayRun(spark, path, (IN_FORCE, payroll.PROPOSED)).run.orderBy("scenario").select(*money).collect()
    assert [tuple(r) for r in together] == alone
    # Days at 22,000, 33,000 and 33,000; the day of leave costs 33,000 x 12 / 22.
    assert alone[0][2:5:2] == (Dec("14666.67"), Dec("100.00")) and alone[0][6] == Dec("18000.00")


def test_back_pay_is_what_arrived_late(spark, folder):
    # The raise to 22,000 is recorded in February and the Saturday lands at the cutoff itself.
    raise_ = change(1, "SALARY", D(2026, 1, 1), T(2026, 2, 1))
    late = folder([raise_], second_landing=T(2026, 1, 21), salary="11000.00")
    # Known: 5,500 basic less 12 minutes at 12.50.
    assert [tuple(r) for r in payroll.retroactive_pay_job(spark, late).collect()] == [
        (1, 1, Dec("5350.00"), Dec("19137.50"), Dec("13787.50"))]
    in_time = folder([change(1, "SALARY", D(2026, 1, 1), T(2026, 1, 20, 23, 59, 59))],
                     second_landing=T(2026, 1, 20, 23, 59, 59), salary="11000.00")
    assert [tuple(r) for r in payroll.retroactive_pay_job(spark, in_time).collect()] == [
        (1, 1, Dec("19137.50"), Dec("19137.50"), Dec("0.00"))]


def test_nothing_after_separation_counts_in_final_pay(spark, folder):
    leave = [(1, 1, "CREDIT", "SL", D(2026, 1, 1), Dec("5.00"), "APPROVED"),
             (2, 1, "FILING", "SL", D(2026, 1, 13), Dec("1.00"), "APPROVED"),
             (3, 1, "FILING", "LWOP", D(2026, 1, 12), Dec("1.00"), "APPROVED")]
    path = folder([change(1, "SEPARATION", D(2026, 1, 6), T(2026, 1, 6))], leave=leave)
    row = payroll.final_pay_job(spark, path).collect()[0]
    # 6 of 15 days of 11,000 = 4,400, less 300 late; 5 days of sick leave at 12,000; 4,400 / 12.
    assert (row.remaining_salary, row.leave_conversion, row.thirteenth_month, row.final_pay) == (
        Dec("4100.00"), Dec("60000.00"), Dec("366.67"), Dec("64466.67"))


def test_doubts_about_a_payroll_are_counted(spark, folder):
    # The tables hold no tax bands, so that every paid period lacks one.
    filing = lambda n, day, days="1.00", kind="VL", status="APPROVED": (
        n, 1, "FILING", kind, day, Dec(days), status)
    leave = [filing(1, D(2026, 1, 5)), filing(2, D(2026, 1, 5), kind=" vl "), filing(3, D(2026, 1, 5), "0.50"),
             filing(4, D(2026, 1, 6), status="PENDING"), filing(5, D(2026, 1, 7)), filing(6, D(2026, 2, 5)),
             filing(7, D(2026, 2, 5))]
    entry = lambda n, kind, note=None, amount="100.00": (n, 1, 1, kind, Dec(amount), note)
    entries = [entry(1, "BONUS"), entry(2, "bonus "), entry(3, "BONUS"), entry(4, "BONUS", "x"),
               entry(5, "BONUS", "X"), entry(6, "ADJUSTMENT", amount="-90000.00")]
    path = folder([change(1, "SEPARATION", D(2026, 1, 1), T(2026, 1, 2), salary="0.00")], leave=leave, entries=entries)
    found = {r.issue: r.item_count for r in payroll.payroll_exceptions_job(spark, path).collect()}
    assert found == {"LEAVE_WORKED": 2, "LEAVE_REPEATED": 1, "ENTRY_REPEATED": 2, "NO_SALARY": 3, "NO_TAX_BAND": 1,
                     "NEGATIVE_NET": 1, "SEPARATED": 1}


def test_shifts_are_not_sorted_to_find_worked_leave(spark):
    shifts = spark.createDataFrame([(1, D(2026, 1, d), dt.datetime(2026, 1, d, 8), dt.datetime(2026, 1, d, 17)) for d in (5, 6)],
                                   "employee_id bigint, shift_date date, first_in timestamp_ntz, last_out timestamp_ntz")
    leave = spark.createDataFrame(
        [(n, who, "FILING", "VL", D(2026, 1, d), Dec(days), "APPROVED")
         for n, who, d, days in ((1, 1, 5, "1.00"), (2, 1, 5, "2.00"), (3, 1, 6, "0.50"), (4, None, 6, "1.00"), (5, 2, 6, "1.00"))],
        "leave_id bigint, employee_id bigint, entry_kind string, leave_type string, leave_date date, days decimal(5,2), status string")
    salaries = spark.createDataFrame([], f"employee_id bigint, calendar_date date, monthly_salary {MONEY}")
    found = dated_exceptions(shifts, leave, salaries).where("issue = 'LEAVE_WORKED'")
    assert [tuple(r) for r in found.collect()] == [(1, D(2026, 1, 5), "LEAVE_WORKED", 1)] * 2
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()


def test_a_paid_period_knows_its_attended_days(spark, folder):
    assert [r.attended_days for r in payroll.PayRun(spark, folder()).totals.collect()] == [3]
