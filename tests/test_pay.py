"""Pay rules on small hand-built rows: rates, leave order, bands, loans, rollups, master merge."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as Dec

from pyspark.sql import functions as F

from timepay.operators import contributions as contrib
from timepay.operators import employees as emp
from timepay.operators import loans as loan_ops
from timepay.operators import pay
from timepay.operators import payroll as run_ops

D = dt.date
T = dt.datetime


def test_rates_from_salary(spark):
    master = spark.createDataFrame(
        [(1, Dec("22000.00")), (2, None), (3, Dec("15300.00"))],
        "id bigint, monthly_salary decimal(12,2)")
    got = {r.employee_id: r for r in pay.pay_rates(master).collect()}
    assert (got[1].daily_rate, got[1].hourly_rate) == (Dec("12000.00"), Dec("1500.00"))
    assert got[2].monthly_salary == Dec("0.00") and got[2].daily_rate == Dec("0.00")
    # 15300 x 12 / 22 = 8345.4545..., / 8 = 1043.1818...
    assert (got[3].daily_rate, got[3].hourly_rate) == (Dec("8345.45"), Dec("1043.18"))


def test_overtime_example_rounds_once(spark):
    # Salary 1100.00 gives hourly 1100 x 12 / 22 / 8 = 75; 1.5 h x 75 x 1.25 = 140.625.
    facts = spark.createDataFrame([
        (7, 1, D(2026, 3, 2), 0, 0, 90, 0, 600, True, Dec("1100.00")),
    ], "employee_id bigint, payroll_period_id bigint, attendance_date date, "
       "tardiness_minutes int, undertime_minutes int, overtime_minutes int, "
       "night_diff_minutes int, worked_minutes int, is_workday boolean, "
       "monthly_salary decimal(12,2)")
    holidays = spark.createDataFrame([], "holiday_date date, holiday_type string")
    row = pay.fact_pay_lines(facts, holidays).collect()[0]
    assert row.overtime_pay == Dec("140.63")


def test_pay_lines_round_exact_half_cents_up(spark):
    # Salary 11.00 is 0.75 an hour (11 x 12 / 22 / 8); every expected value is worked out by hand.
    schema = ("employee_id bigint, payroll_period_id bigint, attendance_date date, tardiness_minutes int, "
              "undertime_minutes int, overtime_minutes int, night_diff_minutes int, worked_minutes int, "
              "is_workday boolean, monthly_salary decimal(12,2)")
    salary = Dec("11.00")
    facts = spark.createDataFrame([
        (1, 1, D(2026, 3, 2), 2, 6, 8, 4, 480, True, salary),
        (1, 1, D(2026, 3, 3), 0, 0, 0, 0, 480, True, salary),
        (1, 1, D(2026, 4, 9), 5, 5, 0, 0, 30, True, salary),
        (1, 1, D(2026, 8, 21), 5, 5, 0, 0, 20, True, salary),
        (1, 1, D(2026, 8, 22), 0, 0, 2, 0, 2, True, Dec("1760.00")),
    ], schema)
    holidays = spark.createDataFrame([(D(2026, 4, 9), "REGULAR"), (D(2026, 8, 21), "SPECIAL"),
                                      (D(2026, 8, 22), "SPECIAL")], "holiday_date date, holiday_type string")
    row = pay.fact_pay_lines(facts, holidays).collect()[0]
    assert row.tardiness_deduction == Dec("0.03")  # 2/60 x 0.75 = 0.025
    assert row.undertime_deduction == Dec("0.08")  # 6/60 x 0.75 = 0.075
    assert row.overtime_pay == Dec("0.13")  # 8/60 x 0.75 x 1.25 = 0.125
    assert row.night_diff_pay == Dec("0.01")  # 4/60 x 0.75 x 0.10 = 0.005
    assert row.regular_holiday_pay == Dec("0.38")  # 30/60 x 0.75 = 0.375
    assert row.special_holiday_pay == Dec("0.08")  # 20/60 x 0.75 x 0.30 = 0.075
    assert row.holiday_overtime_pay == Dec("6.76")  # 2/60 x 120 x 1.30 x 1.30
    half = pay.fact_pay_lines(facts, holidays, overtime_premium="2.50").collect()[0]
    assert half.overtime_pay == Dec("0.25")


def test_holiday_type_regular_beats_special(spark):
    holidays = spark.createDataFrame([
        (D(2026, 4, 9), "SPECIAL"), (D(2026, 4, 9), " regular"), (D(2026, 8, 21), "Special"),
    ], "holiday_date date, holiday_type string")
    got = {r.day: r.holiday_type for r in pay.holiday_types(holidays).collect()}
    assert got == {D(2026, 4, 9): "REGULAR", D(2026, 8, 21): "SPECIAL"}


def test_leave_applies_credit_in_date_order(spark):
    ledger = spark.createDataFrame([
        (1, 5, "CREDIT", "VL", D(2026, 1, 1), Dec("1.00"), "APPROVED"),
        (2, 5, "CREDIT", "vl ", D(2026, 1, 1), Dec("1.00"), "APPROVED"),
        (13, 5, "FILING", "VL", D(2026, 3, 3), Dec("1.00"), "approved "),
        (11, 5, "FILING", "VL", D(2026, 3, 1), Dec("1.00"), "APPROVED"),
        (12, 5, "FILING", "VL", D(2026, 3, 2), Dec("1.00"), "APPROVED"),
        (14, 5, "FILING", "VL", D(2026, 3, 4), Dec("1.00"), "PENDING"),
        (15, 5, "FILING", "LWOP", D(2026, 3, 5), Dec("0.50"), "APPROVED"),
        (16, 6, "FILING", "Sick", D(2026, 3, 5), Dec("1.00"), "APPROVED"),
    ], "leave_id bigint, employee_id bigint, entry_kind string, leave_type string, "
       "leave_date date, days decimal(5,2), status string")
    got = {r.leave_id: (r.paid_days, r.unpaid_days) for r in pay.leave_usage(ledger).collect()}
    assert got == {11: (Dec("1.00"), Dec("0.00")), 12: (Dec("1.00"), Dec("0.00")),
                   13: (Dec("0.00"), Dec("1.00")), 15: (Dec("0.00"), Dec("0.50"))}


BANDS = [
    # band_id, scheme, year, basis, tax_status, lower, upper, fixed, rate, floor, cap
    (1, "SSS", 2025, "MONTH", None, "0.00", "10000.00", "400.00", None, None, None),
    (2, "SSS", 2025, "MONTH", None, "10000.00", None, "800.00", None, None, None),
    (3, "PHILHEALTH", 2026, "MONTH", None, "0.00", None, None, "0.0500", "10000.00", "100000.00"),
    (4, "PAGIBIG", 2024, "MONTH", None, "0.00", None, None, "0.0200", None, "10000.00"),
    (5, "WTAX", 2026, "PERIOD", "S", "0.00", "10000.00", "0.00", "0.0000", None, None),
    (6, "WTAX", 2026, "PERIOD", "S", "10000.00", None, "0.00", "0.1500", None, None),
]
BAND_SCHEMA = ("band_id bigint, scheme string, year int, basis string, tax_status string, "
               "lower_bound decimal(12,2), upper_bound decimal(12,2), fixed_amount decimal(12,2), "
               "rate decimal(7,4), base_floor decimal(12,2), base_cap decimal(12,2)")


def _bands(spark):
    rows = [tuple(Dec(v) if isinstance(v, str) and v[0].isdigit() else v for v in b)
            for b in BANDS]
    return spark.createDataFrame(rows, BAND_SCHEMA)


def _period_rows(spark, override=True):
    rows = [
        (1, 1, D(2026, 1, 1), D(2026, 1, 15), Dec("9000.00"), None),
        (1, 2, D(2026, 1, 16), D(2026, 1, 31), Dec("9000.00"), None),
        (2, 2, D(2026, 1, 16), D(2026, 1, 31), Dec("200000.00"), Dec("0.00")),
        (3, 2, D(2026, 1, 16), D(2026, 1, 31), Dec("5000.00"), Dec("300.00")),
    ]
    return spark.createDataFrame(rows, "employee_id bigint, payroll_period_id bigint, "
                                 "date_from date, date_to date, salary decimal(12,2), "
                                 "override decimal(10,2)")


def test_contributions_use_latest_band_year_and_second_half(spark):
    bands = _bands(spark)
    rows = _period_rows(spark)

    def amounts(scheme):
        df = rows if scheme == "PAGIBIG" else rows.drop("override")
        return {(r.employee_id, r.payroll_period_id): (r.amount, r.band_found)
                for r in contrib.contributions(df, bands, scheme).collect()}

    sss = amounts("SSS")
    assert sss[(1, 1)] == (Dec("0.00"), True) and sss[(1, 2)] == (Dec("400.00"), True)
    assert sss[(2, 2)] == (Dec("800.00"), True)
    ph = amounts("PHILHEALTH")
    assert ph[(1, 2)] == (Dec("500.00"), True)       # salary lifted to the floor
    assert ph[(2, 2)] == (Dec("5000.00"), True)      # salary cut to the ceiling
    pagibig = amounts("PAGIBIG")
    assert pagibig[(1, 2)] == (Dec("180.00"), True)
    assert pagibig[(2, 2)] == (Dec("0.00"), True)    # override 0 replaces the standard
    assert pagibig[(3, 2)] == (Dec("300.00"), True)


def test_tax_band_by_status(spark):
    rows = spark.createDataFrame(
        [(1, Dec("12000.00"), "S"), (2, Dec("12000.00"), "S1"), (3, Dec("500.00"), None)],
        "employee_id bigint, taxable decimal(12,2), tax_status string")
    got = {r.employee_id: (r.tax, r.band_found) for r in contrib.band_tax(
        rows, F.col("taxable"), F.col("tax_status"), F.lit(2026), _bands(spark), "PERIOD"
    ).collect()}
    assert got == {1: (Dec("300.00"), True), 2: (None, False), 3: (None, False)}


def test_loan_ledger_example(spark):
    loans = spark.createDataFrame([
        (1, 9, "SALARY", Dec("3000.00"), Dec("1000.00"), Dec("2500.00"), "active "),
        (2, 9, "SALARY", Dec("3000.00"), Dec("1000.00"), Dec("2500.00"), "ON_HOLD"),
        (3, 9, "SALARY", Dec("3000.00"), None, Dec("2500.00"), "ACTIVE"),
    ], "id bigint, employee_id bigint, loan_type string, principal_amount decimal(12,2), "
       "monthly_amortization decimal(12,2), balance decimal(12,2), status string")
    periods = spark.createDataFrame(
        [(i, f"p{i}", D(2026, (i + 1) // 2, 1 if i % 2 else 16),
          D(2026, (i + 1) // 2, 15 if i % 2 else 28), "OPEN") for i in range(1, 13)],
        "id bigint, period_name string, date_from date, date_to date, status string")
    ledger = loan_ops.loan_ledger(loans, periods)
    rows = sorted(ledger.collect(), key=lambda r: r.k)
    assert [(r.payroll_period_id, r.deduction, r.balance_after, r.loan_status) for r in rows] == [
        (2, Dec("1000.00"), Dec("1500.00"), "ACTIVE"),
        (4, Dec("1000.00"), Dec("500.00"), "ACTIVE"),
        (6, Dec("500.00"), Dec("0.00"), "PAID"),
    ]
    assert rows[-1].accumulated_payment == Dec("3000.00")
    state = {r.id: (r.balance, r.status) for r in loan_ops.loan_status_update(loans, ledger).collect()}
    assert state == {1: (Dec("0.00"), "PAID"), 2: (Dec("2500.00"), "ON_HOLD"),
                     3: (Dec("2500.00"), "ACTIVE")}


def test_register_levels(spark):
    run = spark.createDataFrame([
        (1, 1, Dec("100.00"), Dec("10.00"), Dec("90.00")),
        (2, 1, Dec("200.00"), Dec("20.00"), Dec("180.00")),
        (3, 1, Dec("300.00"), Dec("30.00"), Dec("270.00")),
    ], "employee_id bigint, payroll_period_id bigint, gross_pay decimal(12,2), "
       "total_deductions decimal(12,2), net_pay decimal(12,2)")
    master = spark.createDataFrame([(1, "A"), (2, "A"), (3, None)], "id bigint, department string")
    got = {(r.department, r.employee_id, r.level): (r.headcount, r.net_pay)
           for r in run_ops.payroll_register(run, master).collect()}
    assert got[("A", None, "DEPARTMENT")] == (2, Dec("270.00"))
    assert got[(None, None, "DEPARTMENT")] == (1, Dec("270.00"))
    assert got[(None, None, "PERIOD")] == (3, Dec("540.00"))
    assert got[(None, 3, "EMPLOYEE")] == (1, Dec("270.00"))
    assert len(got) == 6


def test_masterfile_takes_latest_change(spark):
    employees = spark.createDataFrame([
        (1, "00000001", "Ops", Dec("1000.00"), T(2026, 1, 1)),
        (2, "00000002", "HR", None, None),
    ], "id bigint, employee_code string, department string, monthly_salary decimal(12,2), "
       "updated_at timestamp").withColumns({c: F.lit(None).cast("string") for c in [
           "first_name", "last_name", "position_title", "employment_status", "tax_status",
           "sss_no", "philhealth_no", "pagibig_no"]}).withColumns({
               "pagibig_override_amount": F.lit(None).cast("decimal(10,2)"),
               "created_at": F.lit(None).cast("timestamp")})
    changes = spark.createDataFrame([
        (10, 1, "SALARY", "Ops", Dec("2000.00"), T(2026, 1, 1)),   # ties the master: change wins
        (11, 1, "TRANSFER", "Lab", Dec("2000.00"), T(2025, 1, 1)),  # older
        (12, 2, "SALARY", None, Dec("3000.00"), T(2026, 2, 1)),
        (12, 2, "SALARY", None, Dec("3000.00"), T(2026, 2, 1)),     # delivered twice
        (13, 9, "SALARY", "X", Dec("1.00"), T(2026, 3, 1)),         # orphan id
    ], "change_id bigint, employee_id bigint, change_type string, department string, "
       "monthly_salary decimal(12,2), updated_at timestamp").withColumns({
           c: F.lit(None).cast("string") for c in [
               "position_title", "employment_status", "tax_status"]}).withColumn(
        "pagibig_override_amount", F.lit(None).cast("decimal(10,2)"))
    got = {r.id: r for r in emp.employee_masterfile(employees, changes).collect()}
    assert sorted(got) == [1, 2]
    assert (got[1].department, got[1].monthly_salary) == ("Ops", Dec("2000.00"))
    assert (got[2].department, got[2].monthly_salary) == (None, Dec("3000.00"))


def test_register_totals_outgrow_one_employees_money(spark):
    # Made-up pay: each amount fits an employee's money type, their sum does not.
    run = spark.createDataFrame([(e, 1, Dec("9000000000.00"), Dec("1.00"), Dec("8999999999.00")) for e in (1, 2)],
                                f"employee_id bigint, payroll_period_id bigint, gross_pay {pay.MONEY}, "
                                f"total_deductions {pay.MONEY}, net_pay {pay.MONEY}")
    master = spark.createDataFrame([(1, "Ops"), (2, "Ops")], "id bigint, department string")
    rows = {(r.level, r.employee_id): r.gross_pay for r in run_ops.payroll_register(run, master).collect()}
    assert rows == {("EMPLOYEE", 1): Dec("9000000000.00"), ("EMPLOYEE", 2): Dec("9000000000.00"),
                    ("DEPARTMENT", None): Dec("18000000000.00"), ("PERIOD", None): Dec("18000000000.00")}
