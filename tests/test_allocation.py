"""Labour cost shares, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as Dec

from timepay.operators.allocation import department_days, share_by_days

D = dt.date


def test_left_over_cents_go_to_the_largest_fractions(spark):
    amounts = spark.createDataFrame([(1, 1, Dec("100.00")), (1, 2, Dec("-100.00")), (1, 3, Dec("0.00")),
                                     (1, 4, Dec("0.05"))],
                                    "payroll_period_id long, employee_id long, gross_pay decimal(12,2)")
    days = spark.createDataFrame(
        [(1, e, d, 5) for e in (1, 2) for d in ("A", "B", None)] + [(1, 3, "A", 5), (1, 4, "A", 1), (1, 4, "B", 2)],
        "payroll_period_id long, employee_id long, department string, days long")
    got = {(r.employee_id, r.department): r.cost for r in share_by_days(amounts, days, "gross_pay").collect()}
    assert got == {
        (1, "A"): Dec("33.34"), (1, "B"): Dec("33.33"), (1, None): Dec("33.33"),
        (2, "A"): Dec("-33.33"), (2, "B"): Dec("-33.33"), (2, None): Dec("-33.34"),
        (3, "A"): Dec("0.00"), (4, "A"): Dec("0.02"), (4, "B"): Dec("0.03")}  # 1.67 and 3.33 cents


def test_days_follow_the_latest_change_in_effect(spark):
    employees = spark.createDataFrame([(1, " ops ")], "id long, department string")
    changes = spark.createDataFrame([
        (10, 1, "Lab", D(2026, 1, 3), dt.datetime(2026, 1, 1)), (11, 1, "HR", D(2026, 1, 3), dt.datetime(2026, 1, 1)),
        (11, 1, "HR", D(2026, 1, 3), dt.datetime(2026, 1, 1)), (12, 1, "  ", D(2026, 1, 5), dt.datetime(2025, 1, 1)),
        (13, 1, "Late", None, dt.datetime(2026, 2, 1))],
        "change_id long, employee_id long, department string, effective_date date, updated_at timestamp")
    days = spark.createDataFrame([(1, 1, D(2026, 1, d)) for d in range(1, 6)],
                                 "employee_id long, payroll_period_id long, day date")
    assert {(r.department, r.days) for r in department_days(days, employees, changes).collect()} == {
        ("OPS", 2), ("HR", 2), (None, 1)}
