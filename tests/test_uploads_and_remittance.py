"""Repeated uploads, remittance lists and the period close."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as Dec

from timepay.operators.remittance import remittance
from timepay.operators.uploads import duplicate_uploads
from timepay.plans.payroll import payroll_period_close_job, payroll_run_job

HEADERS = ["EMPLOYEE CODE", "DATE"]


def test_duplicate_uploads(spark):
    day = lambda n: dt.datetime(2026, 3, n)
    files = spark.createDataFrame([
        (5, "a.xlsx", HEADERS, day(1)), (2, "a.xlsx", [" employee code", "Date "], day(2)),
        (3, "a (1).xlsx", HEADERS, day(3)), (4, "b.xlsx", HEADERS, day(1)),
        (6, "c.xlsx", HEADERS[::-1], day(4)), (7, "no rows.xlsx", HEADERS, day(4)),
        (8, "no rows.xlsx", HEADERS, day(5)),
    ], "file_id bigint, source_file string, header_cells array<string>, landed_at timestamp")
    content = [(2, ["01", None]), (3, [None, "02"])]
    rows = [(f, *r) for f in (5, 2, 3, 6) for r in content]
    rows += [(3, 3, [None, "02"])]  # delivered twice
    rows += [(4, 2, ["01", None]), (4, 3, ["02", None])]  # a null in another cell is another row
    cells = spark.createDataFrame(rows, "file_id bigint, source_row int, cells array<string>")
    got = {tuple(r) for r in duplicate_uploads(files, cells).collect()}
    assert got == {(2, 5, 2, True), (3, 5, 2, False)}
    assert duplicate_uploads(files.limit(0), cells).count() == 0


def test_remittance_flags_member_numbers(spark):
    # Member numbers are made up for the test.
    employees = spark.createDataFrame(
        [(1, "12-34", None, " "), (2, "1 234", "77", "9"), (3, "5", "77", "8")],
        "id bigint, sss_no string, philhealth_no string, pagibig_no string")
    periods = spark.createDataFrame(
        [(1, dt.date(2026, 1, 15)), (2, dt.date(2026, 1, 31))], "id bigint, date_to date")
    shape = "employee_id bigint, payroll_period_id bigint, amount decimal(12,2)"
    sss = spark.createDataFrame([(1, 1, Dec("1.50")), (1, 2, Dec("2.00")), (3, 1, None), (3, 2, Dec(4))], shape)
    health = spark.createDataFrame([(1, 2, Dec(3)), (2, 2, Dec(0)), (3, 2, Dec(6))], shape)
    got = {(r.agency, r.employee_id): (r.month, r.member_no, r.amount, r.issue)
           for r in remittance({"SSS": sss, "PHILHEALTH": health}, periods, employees).collect()}
    month = dt.date(2026, 1, 1)
    assert got == {
        ("SSS", 1): (month, "1234", Dec("3.50"), "SHARED"),
        ("SSS", 3): (month, "5", Dec("4.00"), None),
        ("PHILHEALTH", 1): (month, None, Dec("3.00"), "MISSING"),
        ("PHILHEALTH", 3): (month, "77", Dec("6.00"), "SHARED"),
    }
