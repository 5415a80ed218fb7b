"""Employees whose attendance lies under codes that nobody has; invented names."""

from __future__ import annotations

from timepay.operators.employees import unknown_code_matches


def test_codes_meet_people_by_number_and_name(spark):
    employees = spark.createDataFrame(
        [(1, "00001830", "José", "Peña"), (2, "00000002", "Ana  Maria", "CRUZ"), (3, "A-7", "Ana Maria", "Cruz"),
         (4, "00000004", None, "Santos"), (5, "00000000", "Zed", "Nil")],
        "id int, employee_code string, first_name string, last_name string")
    raw = spark.createDataFrame([
        ("1830", "PEÑA, José"), ("1830", " peña,  JOSÉ R. "), ("1830", "Pena, Jose"), ("1830", None),
        ("1830.0", None), ("1830.5", "Peña, José RS"), ("x9", "Cruz, Ana Maria D"), ("x9", "Cruz, Ana Maria D"),
        ("00000002", "Cruz, Ana Maria"), ("0", "Santos, "), ("none", "Nobody, Known")],
        "employee_code string, employee_name string")
    got = unknown_code_matches(raw, employees)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("0", 5, True, 0, 1),
        ("1830", 1, True, 2, 4),      # a missing accent and a missing name don't match
        ("1830.0", 1, True, 0, 1),    # 1830.5 is another number, and RS no initial
        ("x9", 2, False, 2, 2), ("x9", 3, False, 2, 2)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
