"""Attendance facts kept current while files land: batching, restarts, repeats and broken writes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from timepay.operators.shifts import FACT_COLUMNS
from timepay.plans import attendance
from timepay.sources.tables import read_table
from timepay.streaming import facts as live

D, T = dt.date, dt.datetime
HEADERS = ["EMPLOYEE CODE", "EMPLOYEE NAME", "DATE", "TIME IN", "TIME OUT"]
FILES = "file_id bigint, source_file string, header_cells array<string>, landed_at timestamp"
ROWS = "file_id bigint, source_row int, cells array<string>"


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


class Company:
    """A landing folder with its facts folder; every call of ``land`` is one more batch."""

    def __init__(self, spark, rows, employees, days):
        self.spark, self.tables = spark, (rows, employees, days)
        self.root = tempfile.mkdtemp(prefix="run-facts-", dir="/tmp")
        self.path = os.path.join(self.root, "facts")
        self.waves = 0

    def land(self, files):
        self.waves += 1
        files.coalesce(1).write.parquet(os.path.join(self.root, "landing", f"wave={self.waves}"))
        self.resume()

    def resume(self):
        live.start_attendance_facts(self.spark, os.path.join(self.root, "landing", "wave=*"), *self.tables, self.path,
                                    os.path.join(self.root, "state")).awaitTermination()

    def changes(self):
        return sorted(tuple(r) for r in live.read_changes(self.spark, self.path).collect())


@pytest.fixture
def one_employee(spark):
    """An employee on a day shift from 08:00 to 17:00, and six files with punches of theirs (made up)."""
    cells = lambda day, first, last=None: ["01", "CRUZ, Ana", day, first, last]
    rows = [(1, 2, cells("2026-03-02", "08:30")), (2, 2, cells("2026-03-02", "08:30")),
            (3, 2, cells("2026-03-02", "08:30")), (4, 2, cells("2026-03-02", "08:45", "17:00")),
            (4, 3, cells("2026-04-01", "08:00", "17:00")), (5, 2, cells("2026-04-01", "07:00", "17:00")),
            (6, 2, ["99", "Nobody", "2026-04-02", "08:00", "17:00"])]
    days = [(1, D(2026, m, d), T(2026, m, d, 8), T(2026, m, d, 17), 60, True) for m, d in ((3, 2), (4, 1))]
    company = Company(
        spark, spark.createDataFrame(rows, ROWS), spark.createDataFrame([(1, "01")], "id bigint, employee_code string"),
        spark.createDataFrame(days, "employee_id bigint, calendar_date date, shift_start timestamp_ntz, "
                                    "shift_end timestamp_ntz, break_minutes int, is_workday boolean"))
    file = lambda n: (n, f"{n}.xlsx", HEADERS, T(2026, 5, 1, n))
    return company, lambda *ids: spark.createDataFrame([file(n) for n in ids], FILES)


# One punch is no shift yet; recorded twice, it makes 30 late minutes; a third time, nothing new.
EXPECTED = [(1, D(2026, 3, 1), 1, 0), (2, D(2026, 3, 1), 0, 1), (4, D(2026, 3, 1), 0, 1), (4, D(2026, 4, 1), 1, 0),
            (5, D(2026, 4, 1), 0, 1)]


@pytest.mark.parametrize("waves", [[(6, 5, 4, 3, 2, 1)], [(1, 2), (3,), (4, 5, 6)]])
def test_changes_do_not_depend_on_batches(one_employee, waves):
    company, files = one_employee
    for wave in waves:
        company.land(files(*wave))
    assert company.changes() == EXPECTED
    facts = live.read_facts(company.spark, company.path)
    assert sorted(tuple(r) for r in facts.collect()) == [
        (1, D(2026, 3, 2), T(2026, 3, 2, 8, 30), T(2026, 3, 2, 17), 30, 0, 0, 0),
        (1, D(2026, 4, 1), T(2026, 4, 1, 7), T(2026, 4, 1, 17), 0, 0, 0, 0)]


def test_broken_write_leaves_the_former_facts_and_is_made_good(one_employee, monkeypatch):
    company, files = one_employee
    company.land(files(1, 2, 3))
    before, log = live.read_facts(company.spark, company.path).collect(), company.changes()

    def break_off(*_):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(live, "commit_months", break_off)
        with pytest.raises(Exception, match="disk full"):
            company.land(files(4, 5))
    assert live.read_facts(company.spark, company.path).collect() == before and company.changes() == log
    company.resume()
    assert company.changes() == EXPECTED


def test_only_changed_months_are_rewritten(one_employee):
    company, files = one_employee
    company.land(files(1, 2, 4))
    company.land(files(5))
    assert live.month_batches(company.spark, company.path) == {"2026-03": 0, "2026-04": 1}


def test_equals_the_facts_built_at_once(spark, small_dir):
    files = read_table(spark, small_dir, "dtr_files")
    cut = files.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    company = Company(spark, read_table(spark, small_dir, "dtr_rows"), read_table(spark, small_dir, "employees"),
                      attendance.calendar(spark, small_dir))
    company.land(files.where(F.col("landed_at") <= cut))
    company.land(files.where(F.col("landed_at") > cut))
    facts = live.read_facts(spark, company.path)
    assert _same(facts, attendance.facts(spark, small_dir).select(*FACT_COLUMNS))
    at_once = live.stream_attendance_facts_job(spark, small_dir)
    assert _same(at_once, live.read_changes(spark, company.path))
    assert at_once.agg(F.sum("new_days")).first()[0] == facts.count()
