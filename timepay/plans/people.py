"""Employee master jobs: conformed master, merged change feed, code checks, data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepay.operators import employees as emp
from timepay.plans.dtr import raw_logs
from timepay.session import saved, scratch_folder
from timepay.sinks.tables import upsert
from timepay.sources.tables import read_table


def masterfile(spark: SparkSession, base_dir: str) -> DataFrame:
    return emp.employee_masterfile(read_table(spark, base_dir, "employees"),
                                   read_table(spark, base_dir, "employee_changes"))


def conform_employees_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return emp.conform_employees(read_table(spark, base_dir, "employees"))


def employee_masterfile_job(spark: SparkSession, base_dir: str,
                            master_path: str | None = None) -> DataFrame:
    """Latest state per employee, upserted by id into the table at ``master_path``.

    Without a path, or where no table is there yet, the employee master itself is the start.
    """
    state = saved(masterfile(spark, base_dir).select(*emp.MASTERFILE_COLUMNS), "masterfile")
    upsert(state, master_path or scratch_folder(spark, "employee-master"), ["id"],
           initial=read_table(spark, base_dir, "employees"))
    return state


def resolve_employees_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return emp.resolve_employees(raw_logs(spark, base_dir),
                                 read_table(spark, base_dir, "employees"))


def unknown_dtr_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return emp.unknown_dtr_codes(raw_logs(spark, base_dir),
                                 read_table(spark, base_dir, "employees"))


def unknown_code_matches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return emp.unknown_code_matches(raw_logs(spark, base_dir), read_table(spark, base_dir, "employees"))


def constraint_violations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = {n: read_table(spark, base_dir, n) for n in (
        "employees", "employee_schedules", "schedules", "loans", "pay_entries",
        "leave_ledger", "employee_changes")}
    return emp.constraint_violations(
        t["employees"], t["employee_schedules"], t["schedules"], t["loans"],
        t["pay_entries"], t["leave_ledger"], t["employee_changes"])
