"""Payroll run, register, payslips and year-end figures from per-period pay lines.

Every input here is already one row per employee and period (or per
employee), so the run is a chain of equi-joins on (employee_id,
payroll_period_id) that Spark co-partitions on those keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepay.operators.pay import MONEY, cents

KEYS = ["employee_id", "payroll_period_id"]
# Totals over many employees outgrow the type of one employee's money.
TOTAL = "decimal(22,2)"

EARNINGS = ["basic_pay", "overtime_pay", "holiday_pay", "night_diff_pay", "allowance", "bonus",
            "adjustment"]
DEDUCTIONS = ["tardiness_deduction", "undertime_deduction", "absence_deduction",
              "unpaid_leave_deduction", "sss", "philhealth", "pagibig", "tax", "loan_deduction"]
# Payslip line names of each component, in the order the payslip lists them.
PAYSLIP_LINES = {
    "basic_pay": ("basic", "EARNING"), "overtime_pay": ("overtime", "EARNING"),
    "holiday_pay": ("holiday", "EARNING"), "night_diff_pay": ("night", "EARNING"),
    "allowance": ("allowance", "EARNING"), "bonus": ("bonus", "EARNING"),
    "adjustment": ("adjustment", "EARNING"),
    "tardiness_deduction": ("tardiness", "DEDUCTION"),
    "undertime_deduction": ("undertime", "DEDUCTION"),
    "absence_deduction": ("absence", "DEDUCTION"),
    "unpaid_leave_deduction": ("unpaid_leave", "DEDUCTION"), "sss": ("sss", "DEDUCTION"),
    "philhealth": ("philhealth", "DEDUCTION"), "pagibig": ("pagibig", "DEDUCTION"),
    "tax": ("tax", "DEDUCTION"), "loan_deduction": ("loan", "DEDUCTION"),
}
RUN_COLUMNS = [
    "employee_id", "payroll_period_id", "basic_pay", "overtime_pay", "holiday_pay",
    "night_diff_pay", "gross_pay", "total_deductions", "net_pay", "negative_net",
]


def attach(base: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """Left-join per-period parts onto the basic-pay rows, missing amounts as 0.00."""
    joined = reduce(lambda acc, part: acc.join(part, KEYS, "left"), parts, base)
    money = [c for c in EARNINGS + DEDUCTIONS if c in joined.columns]
    return joined.withColumns({c: F.coalesce(cents(F.col(c)), F.lit(0).cast(MONEY))
                               for c in money})


def gross(df: DataFrame) -> DataFrame:
    return df.withColumn("gross_pay", reduce(
        lambda a, b: a + b, [F.col(c) for c in EARNINGS]).cast(MONEY))


def taxable_pay() -> F.Column:
    """Gross less time deductions, unpaid leave and the three contributions, at least 0."""
    less = ["tardiness_deduction", "undertime_deduction", "unpaid_leave_deduction", "sss",
            "philhealth", "pagibig"]
    value = F.col("gross_pay") - reduce(lambda a, b: a + b, [F.col(c) for c in less])
    return F.greatest(value, F.lit(0)).cast(MONEY)


def finish_run(df: DataFrame) -> DataFrame:
    """Total deductions, net pay and the negative-net flag of a fully attached run."""
    total = reduce(lambda a, b: a + b, [F.col(c) for c in DEDUCTIONS]).cast(MONEY)
    return (df.withColumn("total_deductions", total)
            .withColumn("net_pay", (F.col("gross_pay") - F.col("total_deductions")).cast(MONEY))
            .withColumn("negative_net", F.col("net_pay") < 0))


def payroll_register(run: DataFrame, masterfile: DataFrame) -> DataFrame:
    """Employee rows with department and period subtotals in one rollup.

    ``rollup`` computes all three levels in a single aggregation;
    ``grouping`` tells a null department apart from a subtotal row.
    """
    dept = masterfile.select(F.col("id").alias("employee_id"), "department")
    rows = run.join(dept, "employee_id", "left")
    rolled = rows.rollup("payroll_period_id", "department", "employee_id").agg(
        F.count_distinct("employee_id").alias("headcount"),
        F.sum("gross_pay").cast(TOTAL).alias("gross_pay"),
        F.sum("total_deductions").cast(TOTAL).alias("total_deductions"),
        F.sum("net_pay").cast(TOTAL).alias("net_pay"),
        F.grouping("department").alias("_gd"), F.grouping("employee_id").alias("_ge"),
        F.grouping("payroll_period_id").alias("_gp"))
    level = (F.when(F.col("_ge") == 0, F.lit("EMPLOYEE"))
             .when(F.col("_gd") == 0, F.lit("DEPARTMENT")).otherwise(F.lit("PERIOD")))
    return rolled.where(F.col("_gp") == 0).select(
        "payroll_period_id", "department", "employee_id", level.alias("level"), "headcount",
        "gross_pay", "total_deductions", "net_pay")


def payslips(run: DataFrame, employees: DataFrame, periods: DataFrame) -> DataFrame:
    """One payslip per run row: its non-zero lines sorted by kind then component."""
    entries = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("component"),
                 F.col(col).cast(MONEY).alias("amount"))
        for col, (name, kind) in PAYSLIP_LINES.items()])
    lines = F.transform(
        F.array_sort(F.filter(entries, lambda e: e["amount"] != 0)),
        lambda e: F.struct(e["component"].alias("component"), e["kind"].alias("kind"),
                           e["amount"].alias("amount")))
    codes = employees.select(F.col("id").cast("bigint").alias("employee_id"), "employee_code")
    names = periods.select(F.col("id").cast("bigint").alias("payroll_period_id"), "period_name")
    return (run.join(codes, "employee_id", "left").join(names, "payroll_period_id", "left")
            .select("employee_id", "employee_code", "payroll_period_id", "period_name",
                    lines.alias("lines"), "net_pay"))


def thirteenth_month(run: DataFrame, periods: DataFrame, year: int) -> DataFrame:
    """Year's basic pay net of absences and unpaid leave, /12, with the monthly average."""
    in_year = periods.where(F.year("date_to") == year).select(
        F.col("id").cast("bigint").alias("payroll_period_id"),
        F.month("date_to").alias("month"))
    rows = run.join(in_year, "payroll_period_id")
    net = F.col("basic_pay") - F.col("absence_deduction") - F.col("unpaid_leave_deduction")
    per_emp = rows.groupBy("employee_id").agg(
        F.sum(net).alias("net_basic"),
        F.count_distinct(F.when(F.col("basic_pay") > 0, F.col("month"))).alias("months"))
    return per_emp.select(
        "employee_id", cents(F.col("net_basic")).alias("net_basic"),
        cents(F.col("net_basic") / 12).alias("thirteenth_month"),
        F.when(F.col("months") > 0, cents(F.col("net_basic") / F.col("months")))
        .alias("monthly_average"))
