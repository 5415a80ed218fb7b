"""Pay jobs short of the payroll run: salaries, single pay lines, contributions and loans.

Each job takes a session and the folder holding the landed tables, and is one lazy plan
over the tables that it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.operators import contributions as contrib
from timepay.operators import loans as loan_ops
from timepay.operators import pay
from timepay.operators.periods import with_period
from timepay.operators.remittance import MEMBER_COLUMNS, remittance
from timepay.plans import attendance as att
from timepay.plans.people import masterfile
from timepay.session import saved, scratch_folder
from timepay.sinks.tables import replace_partitions, upsert
from timepay.sources.tables import read_table

KEYS = ["employee_id", "payroll_period_id"]
YEAR = 2026


class PayPlan:
    """The tables of one folder and the pay lines computed from them."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def calendar(self) -> DataFrame:
        return att.calendar(self.spark, self.base_dir)

    @cached_property
    def masterfile(self) -> DataFrame:
        return masterfile(self.spark, self.base_dir)

    @property
    def periods(self) -> DataFrame:
        return self.table("payroll_periods")

    def salary_on(self, keys: DataFrame, date_col: str) -> DataFrame:
        return pay.salary_as_of(keys, date_col, self.table("employees"),
                                self.table("employee_changes"))

    # --- salaries ----------------------------------------------------------

    def effective_salary(self) -> DataFrame:
        return pay.effective_salary(self.calendar, self.table("employees"),
                                    self.table("employee_changes"))

    def basic_pay(self) -> DataFrame:
        days = with_period(self.calendar.select("employee_id", "calendar_date"),
                           "calendar_date", self.periods)
        return pay.basic_pay(self.salary_on(days, "calendar_date"))

    # --- attendance pay lines ---------------------------------------------

    @cached_property
    def fact_lines(self) -> DataFrame:
        facts = with_period(att.facts(self.spark, self.base_dir), "attendance_date", self.periods)
        return pay.fact_pay_lines(self.salary_on(facts, "attendance_date"),
                                  self.table("holidays"))

    # --- leave ------------------------------------------------------------

    @cached_property
    def leave(self) -> DataFrame:
        usage = self.salary_on(pay.leave_usage(self.table("leave_ledger")), "leave_date")
        return usage.withColumn(
            "unpaid_deduction",
            pay.cents(F.col("unpaid_days") * pay.daily_rate(F.col("monthly_salary"))))

    def sick_leave_conversion(self, year: int = YEAR) -> DataFrame:
        unused = pay.unused_sick_leave(self.table("leave_ledger"), pay.leave_usage(self.table("leave_ledger")), year)
        return pay.leave_conversion(self.salary_on(
            unused.withColumn("year_end", F.lit(f"{year}-12-31").cast("date")), "year_end"))

    # --- contributions and loans -----------------------------------------

    @cached_property
    def period_salary(self) -> DataFrame:
        """basic_pay rows with the period's dates, the salary on date_to and the override."""
        dates = self.periods.select(F.col("id").cast("bigint").alias("payroll_period_id"),
                                    "date_from", "date_to")
        rows = self.basic_pay().select(*KEYS).join(dates, "payroll_period_id")
        salaried = self.salary_on(rows, "date_to").withColumnRenamed("monthly_salary", "salary")
        override = self.masterfile.select(F.col("id").alias("employee_id"),
                                          F.col("pagibig_override_amount").alias("override"))
        return salaried.join(override, "employee_id", "left")

    def contribution(self, scheme: str) -> DataFrame:
        rows = self.period_salary
        if scheme != "PAGIBIG":
            rows = rows.drop("override")
        return contrib.contributions(rows, self.table("rate_bands"), scheme).select(
            *KEYS, F.col("amount").alias(scheme.lower()), "band_found")

    def extras(self) -> DataFrame:
        return pay.period_extras(self.table("pay_entries"))

    def loan_ledger(self) -> DataFrame:
        return loan_ops.loan_ledger(self.table("loans"), self.periods)


def effective_salary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return PayPlan(spark, base_dir).effective_salary()


def pay_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.pay_rates(masterfile(spark, base_dir))


def basic_pay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return PayPlan(spark, base_dir).basic_pay()


def _lines(spark: SparkSession, base_dir: str, flag: str, *columns: str) -> DataFrame:
    lines = PayPlan(spark, base_dir).fact_lines
    return lines.where(F.col(flag) > 0).select(*KEYS, *columns)


def time_deductions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lines(spark, base_dir, "counted_days", "tardiness_deduction", "undertime_deduction")


def overtime_pay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lines(spark, base_dir, "fact_days", "overtime_pay")


def night_diff_pay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lines(spark, base_dir, "fact_days", "night_diff_pay")


def holiday_pay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lines(spark, base_dir, "holiday_days", "regular_holiday_pay", "special_holiday_pay",
                  "holiday_pay")


def holiday_overtime_pay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lines(spark, base_dir, "holiday_days", "holiday_overtime_pay")


def leave_usage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return PayPlan(spark, base_dir).leave.select(
        "leave_id", "employee_id", "leave_date", "leave_type", "paid_days", "unpaid_days",
        "unpaid_deduction")


def sick_leave_conversion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return PayPlan(spark, base_dir).sick_leave_conversion()


def period_extras_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return PayPlan(spark, base_dir).extras()


def sss_contribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return PayPlan(spark, base_dir).contribution("SSS")


def philhealth_contribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return PayPlan(spark, base_dir).contribution("PHILHEALTH")


def pagibig_contribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return PayPlan(spark, base_dir).contribution("PAGIBIG")


def government_remittance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What goes to each agency every month, by employee and member number."""
    plan = PayPlan(spark, base_dir)
    plan.period_salary = saved(plan.period_salary, "period-salary")  # read once for each agency
    amounts = {agency: plan.contribution(agency).withColumnRenamed(agency.lower(), "amount")
               for agency in MEMBER_COLUMNS}
    return remittance(amounts, plan.periods, plan.table("employees"))


def loan_ledger_job(spark: SparkSession, base_dir: str,
                    ledger_path: str | None = None) -> DataFrame:
    """Loan deductions, recorded by period at ``ledger_path`` or in a new scratch folder."""
    ledger = saved(PayPlan(spark, base_dir).loan_ledger().select(*loan_ops.LEDGER_COLUMNS), "ledger")
    replace_partitions(ledger, ledger_path or scratch_folder(spark, "loan-ledger"), ["payroll_period_id"])
    return ledger


def loan_status_update_job(spark: SparkSession, base_dir: str,
                           loans_path: str | None = None) -> DataFrame:
    """Loans after the year's deductions, merged by id into ``loans_path``.

    Without a path, or where no table is there yet, the loans table itself is the start.
    """
    plan = PayPlan(spark, base_dir)
    state = saved(loan_ops.loan_status_update(plan.table("loans"), plan.loan_ledger()), "loan-state")
    upsert(state, loans_path or scratch_folder(spark, "loans"), ["id"], initial=plan.table("loans"))
    return state
