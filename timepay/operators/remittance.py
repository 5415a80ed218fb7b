"""Monthly remittance lists for the government agencies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepay.operators.pay import MONEY

# Each agency's column of member numbers in the employee master.
MEMBER_COLUMNS = {"SSS": "sss_no", "PHILHEALTH": "philhealth_no", "PAGIBIG": "pagibig_no"}


def member_numbers(employees: DataFrame) -> DataFrame:
    """``agency, employee_id, member_no`` (digits only, or null) and whether others share the number."""
    numbers = employees.select(
        F.col("id").cast("bigint").alias("employee_id"),
        F.explode(F.array(*[F.struct(
            F.lit(agency).alias("agency"),
            F.nullif(F.regexp_replace(column, "[^0-9]", ""), F.lit("")).alias("member_no"))
            for agency, column in MEMBER_COLUMNS.items()])).alias("n")).select("employee_id", "n.*")
    shared = (numbers.where("member_no is not null").groupBy("agency", "member_no")
              .agg((F.min("employee_id") != F.max("employee_id")).alias("shared")).where("shared"))
    return numbers.join(shared, ["agency", "member_no"], "left")


def remittance(contributions: dict[str, DataFrame], periods: DataFrame, employees: DataFrame) -> DataFrame:
    """Each employee's contribution by agency and month, with the member number it is paid under.

    ``contributions`` maps an agency to ``employee_id, payroll_period_id, amount``. ``issue`` is
    MISSING without a member number, SHARED where several employees have it, else null.
    Employees whose month sums to nothing are not listed.
    """
    months = periods.select(F.col("id").cast("bigint").alias("payroll_period_id"),
                            F.trunc("date_to", "month").alias("month"))
    every = reduce(DataFrame.unionByName, [
        rows.select("employee_id", "payroll_period_id", "amount", F.lit(agency).alias("agency"))
        for agency, rows in contributions.items()])
    sums = (every.join(months, "payroll_period_id").groupBy("agency", "month", "employee_id")
            .agg(F.sum("amount").cast(MONEY).alias("amount")).where("amount > 0"))
    issue = F.when(F.col("member_no").isNull(), "MISSING").when(F.col("shared"), "SHARED")
    return sums.join(member_numbers(employees), ["agency", "employee_id"], "left").select(
        "agency", "month", "employee_id", "member_no", "amount", issue.alias("issue"))
