"""Loan amortization: a ledger of monthly deductions and the loans' new state.

Deductions follow a closed form: the k-th deduction period of a loan with
balance B and amortization A takes ``min(A, B - (k-1) A)`` while that is
positive. Each loan therefore expands to exactly the deduction rows it needs
(``sequence`` + ``explode``) and meets its period by an equi-join on the
ordinal, with no iteration and no loans x periods product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepay.operators.employees import clean_upper
from timepay.operators.pay import MONEY

LEDGER_COLUMNS = [
    "loan_id", "employee_id", "payroll_period_id", "deduction", "accumulated_payment",
    "balance_after", "loan_status",
]
LOAN_COLUMNS = [
    "id", "employee_id", "loan_type", "principal_amount", "monthly_amortization", "balance",
    "status",
]


def deduction_periods(periods: DataFrame) -> DataFrame:
    """Periods starting on the 16th numbered 1, 2, ... in date order.

    The period table is a small fixed calendar (two rows per month), so the
    numbering window runs over a few dozen rows.
    """
    second = periods.where(F.dayofmonth("date_from") == 16)
    order = Window.orderBy("date_from", "id")
    return second.select(F.row_number().over(order).alias("k"),
                         F.col("id").cast("bigint").alias("payroll_period_id"))


def loan_ledger(loans: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per deduction of each active loan, until it is paid or periods run out."""
    active = loans.where((clean_upper(F.col("status")) == "ACTIVE")
                         & (F.col("balance") > 0) & (F.col("monthly_amortization") > 0))
    slots = deduction_periods(periods)
    # One row holding the number of deduction periods, joined on a constant key.
    count = slots.agg(F.max("k").alias("n_periods")).withColumn("_one", F.lit(1))
    needed = F.ceil(F.col("balance") / F.col("monthly_amortization"))
    rows = active.withColumn("_one", F.lit(1)).join(F.broadcast(count), "_one")
    expanded = rows.where(F.col("n_periods").isNotNull()).select(
        F.col("id").cast("bigint").alias("loan_id"),
        F.col("employee_id").cast("bigint").alias("employee_id"),
        F.col("principal_amount").cast(MONEY).alias("principal"),
        F.col("balance").cast(MONEY).alias("balance"),
        F.col("monthly_amortization").cast(MONEY).alias("amortization"),
        F.explode(F.sequence(F.lit(1), F.least(needed, F.col("n_periods")).cast("int"))).alias("k"))
    before = F.col("balance") - (F.col("k") - 1) * F.col("amortization")
    deduction = F.least(F.col("amortization"), before)
    after = before - deduction
    return expanded.join(slots, "k").select(
        "loan_id", "employee_id", "payroll_period_id",
        deduction.cast(MONEY).alias("deduction"),
        (F.col("principal") - after).cast(MONEY).alias("accumulated_payment"),
        after.cast(MONEY).alias("balance_after"),
        F.when(after == 0, F.lit("PAID")).otherwise(F.lit("ACTIVE")).alias("loan_status"),
        F.col("k"))


def loan_status_update(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each loan after the ledger: last balance and PAID at zero; untouched loans as stored."""
    last = ledger.groupBy("loan_id").agg(
        F.max(F.struct("k", "balance_after")).alias("last"))
    joined = loans.join(last, F.col("id").cast("bigint") == F.col("loan_id"), "left")
    touched = F.col("last").isNotNull()
    new_balance = F.col("last.balance_after")
    return joined.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("employee_id").cast("bigint").alias("employee_id"),
        F.col("loan_type"),
        F.col("principal_amount").cast(MONEY).alias("principal_amount"),
        F.col("monthly_amortization").cast(MONEY).alias("monthly_amortization"),
        F.when(touched, new_balance).otherwise(F.col("balance")).cast(MONEY).alias("balance"),
        F.when(touched, F.when(new_balance == 0, F.lit("PAID")).otherwise(F.lit("ACTIVE")))
        .otherwise(F.col("status")).alias("status"))
