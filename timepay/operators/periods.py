"""Payroll periods: which period each day belongs to.

Periods are expanded to one row per day (a few hundred rows for a year) so
that facts find their period by an equi-join on the date instead of a range
join; adaptive execution broadcasts the day table while it stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_days(periods: DataFrame) -> DataFrame:
    """``(day, payroll_period_id, date_from, date_to)`` for every day of every period."""
    return periods.where(F.col("date_from") <= F.col("date_to")).select(
        F.explode(F.sequence("date_from", "date_to")).alias("day"),
        F.col("id").cast("bigint").alias("payroll_period_id"),
        "date_from", "date_to",
    )


def with_period(df: DataFrame, date_col: str, periods: DataFrame, *more: str) -> DataFrame:
    """Rows of ``df`` with the ``payroll_period_id`` whose inclusive range holds ``date_col``.

    ``more`` may name ``date_from`` and ``date_to`` of the period.

    Rows outside every period drop out; a day in two periods counts in both.
    """
    days = period_days(periods).select(F.col("day").alias(date_col), "payroll_period_id", *more)
    return df.join(days, date_col)
