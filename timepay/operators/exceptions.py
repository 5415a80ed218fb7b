"""What to look at before a payroll is released.

Every check gives rows of ``employee_id``, the day or the payroll period concerned,
``issue`` and ``items``, so that all of them are dated and counted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepay.operators.employees import clean_upper


def found(rows: DataFrame, issue: str, *place: str | Column, items: Column | None = None) -> DataFrame:
    """``rows`` as findings of one kind; ``place`` is the column with the day or period."""
    return rows.select(F.col("employee_id").cast("bigint").alias("employee_id"), *place, F.lit(issue).alias("issue"),
                       (F.lit(1) if items is None else items).cast("bigint").alias("items"))


def repeats(rows: DataFrame, row_id: str, alike: dict[str, Column]) -> DataFrame:
    """Groups of rows equal in ``alike``, null equal to null, with how many repeat one of a lower ``row_id``."""
    ids = rows.groupBy(*[c.alias(name) for name, c in alike.items()], row_id).agg(F.count("*").alias("n"))
    return (ids.groupBy(*alike).agg((F.sum("n") - F.min_by("n", row_id)).alias("repeats"))
            .where("repeats > 0"))


def approved_filings(leave_ledger: DataFrame) -> DataFrame:
    return leave_ledger.where((clean_upper(F.col("entry_kind")) == "FILING")
                              & (clean_upper(F.col("status")) == "APPROVED")).select(
        "leave_id", F.col("employee_id").cast("bigint").alias("employee_id"), F.col("leave_date").alias("day"),
        clean_upper(F.col("leave_type")).alias("leave_type"), "days")


def dated_exceptions(shifts: DataFrame, leave_ledger: DataFrame, salaries: DataFrame) -> DataFrame:
    """Findings that belong to a ``day``.

    MISSING_PUNCH: a shift with one punch instant only. LEAVE_WORKED: a full day's leave
    with attendance. LEAVE_REPEATED: leave filed again for the same day. NO_SALARY: a
    scheduled day with a salary of 0.

    ``shifts`` has a day of an employee once. It is much larger than the filings, which are what tasks hold in memory.
    """
    attended = shifts.select("employee_id", F.col("shift_date").alias("day"), "first_in", "last_out")
    filings = approved_filings(leave_ledger)
    same_leave = {c: F.col(c) for c in ("employee_id", "leave_type", "day", "days")}
    again = repeats(filings, "leave_id", same_leave)
    return (found(attended.where("first_in = last_out"), "MISSING_PUNCH", "day")
            .union(found(attended.join(filings.where("days >= 1").hint("shuffle_hash"), ["employee_id", "day"]),
                         "LEAVE_WORKED", "day"))
            .union(found(again, "LEAVE_REPEATED", "day", items=F.col("repeats")))
            .union(found(salaries.where("monthly_salary = 0"), "NO_SALARY", F.col("calendar_date").alias("day"))))


def period_exceptions(run: DataFrame, attended: DataFrame, separations: DataFrame,
                      pay_entries: DataFrame) -> DataFrame:
    """Findings that belong to a ``payroll_period_id``.

    NO_TAX_BAND and NEGATIVE_NET are marks of the run. NO_ATTENDANCE: paid without a shift
    in the period (``attended`` holds employees and periods with one). SEPARATED: paid for a
    period that starts on or after the separation. ENTRY_REPEATED: the same entry again.
    """
    period = "payroll_period_id"
    same_entry = {"employee_id": F.col("employee_id"), period: F.col(period).cast("bigint"),
                  "entry_type": clean_upper(F.col("entry_type")), "amount": F.col("amount"), "note": F.col("note")}
    again = repeats(pay_entries, "entry_id", same_entry)
    return (found(run.where("not band_found"), "NO_TAX_BAND", period)
            .union(found(run.where("negative_net"), "NEGATIVE_NET", period))
            .union(found(run.join(attended, ["employee_id", period], "left_anti"), "NO_ATTENDANCE", period))
            .union(found(run.join(separations, "employee_id").where("date_from >= separated_on"), "SEPARATED", period))
            .union(found(again, "ENTRY_REPEATED", period, items=F.col("repeats"))))
