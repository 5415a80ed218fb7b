"""Labour cost by department: each payroll amount shared out by days, exact to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepay.functions.parsing import strip_text
from timepay.operators.pay import MONEY

KEYS = ["payroll_period_id", "employee_id"]


def department_days(days: DataFrame, employees: DataFrame, changes: DataFrame) -> DataFrame:
    """``days`` (employee_id, payroll_period_id, day) counted by the department of each day.

    A day belongs to the department of the latest change in effect: by effective date, then
    ``updated_at``, then ``change_id``; without one, to that of the employee master. Names are
    compared without outer white space and in upper case; a blank one is none.
    """
    per_date = changes.where("effective_date is not null").groupBy(
        F.col("employee_id").cast("bigint").alias("employee_id"), "effective_date").agg(F.max(F.struct(
            "updated_at", F.col("change_id").cast("bigint").alias("change_id"), "department")).alias("change"))
    order = Window.partitionBy("employee_id").orderBy("effective_date")
    held = per_date.withColumn("until", F.lead("effective_date").over(order)).alias("held")
    in_effect = ((F.col("days.employee_id") == F.col("held.employee_id"))
                 & (F.col("day") >= F.col("effective_date")) & (F.col("until").isNull() | (F.col("day") < F.col("until"))))
    master = employees.select(F.col("id").cast("bigint").alias("employee_id"), F.col("department").alias("first_department"))
    name = F.upper(strip_text(F.when(F.col("change").isNotNull(), F.col("change.department"))
                              .otherwise(F.col("first_department"))))
    return (days.alias("days").join(held, in_effect, "left").select("days.*", "change")
            .join(master, "employee_id", "left")
            .groupBy(*KEYS, F.nullif(name, F.lit("")).alias("department")).agg(F.count("*").alias("days")))


def share_by_days(amounts: DataFrame, days: DataFrame, amount: str) -> DataFrame:
    """Each employee's ``amount`` of a period over the departments of ``days``, as ``cost``.

    Shares are rounded down to the cent. The cents left over go one each to the largest
    fractions dropped, ties to the first department in code-point order, none last, so that
    the shares add up exactly.
    """
    whole = Window.partitionBy(*KEYS)
    total = F.sum("days").over(whole)
    product = (F.col(amount) * 100).cast("decimal(20,0)") * F.col("days")
    dropped = F.pmod(product, F.col("all_days").cast("decimal(20,0)"))
    parts = (amounts.join(days, KEYS).withColumn("all_days", total).withColumn("dropped", dropped)
             .withColumn("cents", ((product - F.col("dropped")) / F.col("all_days")).cast("decimal(20,0)")))
    left = (F.col(amount) * 100).cast("decimal(20,0)") - F.sum("cents").over(whole)
    place = F.row_number().over(whole.orderBy(F.desc("dropped"), F.asc_nulls_last("department")))
    placed = parts.withColumns({"left": left, "place": place})
    cost = F.col("cents") + F.when(F.col("place") <= F.col("left"), 1).otherwise(0)
    return placed.select(*KEYS, "department", "days", (cost / 100).cast(MONEY).alias("cost"))
