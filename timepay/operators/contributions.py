"""Government contributions and withholding tax from the yearly rate-band table.

``rate_bands`` is a small fixed reference table. Each band holds from its year
until the scheme's next one, and a row finds the band with
``lower_bound <= amount < upper_bound`` in one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepay.operators.employees import clean_upper
from timepay.operators.pay import MONEY, cents


def match_band(df: DataFrame, year: Column, amount: Column, bands: DataFrame, scheme: str,
               basis: str | None = None, status: Column | None = None) -> DataFrame:
    """Left-join the band of ``scheme`` holding ``amount``, from the latest year not after ``year``.

    Adds ``fixed_amount, rate, lower_bound, base_floor, base_cap`` (null
    without a band) and ``band_found``.
    """
    own = bands.where(clean_upper(F.col("scheme")) == scheme)
    # Each year's bands hold until the scheme's next year of bands.
    years = own.select("year").distinct().select("year", F.lead("year").over(
        Window.orderBy("year")).alias("_b_until"))
    b = own.join(years, "year")
    if basis is not None:
        b = b.where(clean_upper(F.col("basis")) == basis)
    b = b.select(
        F.col("year").cast("int").alias("_b_year"), "_b_until",
        clean_upper(F.col("tax_status")).alias("_b_status"),
        F.col("lower_bound").alias("_b_lower"), F.col("upper_bound").alias("_b_upper"),
        F.col("fixed_amount").alias("fixed_amount"), F.col("rate").alias("rate"),
        F.col("base_floor").alias("base_floor"), F.col("base_cap").alias("base_cap"),
        F.lit(True).alias("_b_hit"))
    keyed = df.withColumns({"_amount": amount, "_year": year})
    cond = ((F.col("_year") >= F.col("_b_year"))
            & (F.col("_b_until").isNull() | (F.col("_year") < F.col("_b_until")))
            & (F.col("_amount") >= F.col("_b_lower"))
            & (F.col("_b_upper").isNull() | (F.col("_amount") < F.col("_b_upper"))))
    if status is not None:
        keyed = keyed.withColumn("_status", status)
        cond = cond & (F.col("_status") == F.col("_b_status"))
    joined = keyed.join(F.broadcast(b), cond, "left")  # a fixed table of a few dozen rows
    return (joined.withColumn("band_found", F.coalesce(F.col("_b_hit"), F.lit(False)))
            .withColumnRenamed("_b_lower", "lower_bound")
            .drop("_b_year", "_b_until", "_b_status", "_b_upper", "_b_hit", "_amount", "_year", "_status"))


def _clamp(x: Column, low: Column, high: Column) -> Column:
    lowered = F.when(low.isNotNull(), F.greatest(x, low)).otherwise(x)
    return F.when(high.isNotNull(), F.least(lowered, high)).otherwise(lowered)


def monthly_item(amount: Column) -> Column:
    """Monthly contributions fall in the second half of the month (period from the 16th)."""
    return (F.when(~F.col("band_found"), F.lit(None).cast(MONEY))
            .when(F.dayofmonth("date_from") == 16, amount.cast(MONEY))
            .otherwise(F.lit(0).cast(MONEY)))


def contributions(rows: DataFrame, bands: DataFrame, scheme: str) -> DataFrame:
    """``rows`` (employee_id, payroll_period_id, date_to, date_from, salary[, override])
    with ``amount`` and ``band_found`` of the scheme."""
    banded = match_band(rows, F.year("date_to"), F.col("salary"), bands, scheme)
    salary = F.col("salary")
    if scheme == "SSS":
        amount = F.col("fixed_amount")
    elif scheme == "PHILHEALTH":
        amount = cents(F.col("rate") * _clamp(salary, F.col("base_floor"), F.col("base_cap")))
    elif scheme == "PAGIBIG":
        standard = cents(F.col("rate") * F.when(F.col("base_cap").isNotNull(),
                                                F.least(salary, F.col("base_cap"))).otherwise(salary))
        amount = F.coalesce(F.col("override").cast(MONEY), standard) \
            if "override" in rows.columns else standard
    else:
        raise ValueError(f"unknown scheme {scheme}")
    return banded.withColumn("amount", monthly_item(amount))


def band_tax(df: DataFrame, taxable: Column, status: Column, year: Column,
             bands: DataFrame, basis: str) -> DataFrame:
    """Tax on ``taxable`` from the WTAX band of ``basis`` and tax status; null without a band."""
    banded = match_band(df, year, taxable, bands, "WTAX",
                        basis=basis, status=status)
    tax = F.col("fixed_amount") + F.col("rate") * (taxable - F.col("lower_bound"))
    return banded.withColumn("tax", F.when(F.col("band_found"), cents(tax)))
