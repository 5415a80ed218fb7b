"""Pay lines from attendance facts, salaries, holidays and leave.

Salaries are looked up *as of* a day: each employee's salary changes become
non-overlapping segments ``[effective_date, next effective_date)`` and a day
finds its segment by an equi-join on employee id plus a range condition, so
the join fans out per employee only, never across employees.

Money is decimal throughout. Per-day amounts are summed unrounded and rounded
half up to cents once per employee and period, as the pay rules require.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepay.operators.employees import clean_upper
from timepay.operators.policy import IN_FORCE

MONEY = "decimal(12,2)"
DAYS = "decimal(5,2)"
# Rate rule: daily rate = monthly salary x 12 / working days per year divisor.
MONTHS_PER_YEAR = 12
DEFAULT_DIVISOR = IN_FORCE.rate_divisor
HOURS_PER_DAY = 8

OVERTIME_PREMIUM = "1.25"
NIGHT_DIFF_RATE = "0.10"
# Holiday premiums on top of basic pay, and the factor on holiday overtime.
REGULAR_HOLIDAY_PREMIUM = "1.00"
SPECIAL_HOLIDAY_PREMIUM = "0.30"
HOLIDAY_OVERTIME_FACTOR = "1.30"
HOLIDAY_HOURS_CAP_MINUTES = 480


def cents(x: Column) -> Column:
    """Round half up to 2 places (decimal rounding) as money."""
    return F.round(x.cast("decimal(38,10)"), 2).cast(MONEY)


def factor(value: str) -> Column:
    return F.lit(value).cast("decimal(6,4)")


def daily_rate(salary: Column, divisor: int = DEFAULT_DIVISOR) -> Column:
    """Unrounded daily rate of a monthly salary, to at least 10 decimals."""
    return salary.cast("decimal(20,10)") * F.lit(MONTHS_PER_YEAR) / F.lit(divisor)


def hourly_rate(salary: Column, divisor: int = DEFAULT_DIVISOR) -> Column:
    return daily_rate(salary, divisor) / F.lit(HOURS_PER_DAY)


def salary_segments(changes: DataFrame, by: tuple[str, ...] = ("employee_id",)) -> DataFrame:
    """Salary in force from each effective date until the next, per employee (and what else ``by`` names).

    Changes without an effective date or salary are no candidates. Among
    changes sharing an effective date the latest ``updated_at`` wins, then
    the highest change_id, so repeated rows change nothing.
    """
    dated = changes.where(F.col("effective_date").isNotNull()
                          & F.col("monthly_salary").isNotNull())
    per_date = dated.withColumn("employee_id", F.col("employee_id").cast("bigint")).groupBy(
        *by, "effective_date").agg(
        F.max(F.struct("updated_at", F.col("change_id").cast("bigint").alias("change_id"),
                       F.col("monthly_salary").cast(MONEY).alias("salary"))).alias("w"))
    order = Window.partitionBy(*by).orderBy("effective_date")
    return per_date.select(
        *[F.col(k).alias(f"_seg_{k}") for k in by],
        F.col("effective_date").alias("_seg_from"),
        F.lead("effective_date").over(order).alias("_seg_until"),
        F.col("w.salary").alias("_seg_salary"))


def salary_as_of(keys: DataFrame, date_col: str, employees: DataFrame,
                 changes: DataFrame, name: str = "monthly_salary",
                 by: tuple[str, ...] = ("employee_id",), dealt: bool = False) -> DataFrame:
    """``keys`` (holding ``employee_id`` and ``date_col``) with the salary in force that day.

    ``by`` names columns of both ``keys`` and ``changes``: only changes equal in them count.
    ``dealt``: ``keys`` are partitioned by employee already. Each task then looks them up among
    the few salaries of its employees, and neither sorts nor moves them.

    Without a dated change the employee master's salary applies, null as 0.00.
    """
    seg = salary_segments(changes, by)
    same = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_seg_{k}") for k in by])
    hit = (same & (F.col(date_col) >= F.col("_seg_from"))
           & (F.col("_seg_until").isNull() | (F.col(date_col) < F.col("_seg_until"))))
    base = employees.select(F.col("id").cast("bigint").alias("_base_employee"),
                            F.col("monthly_salary").cast(MONEY).alias("_base_salary"))
    if dealt:
        seg, base = seg.hint("shuffle_hash"), base.hint("shuffle_hash")
    joined = (keys.join(seg, hit, "left")
              .join(base, F.col("employee_id") == F.col("_base_employee"), "left"))
    salary = F.coalesce(F.col("_seg_salary"), F.col("_base_salary"), F.lit(0).cast(MONEY))
    return joined.select(*keys.columns, salary.cast(MONEY).alias(name))


def effective_salary(calendar: DataFrame, employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Monthly salary in force per employee and calendar day of the schedule calendar."""
    days = calendar.select("employee_id", "calendar_date")
    return salary_as_of(days, "calendar_date", employees, changes)


def pay_rates(masterfile: DataFrame, divisor: int = DEFAULT_DIVISOR) -> DataFrame:
    """Daily and hourly rates of each employee's current salary, each rounded from the exact value."""
    salary = F.coalesce(F.col("monthly_salary"), F.lit(0)).cast(MONEY)
    return masterfile.select(
        F.col("id").cast("bigint").alias("employee_id"), salary.alias("monthly_salary"),
        cents(daily_rate(salary, divisor)).alias("daily_rate"),
        cents(hourly_rate(salary, divisor)).alias("hourly_rate"))


def basic_pay(salaried_days: DataFrame) -> DataFrame:
    """Half the mean monthly salary over each employee's days in a period.

    ``salaried_days`` holds employee_id, payroll_period_id and monthly_salary.
    """
    return salaried_days.groupBy("employee_id", "payroll_period_id").agg(
        cents(F.avg(F.col("monthly_salary").cast("decimal(20,6)")) / F.lit(2)).alias("basic_pay"))


def holiday_types(holidays: DataFrame) -> DataFrame:
    """One row per holiday date: REGULAR if any row says so, else SPECIAL, else OTHER."""
    kind = clean_upper(F.col("holiday_type"))
    return holidays.groupBy(F.col("holiday_date").alias("day")).agg(
        F.when(F.max(kind == "REGULAR"), F.lit("REGULAR"))
        .when(F.max(kind == "SPECIAL"), F.lit("SPECIAL"))
        .otherwise(F.lit("OTHER")).alias("holiday_type"))


def with_holiday_type(facts: DataFrame, holidays: DataFrame) -> DataFrame:
    return facts.join(holiday_types(holidays).withColumnRenamed("day", "attendance_date"),
                      "attendance_date", "left")


def on_holiday() -> Column:
    return F.col("holiday_type").isNotNull()


def on_counted_day() -> Column:
    """A workday that is no holiday: late arrival and early departure cost pay."""
    return F.coalesce(F.col("is_workday"), F.lit(False)) & ~on_holiday()


def money_sum(times: Column, where: Column) -> Column:
    """The sum of ``monthly_salary`` times a whole number over the rows ``where`` it counts; 0.00 without any.

    Summing cents as longs takes a fraction of the time of wide decimals. A month of days
    stays far below their limit at any salary that the money type holds.
    """
    in_cents = (F.col("monthly_salary").cast(MONEY) * 100).cast("bigint")
    total = F.coalesce(F.sum(F.when(where, times.cast("bigint") * in_cents)), F.lit(0))
    return (total.cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(22,2)")


def fact_line_sums(divisor: int | Column = DEFAULT_DIVISOR, overtime_premium: str = OVERTIME_PREMIUM,
                   night_rate: str = NIGHT_DIFF_RATE) -> dict[str, Column]:
    """The aggregate of each attendance-based pay line, over fact days with their ``monthly_salary``.

    Minutes times salary in cents is summed exactly, in whole numbers; premiums and the rate's
    one division come last.
    """
    regular = F.col("holiday_type") == "REGULAR"
    special = F.col("holiday_type") == "SPECIAL"
    holiday_minutes = F.greatest(
        F.least(F.coalesce(F.col("worked_minutes"), F.lit(0)) - F.col("overtime_minutes"),
                F.lit(HOLIDAY_HOURS_CAP_MINUTES)), F.lit(0))
    minutes_in_year = (F.lit(divisor) * HOURS_PER_DAY * 60).cast("decimal(8,0)")

    def total(minutes: Column, *weights: tuple[Column, Column]) -> Column:
        """The minutes paid, each of ``weights`` being a factor and where it applies."""
        weighed = [money_sum(minutes, where) * weight for weight, where in weights]
        earned = reduce(lambda a, b: a + b, weighed).cast("decimal(26,8)")
        return cents(earned * F.lit(MONTHS_PER_YEAR).cast("decimal(2,0)") / minutes_in_year)

    def overtime_factor(premium: str) -> Column:
        return ((F.lit(1) + factor(premium)) * factor(HOLIDAY_OVERTIME_FACTOR)).cast("decimal(8,4)")

    plain = factor("1")
    minutes_pay = {
        "tardiness_deduction": (F.col("tardiness_minutes"), (plain, on_counted_day())),
        "undertime_deduction": (F.col("undertime_minutes"), (plain, on_counted_day())),
        "overtime_pay": (F.col("overtime_minutes"), (factor(overtime_premium), ~on_holiday())),
        "night_diff_pay": (F.col("night_diff_minutes"), (factor(night_rate), F.lit(True))),
        "regular_holiday_pay": (holiday_minutes, (factor(REGULAR_HOLIDAY_PREMIUM), regular)),
        "special_holiday_pay": (holiday_minutes, (factor(SPECIAL_HOLIDAY_PREMIUM), special)),
        "holiday_overtime_pay": (F.col("overtime_minutes"), (overtime_factor(REGULAR_HOLIDAY_PREMIUM), regular),
                                 (overtime_factor(SPECIAL_HOLIDAY_PREMIUM), special)),
    }
    return {name: total(*line) for name, line in minutes_pay.items()}


def whole_holiday_pay() -> Column:
    return (F.col("regular_holiday_pay") + F.col("special_holiday_pay")
            + F.col("holiday_overtime_pay")).cast(MONEY)


def fact_pay_lines(facts: DataFrame, holidays: DataFrame, divisor: int = DEFAULT_DIVISOR,
                   overtime_premium: str = OVERTIME_PREMIUM,
                   night_rate: str = NIGHT_DIFF_RATE) -> DataFrame:
    """Every attendance-based pay line per employee and period, in one aggregation.

    ``facts`` holds the attendance facts with ``payroll_period_id``,
    ``worked_minutes``, ``is_workday`` and the day's ``monthly_salary``.
    Flags tell which lines a period has a day for: ``counted_days`` (workdays
    that are no holiday), ``plain_days`` (no holiday) and ``holiday_days``.
    """
    sums = fact_line_sums(divisor, overtime_premium, night_rate)
    return with_holiday_type(facts, holidays).groupBy("employee_id", "payroll_period_id").agg(
        *[total.alias(name) for name, total in sums.items()],
        F.count_if(on_counted_day()).alias("counted_days"),
        F.count_if(~on_holiday()).alias("plain_days"),
        F.count_if(on_holiday()).alias("holiday_days"),
        F.count(F.lit(1)).alias("fact_days"),
    ).withColumn("holiday_pay", whole_holiday_pay())


LEAVE_TYPES = ["VL", "SL", "LWOP"]
UNPAID_TYPE = "LWOP"
SICK_LEAVE_CAP_DAYS = 10


def leave_usage(leave_ledger: DataFrame) -> DataFrame:
    """Approved filings applied to the yearly credit of their type in date order.

    A filing is paid from what remains of the credit after every earlier
    filing (by leave_date, then leave_id); the rest is unpaid. Cumulative
    paid days before a filing are ``min(credit, days filed before)``, so a
    running sum over a per-employee, type and year window settles every
    filing without iteration. Returns the filings with ``paid_days`` and
    ``unpaid_days``; unpaid leave is wholly unpaid.
    """
    typed = leave_ledger.withColumns({
        "leave_type": clean_upper(F.col("leave_type")),
        "employee_id": F.col("employee_id").cast("bigint"),
        "year": F.year("leave_date"),
    }).where(F.col("leave_type").isin(LEAVE_TYPES))
    credits = (typed.where(clean_upper(F.col("entry_kind")) == "CREDIT")
               .groupBy("employee_id", "leave_type", "year")
               .agg(F.sum(F.col("days").cast("decimal(12,2)")).alias("credit")))
    filings = typed.where((clean_upper(F.col("entry_kind")) == "FILING")
                          & (clean_upper(F.col("status")) == "APPROVED"))
    order = (Window.partitionBy("employee_id", "leave_type", "year")
             .orderBy("leave_date", "leave_id")
             .rowsBetween(Window.unboundedPreceding, -1))
    days = F.col("days").cast("decimal(12,2)")
    before = F.coalesce(F.sum(days).over(order), F.lit(0))
    left = F.greatest(F.coalesce(F.col("credit"), F.lit(0)) - before, F.lit(0))
    paid = F.when(F.col("leave_type") == UNPAID_TYPE, F.lit(0)).otherwise(F.least(days, left))
    return (filings.join(credits, ["employee_id", "leave_type", "year"], "left")
            .select(F.col("leave_id").cast("bigint").alias("leave_id"), "employee_id",
                    "leave_date", "leave_type", "year",
                    paid.cast(DAYS).alias("paid_days"),
                    (days - paid).cast(DAYS).alias("unpaid_days")))


def sick_leave_credits(leave_ledger: DataFrame, year: int) -> DataFrame:
    """SL credit days per employee in ``year``."""
    return (leave_ledger.where((clean_upper(F.col("entry_kind")) == "CREDIT")
                               & (clean_upper(F.col("leave_type")) == "SL")
                               & (F.year("leave_date") == year))
            .groupBy(F.col("employee_id").cast("bigint").alias("employee_id"))
            .agg(F.sum(F.col("days").cast("decimal(12,2)")).alias("credit")))


def unused_sick_leave(leave_ledger: DataFrame, usage: DataFrame, year: int,
                      cap: int = SICK_LEAVE_CAP_DAYS) -> DataFrame:
    """``unused_days`` of each employee's sick leave credit after the paid days of ``usage``, at most ``cap``."""
    used = (usage.where((F.col("leave_type") == "SL") & (F.col("year") == year))
            .groupBy("employee_id").agg(F.sum("paid_days").alias("used")))
    left = F.greatest(F.col("credit") - F.coalesce("used", F.lit(0)), F.lit(0))
    return sick_leave_credits(leave_ledger, year).join(used, "employee_id", "left").select(
        "employee_id", F.least(left, F.lit(cap)).cast(DAYS).alias("unused_days"))


def leave_conversion(unused: DataFrame) -> DataFrame:
    """What the ``unused_days`` are worth at the daily rate of each row's ``monthly_salary``."""
    return unused.select("employee_id", "unused_days", cents(
        F.col("unused_days") * daily_rate(F.col("monthly_salary"))).alias("conversion"))


ENTRY_TYPES = {"allowance": "ALLOWANCE", "bonus": "BONUS", "adjustment": "ADJUSTMENT"}


def period_extras(pay_entries: DataFrame) -> DataFrame:
    """Allowance, bonus and signed adjustment totals per employee and period; every entry counts."""
    kind = clean_upper(F.col("entry_type"))
    return pay_entries.groupBy(
        F.col("employee_id").cast("bigint").alias("employee_id"),
        F.col("payroll_period_id").cast("bigint").alias("payroll_period_id"),
    ).agg(*[
        F.coalesce(F.sum(F.when(kind == label, F.col("amount").cast(MONEY))), F.lit(0))
        .cast(MONEY).alias(name) for name, label in ENTRY_TYPES.items()])
