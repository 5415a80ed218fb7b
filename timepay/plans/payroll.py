"""The payroll run and the reports built on it.

A run is one linear plan. Scheduled days, attendance facts, absences and leave become
lines, which are dealt out by employee. So a task meets the salaries and the sums of its own
employees only. Contributions, tax and net pay follow row by row. The schedule calendar and the
shifts, which feed several kinds of lines, are saved first.

A run can apply several sets of pay rules at once. They differ only in columns of the
lines, so comparing two of them costs one run, not two.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.operators import contributions as contrib
from timepay.operators import loans as loan_ops
from timepay.operators import pay
from timepay.operators import payroll as run_ops
from timepay.operators import shifts as shift_ops
from timepay.operators.absences import before_separation, required_days, separation_dates
from timepay.operators.allocation import department_days, share_by_days
from timepay.operators.employees import clean_upper, with_latest_state
from timepay.operators.exceptions import dated_exceptions, period_exceptions
from timepay.operators.pay import MONEY, cents
from timepay.operators.periods import with_period
from timepay.operators.policy import IN_FORCE, PayPolicy, with_policies
from timepay.plans import attendance as att
from timepay.plans.dtr import batch_import, raw_logs
from timepay.plans.pay import YEAR
from timepay.plans.people import masterfile
from timepay.session import saved, scratch_folder
from timepay.sinks.tables import replace_partitions, upsert, with_month
from timepay.sources.tables import read_table, spread_to_expand

KEYS = ["employee_id", "payroll_period_id"]
SCHEMES = ("SSS", "PHILHEALTH", "PAGIBIG")
SECONDS_PER_DAY = 86400
# Columns of a policy that act on a shift and its pay.
RULES = ("grace_minutes", "long_span_minutes", "rate_divisor")

# The rules that payroll_policy_comparison proposes unless told otherwise.
PROPOSED = PayPolicy(grace_minutes=15, long_span_minutes=240, rate_divisor=264)
# Pay is settled with what is known this many days after a period ends.
PAYMENT_LAG_DAYS = 6


def utc_day(instant: str) -> Column:
    """Days from 1970-01-01 to the UTC day of a timestamp, whatever the session's time zone."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY)


def was_known(day: Column) -> Column:
    """Whether something recorded on ``day`` (see :func:`utc_day`) was known when the period was paid."""
    cutoff = F.unix_date("date_to") + F.col("known_after_days")
    return F.col("known_after_days").isNull() | (day < cutoff)


class PayRun:
    """One payroll computation over the tables of a folder, for one or more policies."""

    def __init__(self, spark: SparkSession, base_dir: str, policies: tuple[PayPolicy, ...] = (IN_FORCE,),
                 last_days: DataFrame | None = None):
        """``last_days`` (employee_id, separated_on) limits the run to these employees and their employment."""
        self.spark = spark
        self.base_dir = base_dir
        self.policies = policies
        self.last_days = last_days
        self.has_cutoffs = any(p.known_after_days is not None for p in policies)
        # With cutoffs, each period of each scenario has its own view of changes and punches.
        self.view = ("payroll_period_id", "scenario") if self.has_cutoffs else ()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def employed(self, days: DataFrame, date_col: str) -> DataFrame:
        """``days`` up to each employee's last day; all of them in a run without last days."""
        if self.last_days is None:
            return days
        return (days.join(self.last_days, "employee_id")
                .where(F.col(date_col) <= F.col("separated_on")).drop("separated_on"))

    def by_policy(self, days: DataFrame, date_col: str, *period_columns: str) -> DataFrame:
        """``days`` with their payroll period, in their scenarios where these know different records."""
        return self.in_scenarios(with_period(days, date_col, self.periods, *period_columns))

    def in_scenarios(self, lines: DataFrame, priced: bool = False) -> DataFrame:
        """``lines`` once for each policy: with cutoffs before they are ``priced``, else after, so that fewer are moved."""
        return with_policies(lines, self.policies) if priced != self.has_cutoffs else lines

    @property
    def periods(self) -> DataFrame:
        return self.table("payroll_periods")

    @cached_property
    def changes(self) -> DataFrame:
        """Employee changes; with cutoffs, once for each period and scenario that knows them."""
        changes = self.table("employee_changes")
        if not self.has_cutoffs:
            return changes
        periods = self.periods.select(F.col("id").cast("bigint").alias("payroll_period_id"), "date_to")
        views = F.broadcast(with_policies(periods, self.policies))  # a fixed table of two rows a month
        return changes.join(views, was_known(utc_day("updated_at"))).select(*changes.columns, *self.view)

    @property
    def schedules(self) -> DataFrame:
        """The schedules that punches are held against, as runs of days."""
        runs = att.schedules_held(self.spark, self.base_dir)
        if self.last_days is None:
            return runs
        return (runs.join(self.last_days, "employee_id").where("calendar_date <= separated_on")
                .withColumn("last_date", F.least("last_date", "separated_on")).drop("separated_on"))

    @cached_property
    def calendar(self) -> DataFrame:
        return saved(self.employed(att.calendar(self.spark, self.base_dir), "calendar_date"), "calendar")

    @cached_property
    def shifts(self) -> DataFrame:
        """Attended shifts; with cutoffs, as each period of each scenario knows them."""
        raw, employees = raw_logs(self.spark, self.base_dir), self.table("employees")
        if not self.has_cutoffs:
            return saved(self.employed(
                shift_ops.shift_attendance(raw, employees, self.schedules), "shift_date"), "shifts")
        landed = self.table("dtr_files").select("file_id", utc_day("landed_at").alias("landed_day"))
        punches = shift_ops.punches_by_shift(raw.join(landed, "file_id"), employees, self.schedules, "landed_day")
        spans = shift_ops.shift_spans(punches, "landed_day")
        known = self.by_policy(spans, "shift_date", "date_to").where(was_known(F.col("landed_day")))
        return saved(shift_ops.merged_spans(known, *self.view, *RULES), "shifts")

    @property
    def facts(self) -> DataFrame:
        """The daily attendance facts under the first policy, for a run without cutoffs."""
        rules = self.policies[0]
        return shift_ops.attendance_facts(shift_ops.shift_measures(
            self.shifts, rules.grace_minutes, rules.long_span_minutes))

    # --- lines ------------------------------------------------------------

    def fact_lines(self) -> DataFrame:
        """The attendance facts of each policy with the salary of their day.

        Facts take less room than shifts, so they are what is dealt out, unless several policies
        would make several facts of a shift.
        """
        def facts(shifts: DataFrame, *more: str) -> DataFrame:
            measured = shift_ops.shift_measures(shifts, F.col("grace_minutes"), F.col("long_span_minutes"))
            found = shift_ops.attendance_facts(measured, "payroll_period_id", "scenario", "rate_divisor", *more)
            return pay.with_holiday_type(found, self.table("holidays")).withColumnRenamed(
                "attendance_date", "day").withColumn("attended", F.lit(True))

        if self.has_cutoffs:
            return self.priced(facts(self.shifts), "day")
        shifts = self.by_policy(self.shifts, "shift_date")
        if len(self.policies) == 1:
            return self.priced(facts(self.in_scenarios(shifts, priced=True)), "day")
        return facts(self.in_scenarios(self.priced(shifts, "shift_date"), priced=True), "monthly_salary")

    def absence_lines(self) -> DataFrame:
        required = self.by_policy(required_days(self.calendar, self.table("employees"), self.table("leave_ledger"),
                                                self.table("holidays")), "day")
        attended = self.shifts.select("employee_id", F.col("shift_date").alias("day"), *self.view)
        return (before_separation(required, self.changes, *self.view)
                .join(attended, ["employee_id", "day", *self.view], "left_anti").withColumn("absent", F.lit(True)))

    def leave_lines(self) -> DataFrame:
        filings = self.employed(pay.leave_usage(self.table("leave_ledger")), "leave_date")
        return self.by_policy(filings.select("employee_id", F.col("leave_date").alias("day"), "unpaid_days"), "day")

    def loan_ledger(self) -> DataFrame:
        ledger = loan_ops.loan_ledger(self.table("loans"), self.periods)
        if self.last_days is None:
            return ledger
        starts = self.periods.select(F.col("id").cast("bigint").alias("payroll_period_id"), "date_from")
        return self.employed(ledger.join(starts, "payroll_period_id"), "date_from").drop("date_from")

    def salary_on(self, rows: DataFrame, date_col: str, name: str = "monthly_salary") -> DataFrame:
        return pay.salary_as_of(rows, date_col, self.table("employees"), self.changes, name,
                                by=("employee_id", *self.view))

    def priced(self, lines: DataFrame, date_col: str) -> DataFrame:
        """``lines`` with the salary of their day, dealt out by employee unless each period has its own view of salaries."""
        if self.has_cutoffs:
            return self.salary_on(lines, date_col)
        return pay.salary_as_of(spread_to_expand(lines, "employee_id"), date_col, self.table("employees"), self.changes,
                                dealt=True)

    @cached_property
    def totals(self) -> DataFrame:
        """Every earning and deduction that needs no band table, per employee, period and scenario.

        Only employees with a scheduled day in the period are paid.
        """
        scheduled = self.by_policy(self.calendar.select("employee_id", F.col("calendar_date").alias("day")), "day")
        dated = [scheduled.withColumn("scheduled", F.lit(True)), self.absence_lines(), self.leave_lines()]
        merge = lambda a, b: a.unionByName(b, allowMissingColumns=True)
        undated = merge(pay.period_extras(self.table("pay_entries")),
                        self.loan_ledger().select(*KEYS, F.col("deduction").alias("loan_deduction")))
        unmeasured = self.priced(reduce(merge, [*dated, self.in_scenarios(undated)]), "day")
        lines = merge(self.in_scenarios(unmeasured, priced=True), self.fact_lines())
        salary, divisor = F.col("monthly_salary"), F.col("rate_divisor")
        in_total = lambda x: F.coalesce(F.sum(x), F.lit(0))
        a_year = pay.MONTHS_PER_YEAR
        sums = pay.fact_line_sums(divisor) | {
            "scheduled_days": F.count("scheduled"),
            "attended_days": F.count("attended"),
            "mean_salary": (pay.money_sum(F.lit(1), F.col("scheduled")) / F.nullif(F.count("scheduled"), F.lit(0))
                            ).cast("decimal(24,10)"),
            "absence_deduction": cents(pay.money_sum(F.lit(1), F.col("absent")) * a_year / divisor),
            "unpaid_leave_deduction": in_total(cents(F.col("unpaid_days") * salary * a_year / divisor)).cast(MONEY),
        } | {c: in_total(F.col(c)).cast(MONEY) for c in [*pay.ENTRY_TYPES, "loan_deduction"]}
        return (lines.groupBy(*KEYS, "scenario", "rate_divisor").agg(*[v.alias(k) for k, v in sums.items()])
                .where("scheduled_days > 0").withColumn("holiday_pay", pay.whole_holiday_pay()))

    def basic_pay(self, rows: DataFrame) -> DataFrame:
        """Half the mean salary of the scheduled days, for the days employed where employment ends in the period."""
        if self.last_days is None:
            return rows.withColumn("basic_pay", cents(F.col("mean_salary") / 2))
        days = F.date_diff("date_to", "date_from") + 1
        worked = F.date_diff(F.least("date_to", "separated_on"), "date_from") + 1
        return rows.join(self.last_days, "employee_id").withColumn(
            "basic_pay", cents(F.col("mean_salary") * worked / (days * 2))).drop("separated_on")

    # --- run --------------------------------------------------------------

    @cached_property
    def run(self) -> DataFrame:
        """Pay per employee, period and scenario with every component; ``tax`` is 0.00 without a band."""
        periods = self.periods.select(F.col("id").cast("bigint").alias("payroll_period_id"), "date_from", "date_to")
        rows = self.salary_on(self.basic_pay(self.totals.join(periods, "payroll_period_id")), "date_to", "salary")
        rows = with_latest_state(rows, self.table("employees"), self.changes,
                                 ["tax_status", "pagibig_override_amount"], ("employee_id", *self.view))
        rows = rows.withColumnRenamed("pagibig_override_amount", "override")
        bands = self.table("rate_bands")
        kept = rows.columns
        for scheme in SCHEMES:
            amount = F.coalesce("amount", F.lit(0)).cast(MONEY).alias(scheme.lower())
            rows = contrib.contributions(rows, bands, scheme).select(*kept, amount)
            kept = rows.columns
        rows = run_ops.gross(rows).withColumn("taxable", run_ops.taxable_pay())
        taxed = contrib.band_tax(rows, F.col("taxable"), clean_upper(F.col("tax_status")), F.year("date_to"),
                                 bands, "PERIOD")
        return run_ops.finish_run(taxed.withColumn("tax", F.coalesce("tax", F.lit(0)).cast(MONEY)))

    def annualized_tax(self, year: int = YEAR) -> DataFrame:
        totals = self.run.where(F.year("date_to") == year).groupBy("employee_id").agg(
            F.sum("taxable").cast(MONEY).alias("annual_taxable"), F.sum("tax").cast(MONEY).alias("withheld"),
            F.max("tax_status").alias("tax_status"))
        taxed = contrib.band_tax(totals, F.col("annual_taxable"), clean_upper(F.col("tax_status")), F.lit(year),
                                 self.table("rate_bands"), "ANNUAL")
        return taxed.select("employee_id", "annual_taxable", F.col("tax").alias("annual_tax"), "withheld",
                            (F.col("tax") - F.col("withheld")).cast(MONEY).alias("balance"))


def withholding_tax_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return PayRun(spark, base_dir).run.select(*KEYS, "taxable", F.when(F.col("band_found"), F.col("tax")).alias("tax"),
                                              "band_found")


def payroll_run_job(spark: SparkSession, base_dir: str,
                    runs_path: str | None = None) -> DataFrame:
    """Gross, deductions and net per employee and period, saved by period.

    They go to ``runs_path`` or a new scratch folder; only the periods computed are returned.
    """
    run = saved(PayRun(spark, base_dir).run.select(*run_ops.RUN_COLUMNS), "run")
    replace_partitions(run, runs_path or scratch_folder(spark, "payroll-runs"), ["payroll_period_id"])
    return run


def payroll_register_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_ops.payroll_register(PayRun(spark, base_dir).run, masterfile(spark, base_dir))


def payslips_job(spark: SparkSession, base_dir: str,
                 output_path: str | None = None) -> DataFrame:
    """Payslips, exported as one JSON document each by period to ``output_path`` or a scratch folder."""
    plan = PayRun(spark, base_dir)
    slips = saved(run_ops.payslips(plan.run, plan.table("employees"), plan.periods), "slips")
    slips.write.mode("overwrite").partitionBy("payroll_period_id").json(
        output_path or scratch_folder(spark, "payslips"))
    return slips


def thirteenth_month_pay_job(spark: SparkSession, base_dir: str, year: int = YEAR) -> DataFrame:
    plan = PayRun(spark, base_dir)
    return run_ops.thirteenth_month(plan.run, plan.periods, year)


def annualized_tax_job(spark: SparkSession, base_dir: str, year: int = YEAR) -> DataFrame:
    return PayRun(spark, base_dir).annualized_tax(year)


def _two_net_pays(plan: PayRun, first: str, second: str) -> DataFrame:
    """The net pay of a run's two scenarios side by side."""
    net = lambda i, name: F.max(F.when(F.col("scenario") == i, F.col("net_pay"))).alias(name)
    return plan.run.groupBy(*KEYS).agg(net(0, first), net(1, second))


def payroll_policy_comparison_job(spark: SparkSession, base_dir: str, proposed: PayPolicy = PROPOSED,
                                  in_force: PayPolicy = IN_FORCE) -> DataFrame:
    """Every net pay under the rules in force beside the one under the proposed rules."""
    both = _two_net_pays(PayRun(spark, base_dir, (in_force, proposed)), "net_pay", "proposed_net_pay")
    return both.withColumn("difference", (F.col("proposed_net_pay") - F.col("net_pay")).cast(MONEY))


def retroactive_pay_job(spark: SparkSession, base_dir: str, lag_days: int = PAYMENT_LAG_DAYS) -> DataFrame:
    """What is owed (or, negative, was overpaid) for each period because records arrived after it was paid.

    A period was paid from the files landed and the changes recorded before 00:00 UTC of
    the ``lag_days``-th day after its end. All periods, each with its own view of the
    records, are computed together.
    """
    plan = PayRun(spark, base_dir, (PayPolicy(known_after_days=lag_days), IN_FORCE))
    both = _two_net_pays(plan, "known_net", "due_net")
    return both.withColumn("back_pay", (F.col("due_net") - F.col("known_net")).cast(MONEY))


def payroll_exceptions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What makes a payroll doubtful, counted per period, employee and issue, to be read before its release.

    Dated findings count in the period that holds their day; those in no period are left out.
    """
    plan = PayRun(spark, base_dir)
    run = saved(plan.run.select(*KEYS, "date_from", "band_found", "negative_net", "attended_days"), "run")
    changes = plan.table("employee_changes")
    salaries = pay.effective_salary(plan.calendar, plan.table("employees"), changes)
    dated = with_period(dated_exceptions(plan.shifts, plan.table("leave_ledger"), salaries), "day", plan.periods)
    undated = period_exceptions(run, run.where("attended_days > 0").select(*KEYS), separation_dates(changes),
                                plan.table("pay_entries"))
    return (dated.drop("day").unionByName(undated).groupBy("payroll_period_id", "employee_id", "issue")
            .agg(F.sum("items").alias("item_count")))


def labor_cost_allocation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gross pay charged to the departments that the employee belonged to on the period's scheduled days."""
    plan = PayRun(spark, base_dir)
    days = with_period(plan.calendar.select("employee_id", F.col("calendar_date").alias("day")), "day", plan.periods)
    by_department = department_days(days, plan.table("employees"), plan.table("employee_changes"))
    return share_by_days(plan.run.select(*KEYS, "gross_pay"), by_department, "gross_pay")


def final_pay_job(spark: SparkSession, base_dir: str, year: int = YEAR) -> DataFrame:
    """Final pay of employees separated in ``year``; nothing after the separation date counts.

    remaining_salary is the net pay of the period holding the separation date, its
    basic pay cut to the days employed; loan balances still open after the
    deductions withheld until then are taken; sick leave unused by then is converted at the
    salary of that day; the 13th month is the year's net basic pay up to separation over
    twelve; the tax balance on pay up to separation is settled (negative: a refund). final_pay =
    remaining_salary + leave_conversion + thirteenth_month - open_loans - tax_balance.
    """
    changes, employees = (read_table(spark, base_dir, n) for n in ("employee_changes", "employees"))
    separated = saved(separation_dates(changes).where(F.year("separated_on") == year).join(
        employees.select(F.col("id").cast("bigint").alias("employee_id")), "employee_id", "left_semi"), "separated")
    plan = PayRun(spark, base_dir, last_days=separated)
    plan.run = saved(plan.run, "run")
    run = plan.run.join(separated, "employee_id")
    last = (run.where(F.col("separated_on").between(F.col("date_from"), F.col("date_to")))
            .groupBy("employee_id").agg(F.sum("net_pay").alias("remaining_salary")))
    net_basic = run.where(F.year("date_to") == year).groupBy("employee_id").agg(F.sum(
        F.col("basic_pay") - F.col("absence_deduction") - F.col("unpaid_leave_deduction"))
        .alias("net_basic"))
    loans = loan_ops.loan_status_update(plan.table("loans"), plan.loan_ledger())
    open_loans = (loans.where(clean_upper(F.col("status")) == "ACTIVE").groupBy("employee_id")
                  .agg(F.sum("balance").alias("open_loans")))
    ledger = plan.table("leave_ledger")
    unused = pay.unused_sick_leave(ledger, plan.employed(pay.leave_usage(ledger), "leave_date"), year)
    leave = pay.leave_conversion(plan.salary_on(unused.join(separated, "employee_id"), "separated_on"))
    tax = plan.annualized_tax(year).select("employee_id", F.col("balance").alias("tax_balance"))
    money = ["remaining_salary", "net_basic", "open_loans", "conversion", "tax_balance"]
    rows = separated
    for part in (last, net_basic, open_loans, leave.select("employee_id", "conversion"), tax):
        rows = rows.join(part, "employee_id", "left")
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY) for c in money})
    thirteenth = cents(F.col("net_basic") / 12)
    total = (F.col("remaining_salary") + F.col("conversion") + thirteenth
             - F.col("open_loans") - F.col("tax_balance"))
    return rows.select(
        "employee_id", F.col("separated_on").alias("separation_date"), "remaining_salary",
        F.col("conversion").alias("leave_conversion"), thirteenth.alias("thirteenth_month"),
        "open_loans", "tax_balance", total.cast(MONEY).alias("final_pay"))


def payroll_period_close_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Close the books of the landed periods, step by step, and return each period's totals.

    Imports the landed DTR files, then saves the attendance facts, the payroll runs, the
    loan deductions and the loans after them, each in its own folder of ``output_dir`` or
    of a new scratch folder. Each step replaces the months or periods that it computed, and
    loans always start from the landed table, so a close that broke off can be run again.
    ``employees``, ``gross_pay``, ``total_deductions``, ``loan_deductions`` and ``net_pay``
    are sums over the saved runs; ``negative_nets`` counts employees who would owe money.
    """
    base = (output_dir or scratch_folder(spark, "period-close")).rstrip("/")
    batch_import(spark, base_dir, f"{base}/dtr")
    plan = PayRun(spark, base_dir)
    replace_partitions(with_month(plan.facts.select(*shift_ops.FACT_COLUMNS), "attendance_date"),
                       f"{base}/attendance_facts", ["month"])
    run = saved(plan.run.select(*run_ops.RUN_COLUMNS), "run")
    replace_partitions(run, f"{base}/payroll_runs", ["payroll_period_id"])
    ledger = saved(plan.loan_ledger(), "ledger")
    replace_partitions(ledger.select(*loan_ops.LEDGER_COLUMNS), f"{base}/loan_ledger", ["payroll_period_id"])
    upsert(loan_ops.loan_status_update(plan.table("loans"), ledger), f"{base}/loans", ["id"],
           initial=plan.table("loans"))
    loans = ledger.groupBy("payroll_period_id").agg(F.sum("deduction").alias("loan_deductions"))
    totals = run.groupBy("payroll_period_id").agg(
        F.count("*").alias("employees"),
        *[F.sum(c).alias(c) for c in ("gross_pay", "total_deductions", "net_pay")],
        F.count_if("negative_net").alias("negative_nets"))
    return totals.join(loans, "payroll_period_id", "left").select(
        "payroll_period_id", "employees", "gross_pay", "total_deductions",
        F.coalesce("loan_deductions", F.lit(0)).cast("decimal(22,2)").alias("loan_deductions"),
        "net_pay", "negative_nets")
