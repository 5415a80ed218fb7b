"""Employee master data: conformed master, merged change feed, code resolution and checks.

Every operator here is keyed by employee id or code and built from joins and
algebraic aggregates; none gathers a group into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EMPLOYEE_TYPES = {
    "id": "bigint", "employee_code": "string", "first_name": "string", "last_name": "string",
    "department": "string", "position_title": "string", "employment_status": "string",
    "monthly_salary": "decimal(12,2)", "tax_status": "string", "sss_no": "string",
    "philhealth_no": "string", "pagibig_no": "string",
    "pagibig_override_amount": "decimal(10,2)", "created_at": "timestamp",
    "updated_at": "timestamp",
}

# Columns an HR change row restates in full; the master supplies the rest.
CHANGED_COLUMNS = [
    "department", "position_title", "employment_status", "monthly_salary", "tax_status",
    "pagibig_override_amount", "updated_at",
]

MASTERFILE_COLUMNS = [
    "id", "employee_code", "department", "position_title", "employment_status",
    "monthly_salary", "tax_status", "pagibig_override_amount", "created_at", "updated_at",
]


def clean_upper(col: Column) -> Column:
    """Trimmed, upper-cased text, for codes typed in varying case and padding."""
    return F.upper(F.trim(col))


def conform_employees(employees: DataFrame) -> DataFrame:
    """The employee master cast to its declared types; a null salary becomes 0.00."""
    cols = [F.col(c).cast(t).alias(c) for c, t in EMPLOYEE_TYPES.items()]
    out = employees.select(*cols)
    return out.withColumn("monthly_salary",
                          F.coalesce(F.col("monthly_salary"), F.lit(0).cast("decimal(12,2)")))


def employee_masterfile(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Each employee's latest recorded state from the master row and its change feed.

    The latest ``updated_at`` wins (null oldest); ties go to a change over the
    master row, then to the higher change_id. One ``max(struct)`` per id picks
    the winner, so feed order and repeated change rows never matter. Changes
    for ids not in the master drop out at the final join.
    """
    master = conform_employees(employees)

    def candidate(source: DataFrame, is_change: Column, change_id: Column) -> DataFrame:
        return source.select(
            F.col("id"),
            F.struct(
                F.col("updated_at").isNotNull().alias("dated"),
                F.col("updated_at").alias("at"),
                is_change.alias("is_change"),
                change_id.alias("change_id"),
                *[F.col(c).cast(EMPLOYEE_TYPES[c]).alias(c) for c in CHANGED_COLUMNS],
            ).alias("c"))

    from_master = candidate(master, F.lit(False), F.lit(None).cast("bigint"))
    from_feed = candidate(changes.withColumn("id", F.col("employee_id").cast("bigint")),
                          F.lit(True), F.col("change_id").cast("bigint"))
    latest = (from_master.unionByName(from_feed).groupBy("id")
              .agg(F.max("c").alias("c")))
    fixed = master.select("id", "employee_code", "created_at")
    return fixed.join(latest, "id").select(
        "id", "employee_code", *[F.col(f"c.{c}").alias(c) for c in CHANGED_COLUMNS[:-1]],
        "created_at", F.col("c.updated_at").alias("updated_at"))


def with_latest_state(rows: DataFrame, employees: DataFrame, changes: DataFrame, columns: list[str],
                      by: tuple[str, ...] = ("employee_id",)) -> DataFrame:
    """``rows`` with their employee's latest recorded ``columns``, as in :func:`employee_masterfile`.

    ``by`` names columns of both ``rows`` and ``changes``: only changes equal in them count.
    """
    recorded = [F.col("updated_at").isNotNull().alias("dated"), F.col("updated_at").alias("at")]
    values = [F.col(c).cast(EMPLOYEE_TYPES[c]).alias(c) for c in columns]
    feed = changes.withColumn("employee_id", F.col("employee_id").cast("bigint")).groupBy(*by).agg(
        F.max(F.struct(F.struct(*recorded).alias("at"), F.col("change_id").cast("bigint").alias("change_id"),
                       *values)).alias("_change"))
    master = employees.select(F.col("id").cast("bigint").alias("employee_id"),
                              F.struct(F.struct(*recorded).alias("at"), *values).alias("_master"))
    changed = F.col("_change").isNotNull() & (F.col("_change.at") >= F.col("_master.at"))
    return rows.join(feed, list(by), "left").join(master, "employee_id", "left").select(*rows.columns, *[
        F.when(changed, F.col(f"_change.{c}")).otherwise(F.col(f"_master.{c}")).alias(c) for c in columns])


def resolve_codes(keys: DataFrame, employees: DataFrame) -> DataFrame:
    """``keys`` (holding ``employee_code``) with the matching ``employee_id`` and ``known``.

    Codes match exactly, case and leading zeros included; unknown codes keep
    their rows with a null id.
    """
    ids = employees.select("employee_code", F.col("id").cast("bigint").alias("employee_id"))
    return (keys.join(ids, "employee_code", "left")
            .withColumn("known", F.col("employee_id").isNotNull()))


def resolve_employees(raw: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per cleaned employee code and date, mapped to an employee id where known."""
    days = raw.select("employee_code", "attendance_date").distinct()
    return resolve_codes(days, employees).select(
        "employee_code", "attendance_date", "employee_id", "known")


def unknown_dtr_codes(raw: DataFrame, employees: DataFrame) -> DataFrame:
    """Cleaned codes matching no employee, with row volume and first and last date."""
    volume = raw.groupBy("employee_code").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("attendance_date").alias("first_date"),
        F.max("attendance_date").alias("last_date"))
    return volume.join(employees.select("employee_code"), "employee_code", "left_anti")


# Spaces, and a middle initial at the end of a name with or without its period.
_SPACES = r"[\p{IsWhite_Space}]+"
_INITIAL = r" \p{L}\p{M}*\.?$"
# Compares text as people read it: case and the way an accent is stored don't matter, a missing accent does.
NAME_COLLATION = "UNICODE_CI"


def _name_key(name: Column) -> Column:
    return F.collate(F.trim(F.regexp_replace(name, _SPACES, " ")), NAME_COLLATION)


def _number_key(code: Column, pattern: str) -> Column:
    """The digits of a numeric code without leading zeros, null for other codes."""
    return F.when(code.rlike(pattern), F.regexp_replace(F.regexp_replace(code, r"\..*$", ""), "^0+(?=.)", ""))


def unknown_code_matches(raw: DataFrame, employees: DataFrame) -> DataFrame:
    """The employees that each unknown code of the log may belong to, by number and by name.

    ``same_number``: both codes are numbers and equal, as "1830.0" and "00001830" are.
    ``name_rows`` counts the code's rows named "last name, first name" like the employee,
    with or without a middle initial. Names and numbers meet in equi-joins on what is left
    of them, counted first, so no two rows are compared one by one.
    """
    named = raw.groupBy("employee_code", "employee_name").agg(F.count("*").alias("rows")).join(
        employees.select("employee_code"), "employee_code", "left_anti")
    volume = named.groupBy(F.col("employee_code").alias("dtr_code")).agg(F.sum("rows").alias("row_count"))
    people = employees.select(
        F.col("id").cast("bigint").alias("employee_id"), _number_key(F.col("employee_code"), "^[0-9]+$").alias("number"),
        _name_key(F.concat("last_name", F.lit(", "), "first_name")).alias("name"))
    numbers = volume.withColumn("number", _number_key(F.col("dtr_code"), r"^[0-9]+(\.0+)?$")).join(
        people, "number").select("dtr_code", "employee_id", F.lit(True).alias("same_number"), F.lit(0).alias("rows"))
    plain = F.trim(F.regexp_replace("employee_name", _SPACES, " "))
    spellings = F.array_distinct(F.array(plain, F.regexp_replace(plain, _INITIAL, "")))
    names = named.select(F.col("employee_code").alias("dtr_code"), "rows", F.explode(spellings).alias("name")).withColumn(
        "name", F.collate("name", NAME_COLLATION)).join(people, "name").select(
        "dtr_code", "employee_id", F.lit(False).alias("same_number"), "rows")
    found = numbers.union(names).groupBy("dtr_code", "employee_id").agg(
        F.max("same_number").alias("same_number"), F.sum("rows").alias("name_rows"))
    return found.join(volume, "dtr_code").select("dtr_code", "employee_id", "same_number", "name_rows", "row_count")


# Length limits of the employee master's text columns, in characters.
LENGTH_LIMITS = {
    "employee_code": 50, "sss_no": 50, "philhealth_no": 50, "pagibig_no": 50,
    "employment_status": 50, "first_name": 100, "last_name": 100, "department": 100,
    "position_title": 100,
}


def _violation(df: DataFrame, table: str, row_id: str, kind: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"),
                     F.col(row_id).cast("bigint").alias("row_id"),
                     F.lit(kind).alias("violation"))


def duplicate_ids(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is held by more than one row."""
    shared = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return _violation(shared, table, key, "DUPLICATE_ID")


def overlapping_assignments(assignments: DataFrame) -> DataFrame:
    """Schedule assignments sharing a day with another assignment of the same employee.

    One sort per employee replaces a pairwise self-join: sorted by start, a
    row overlaps an earlier one iff the running maximum end before it reaches
    its start, and a later one iff the next start falls within its range.
    Ranges ending before they start hold no day and take no part.
    """
    valid = assignments.where(F.col("end_date").isNull()
                              | (F.col("end_date") >= F.col("effective_date")))
    order = Window.partitionBy("employee_id").orderBy("effective_date", "id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    open_end = F.coalesce(F.col("end_date"), F.lit("9999-12-31").cast("date"))
    flagged = valid.select(
        "id", F.col("effective_date"), open_end.alias("last_day"),
        F.max(open_end).over(before).alias("prior_last"),
        F.lead("effective_date").over(order).alias("next_start"))
    hit = ((F.col("prior_last") >= F.col("effective_date"))
           | (F.col("next_start") <= F.col("last_day")))
    return _violation(flagged.where(hit), "employee_schedules", "id", "OVERLAP")


def constraint_violations(employees: DataFrame, assignments: DataFrame, schedules: DataFrame,
                          loans: DataFrame, pay_entries: DataFrame, leave_ledger: DataFrame,
                          changes: DataFrame) -> DataFrame:
    """Rows breaking declared keys, lengths and links, plus overlapping schedule assignments."""
    keyed = {
        "employees": (employees, "id"), "employee_schedules": (assignments, "id"),
        "schedules": (schedules, "id"), "loans": (loans, "id"),
        "pay_entries": (pay_entries, "entry_id"), "leave_ledger": (leave_ledger, "leave_id"),
        "employee_changes": (changes, "change_id"),
    }
    parts = [duplicate_ids(df, t, k) for t, (df, k) in keyed.items()]

    codes = employees.where(F.col("employee_code").isNotNull()).groupBy("employee_code").agg(
        F.count_distinct("id").alias("n")).where("n > 1")
    parts.append(_violation(employees.join(codes, "employee_code", "left_semi"),
                            "employees", "id", "DUPLICATE_CODE"))
    parts.append(_violation(
        employees.where(F.col("employee_code").isNull() | (F.col("employee_code") == "")),
        "employees", "id", "NULL_CODE"))
    too_long = reduce(lambda a, b: a | b, [
        F.coalesce(F.length(c) > n, F.lit(False)) for c, n in LENGTH_LIMITS.items()])
    parts.append(_violation(employees.where(too_long), "employees", "id", "TOO_LONG"))

    known = employees.select(F.col("id").alias("employee_id"))
    for table, (df, key) in keyed.items():
        if table in ("employees", "schedules"):
            continue
        parts.append(_violation(df.join(known, "employee_id", "left_anti"),
                                table, key, "ORPHAN_EMPLOYEE"))
    parts.append(_violation(
        assignments.join(schedules.select(F.col("id").alias("schedule_id")), "schedule_id",
                         "left_anti"), "employee_schedules", "id", "ORPHAN_SCHEDULE"))
    parts.append(_violation(assignments.where(F.col("end_date") < F.col("effective_date")),
                            "employee_schedules", "id", "INVERTED_RANGE"))
    parts.append(overlapping_assignments(assignments))
    return reduce(DataFrame.unionByName, parts).distinct()
