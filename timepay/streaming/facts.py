"""The daily attendance facts, kept current as DTR files land.

A fact follows from the first punch, the last punch and the number of punches of its
employee and day. These can be merged, so a landed file is added to what is stored without
reading earlier files again. Within a batch a running total over the files, in order of
landing, gives every state that a fact went through. Therefore the log of changes does not
depend on how files were batched.

Layout of a facts folder::

    facts/batch=<n>/month=<yyyy-MM>   the months that batch n rewrote
    changes/batch=<n>                 what each file of batch n added or changed
    months/version-<n>                for every month, the batch that holds its rows

The last is written last and makes a batch count. Until then readers see the months of the
batch before, and a batch that broke off is simply done again. Rows of earlier batches stay
until the folder's owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timepay.operators import shifts as shift_ops
from timepay.operators.cleaning import clean_raw_logs
from timepay.plans.attendance import schedules_held
from timepay.session import saved, scratch_folder
from timepay.sinks.tables import VERSION, committed_versions, with_month
from timepay.sources.tables import read_table
from timepay.streaming.dtr import landed_files_glob, landing_stream, rows_of

# Stored beside each fact, to tell one punch from the same one recorded twice.
STORED_COLUMNS = [*shift_ops.FACT_COLUMNS, "punch_count"]
FACTS_SCHEMA = ("employee_id bigint, attendance_date date, first_in timestamp_ntz, last_out timestamp_ntz, "
                "tardiness_minutes int, undertime_minutes int, overtime_minutes int, night_diff_minutes int, "
                "punch_count bigint")
CHANGES_SCHEMA = "file_id bigint, month date, new_days bigint, changed_days bigint"
SPAN_COLUMNS = ["employee_id", "shift_date", "first_in", "last_out", "punch_count"]


def file_spans(files: DataFrame, rows: DataFrame, employees: DataFrame, days: DataFrame) -> DataFrame:
    """Punch span and count per employee, shift date and file, with the time the file landed."""
    punches = shift_ops.punches_by_shift(clean_raw_logs(files, rows_of(files, rows)), employees, days, "file_id")
    spans = shift_ops.shift_spans(punches, "file_id")
    landed = files.select(F.col("file_id").cast("bigint").alias("file_id"), "landed_at")
    return spans.join(landed, "file_id").select(*SPAN_COLUMNS, "file_id", "landed_at")


def fact_states(spans: DataFrame, stored: DataFrame, days: DataFrame) -> DataFrame:
    """Each fact as stored and after each file that touched it.

    ``effect`` is NEW or CHANGED where the file of a row made it so; ``current`` marks the
    last state. A day has one row for each file with punches on it, however many those are.
    """
    earlier = stored.withColumnRenamed("attendance_date", "shift_date").select(
        *SPAN_COLUMNS, F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("timestamp").alias("landed_at"))
    # What is stored has no file and comes first.
    in_order = [F.col("file_id").isNotNull(), F.col("landed_at"), F.col("file_id")]
    so_far = Window.partitionBy("employee_id", "shift_date").orderBy(*in_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = earlier.union(spans).select(
        "employee_id", "shift_date", "file_id", "landed_at", F.min("first_in").over(so_far).alias("first_in"),
        F.max("last_out").over(so_far).alias("last_out"), F.sum("punch_count").over(so_far).alias("punch_count"))
    shifts = shift_ops.with_schedule(running, days, "file_id", "landed_at")
    facts = shift_ops.attendance_facts(shift_ops.shift_measures(shifts), "punch_count", "file_id", "landed_at")
    by_day = Window.partitionBy("employee_id", "attendance_date").orderBy(*in_order)
    fact = F.struct(*shift_ops.FACT_COLUMNS)
    before = F.lag(fact).over(by_day)
    return facts.select(
        *STORED_COLUMNS, "file_id",
        F.when(F.col("file_id").isNotNull(), F.when(before.isNull(), "NEW").when(before != fact, "CHANGED"))
        .alias("effect"),
        F.lead(F.lit(True)).over(by_day).isNull().alias("current"))


def month_batches(spark: SparkSession, path: str) -> dict[str, int]:
    """For every stored month the batch that holds its rows; the months are few, however many facts they hold."""
    versions = committed_versions(spark, f"{path}/months")
    if not versions:
        return {}
    rows = spark.read.schema("month string, batch bigint").json(f"{path}/months/{VERSION}{versions[-1]}").collect()
    return {r.month: r.batch for r in rows}


def stored_facts(spark: SparkSession, path: str, months: dict[str, int]) -> DataFrame:
    """The rows of the given months only, each read from its batch."""
    folders = [f"{path}/facts/batch={batch}/month={month}" for month, batch in months.items()]
    if not folders:
        return spark.createDataFrame([], FACTS_SCHEMA)
    return spark.read.schema(FACTS_SCHEMA).parquet(*folders)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The attendance facts over all files processed so far."""
    return stored_facts(spark, path, month_batches(spark, path)).select(*shift_ops.FACT_COLUMNS)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """How many days each file added or changed, per month (its first day)."""
    versions = committed_versions(spark, f"{path}/months")
    if not versions:
        return spark.createDataFrame([], CHANGES_SCHEMA)
    # Only the batch after the last finished one can be incomplete.
    return (spark.read.schema(f"{CHANGES_SCHEMA}, batch bigint").parquet(f"{path}/changes")
            .where(F.col("batch") <= versions[-1]).drop("batch"))


def commit_months(spark: SparkSession, months: dict[str, int], batch_id: int, path: str) -> None:
    """Make a batch count, by naming the batch of every month."""
    (spark.createDataFrame(list(months.items()), "month string, batch bigint").coalesce(1)
     .write.mode("overwrite").json(f"{path}/months/{VERSION}{batch_id}"))


def update_facts(files: DataFrame, rows: DataFrame, employees: DataFrame, days: DataFrame, batch_id: int,
                 path: str) -> None:
    """Add one batch of landed files to the facts folder ``path``; a batch that counts already is left alone.

    Reads the stored months that the files have punches in, and rewrites those in which a
    fact is new or different.
    """
    spark = files.sparkSession
    if batch_id in committed_versions(spark, f"{path}/months"):
        return
    spans = saved(file_spans(files, rows, employees, days), "file-spans")
    touched = {r.month for r in with_month(spans, "shift_date").select("month").distinct().collect()}
    months = month_batches(spark, path)
    stored = stored_facts(spark, path, {m: b for m, b in months.items() if m in touched})
    states = saved(with_month(fact_states(spans, stored, days), "attendance_date"), "fact-states")
    changed = [r.month for r in states.where("effect is not null").select("month").distinct().collect()]
    if not changed:
        return
    (states.where(F.col("current") & F.col("month").isin(changed)).select(*STORED_COLUMNS, "month")
     .hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{path}/facts/batch={batch_id}"))
    (states.where("effect is not null")
     .groupBy("file_id", F.trunc("attendance_date", "month").alias("month"))
     .agg(F.count_if(F.col("effect") == "NEW").alias("new_days"),
          F.count_if(F.col("effect") == "CHANGED").alias("changed_days"))
     .write.mode("overwrite").parquet(f"{path}/changes/batch={batch_id}"))
    commit_months(spark, months | dict.fromkeys(changed, batch_id), batch_id, path)


def start_attendance_facts(spark: SparkSession, files_path: str, rows: DataFrame, employees: DataFrame,
                           days: DataFrame, facts_path: str, checkpoint_path: str, available_now: bool = True,
                           files_per_batch: int | None = None) -> StreamingQuery:
    """Start keeping ``facts_path`` current; ``days`` is the schedule calendar, best as runs of days.

    Landed files of one batch count in order of ``landed_at``, then ``file_id``; batches
    count in the order in which their files appeared in the landing folder. A facts folder
    belongs to one checkpoint.
    """
    writer = (landing_stream(spark, files_path, files_per_batch).writeStream
              .foreachBatch(lambda batch, batch_id: update_facts(batch, rows, employees, days, batch_id, facts_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_attendance_facts_job(spark: SparkSession, base_dir: str, facts_path: str | None = None,
                                checkpoint_path: str | None = None) -> DataFrame:
    """Bring the facts up to date with all files landed so far and return what each file added or changed."""
    facts_path = facts_path or scratch_folder(spark, "live-facts")
    start_attendance_facts(
        spark, landed_files_glob(base_dir), read_table(spark, base_dir, "dtr_rows"),
        read_table(spark, base_dir, "employees"), saved(schedules_held(spark, base_dir), "schedules"), facts_path,
        checkpoint_path or scratch_folder(spark, "live-facts-state")).awaitTermination()
    return read_changes(spark, facts_path)
