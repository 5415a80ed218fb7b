"""Structured Streaming DTR import and live daily summary.

Landed workbooks arrive as new ``dtr_files`` rows (new parquet files in the
landing folder); their sheet rows sit in the ``dtr_rows`` table. Each
micro-batch of newly landed files is joined to its rows (a stream-static
join on ``file_id``), validated and cleaned with the same expressions as the
batch job.

Exactly once: the streaming checkpoint records which landing files each
batch consumed, and every sink write is keyed by the batch id, so a batch replayed after a stop rewrites the same output
instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timepay.operators.attendance import KEYS, SUMMARY_COLUMNS, duration_columns
from timepay.operators.cleaning import RAW_LOG_COLUMNS, clean_raw_logs
from timepay.session import scratch_folder
from timepay.sources.tables import read_table

BATCH_COLUMN = "import_batch"


def landing_stream(spark: SparkSession, files_path: str, files_per_batch: int | None = None
                   ) -> DataFrame:
    """``dtr_files`` rows as a stream over the landing folder (or glob) ``files_path``."""
    schema = spark.read.parquet(files_path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files_path)


def rows_of(files: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` within the range of file ids of one batch, so that the scan skips other row groups."""
    first, last = files.agg(F.min("file_id"), F.max("file_id")).first()
    return rows.where(F.col("file_id").between(first, last))


def import_batch(files: DataFrame, rows: DataFrame, batch_id: int, output_path: str) -> None:
    """Clean one batch of landed files and write it as the batch's own partition.

    Dynamic partition overwrite makes a replayed batch replace its earlier
    partial output rather than append a second copy.
    """
    write_batch(clean_raw_logs(files, rows_of(files, rows)), batch_id, output_path)


def write_batch(df: DataFrame, batch_id: int, output_path: str) -> None:
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(output_path))


def start_dtr_import(spark: SparkSession, files_path: str, rows: DataFrame, output_path: str,
                     checkpoint_path: str, available_now: bool = True,
                     files_per_batch: int | None = None) -> StreamingQuery:
    """Start the import stream: every landed file's accepted rows appended once to ``output_path``."""
    stream = landing_stream(spark, files_path, files_per_batch)
    writer = (stream.writeStream
              .foreachBatch(lambda batch, batch_id: import_batch(batch, rows, batch_id, output_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_spans(cleaned: DataFrame) -> DataFrame:
    """Punch span and counts per employee code, name and date; such rows can be merged further."""
    return cleaned.groupBy(*KEYS).agg(
        F.min(F.least("time_in", "time_out")).alias("first"),
        F.max(F.greatest("time_in", "time_out")).alias("last"),
        (F.count("time_in") + F.count("time_out")).alias("valid_punch_count"),
        F.count(F.lit(1)).alias("raw_row_count"),
    )


def summarize_batch(files: DataFrame, rows: DataFrame, batch_id: int, summary_path: str) -> None:
    """Save one batch's employee-days, in place of an earlier try of the same batch."""
    write_batch(daily_spans(clean_raw_logs(files, rows_of(files, rows))), batch_id, summary_path)


def start_attendance_summary(spark: SparkSession, files_path: str, rows: DataFrame,
                             summary_path: str, checkpoint_path: str,
                             available_now: bool = True,
                             files_per_batch: int | None = None) -> StreamingQuery:
    """Start the live summary: each batch adds its own day aggregates, merged when read.

    Nothing is kept in streaming state, so files may land at any time after their dates.
    """
    writer = (landing_stream(spark, files_path, files_per_batch).writeStream
              .foreachBatch(lambda batch, batch_id: summarize_batch(batch, rows, batch_id, summary_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_log(spark: SparkSession, files: DataFrame, rows: DataFrame, output_path: str) -> DataFrame:
    """The imported log; empty while every landed file was rejected."""
    schema = clean_raw_logs(files, rows).schema
    return spark.read.schema(schema).parquet(output_path).select(*RAW_LOG_COLUMNS)


def read_summary(spark: SparkSession, files: DataFrame, rows: DataFrame, summary_path: str) -> DataFrame:
    """The daily summary over all batches; days without a punch are left out."""
    schema = daily_spans(clean_raw_logs(files, rows)).schema
    days = spark.read.schema(schema).parquet(summary_path).groupBy(*KEYS).agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("valid_punch_count").alias("valid_punch_count"),
        F.sum("raw_row_count").alias("raw_row_count"))
    return (days.where(F.col("valid_punch_count") > 0)
            .withColumns(duration_columns(F.col("first"), F.col("last")))
            .select(*SUMMARY_COLUMNS))


def landed_files_glob(base_dir: str) -> str:
    """The ``dtr_files`` table of a folder of tables, as a path a file stream can watch."""
    return f"{base_dir.rstrip('/')}/dtr_files[.]parquet"


def stream_dtr_import_job(spark: SparkSession, base_dir: str, output_path: str | None = None,
                          checkpoint_path: str | None = None) -> DataFrame:
    """Run the import stream over everything landed so far and return the cleaned log."""
    output_path = output_path or scratch_folder(spark, "dtr-import")
    checkpoint_path = checkpoint_path or scratch_folder(spark, "dtr-import-state")
    rows = read_table(spark, base_dir, "dtr_rows")
    start_dtr_import(spark, landed_files_glob(base_dir), rows, output_path,
                     checkpoint_path).awaitTermination()
    return read_log(spark, read_table(spark, base_dir, "dtr_files"), rows, output_path)


def stream_attendance_summary_job(spark: SparkSession, base_dir: str,
                                  summary_path: str | None = None,
                                  checkpoint_path: str | None = None) -> DataFrame:
    """Run the live summary over everything landed so far and return the summary."""
    summary_path = summary_path or scratch_folder(spark, "dtr-summary")
    checkpoint_path = checkpoint_path or scratch_folder(spark, "dtr-summary-state")
    rows = read_table(spark, base_dir, "dtr_rows")
    start_attendance_summary(spark, landed_files_glob(base_dir), rows, summary_path,
                             checkpoint_path).awaitTermination()
    return read_summary(spark, read_table(spark, base_dir, "dtr_files"), rows, summary_path)
