"""Streaming import and live summary: files landing in two waves, with a restart between them."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from timepay.sources.tables import read_table
from timepay.streaming import dtr as stream


def _land(spark, files, folder, wave):
    files.write.mode("overwrite").parquet(os.path.join(folder, f"wave={wave}"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_only_rejected_files_give_empty_results(spark, small_dir):
    files = read_table(spark, small_dir, "dtr_files").withColumn("header_cells", F.array(F.lit("NOTES")))
    rows = read_table(spark, small_dir, "dtr_rows")
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    _land(spark, files, os.path.join(root, "landing"), 1)
    glob = os.path.join(root, "landing", "wave=*")
    log, summary = os.path.join(root, "log"), os.path.join(root, "summary")
    stream.start_dtr_import(spark, glob, rows, log, os.path.join(root, "a")).awaitTermination()
    stream.start_attendance_summary(spark, glob, rows, summary, os.path.join(root, "b")).awaitTermination()
    assert stream.read_log(spark, files, rows, log).count() == 0
    assert stream.read_summary(spark, files, rows, summary).count() == 0
