"""Parquet table readers.

Each table is one parquet dataset under a folder given by the caller. Only the
columns a job selects are read: Spark prunes the scan to them and pushes
filters into the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables a deployment hands over, by name.
TABLES = (
    "dtr_files", "dtr_rows", "employees", "employee_changes", "schedules",
    "employee_schedules", "payroll_periods", "holidays", "leave_ledger",
    "loans", "pay_entries", "rate_bands",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt over all cores by ``keys`` where its files make fewer tasks than there are cores.

    Files are read by row group, so a table handed over in one piece would otherwise be
    parsed by one task. A table of many files is left as it is, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores, *keys)


def spread_to_expand(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt by ``key`` over the session's shuffle partitions, for a small table whose rows each become many.

    Adaptive execution judges by the size before, and would leave them to one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]
