"""DTR files that were uploaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepay.sources.dtr import normalized_headers


def _content(rows: DataFrame) -> DataFrame:
    """``file_id``, ``row_count`` and a digest of each file's set of (source_row, cells).

    Each distinct row counts once. Its two 64-bit hashes are summed, which Spark does
    before the shuffle and in any order, so that no file's rows are ever gathered.
    """
    # A hash passes over nulls, so a null cell gets a mark that no text has.
    cells = F.transform("cells", lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit("null")))
    hashed = rows.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.xxhash64("source_row", cells).alias("a"),
        F.xxhash64(F.lit("second"), cells, "source_row").alias("b")).distinct()
    return hashed.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("a", "b")])


def duplicate_uploads(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Files with the headers and rows of an earlier one: ``file_id, original_file_id, row_count, same_name``.

    Headers are compared as validation reads them, in order; cells exactly. The original is
    the earliest landed of equal files, then the one with the lowest id. Files without rows
    are left out.
    """
    named = files.select(F.col("file_id").cast("bigint").alias("file_id"), "source_file", "landed_at",
                         F.to_json(normalized_headers(F.col("header_cells"))).alias("headers"))
    keys = ["headers", "row_count", "a", "b"]
    known = named.join(_content(rows), "file_id")
    originals = known.groupBy(*keys).agg(
        F.min(F.struct("landed_at", "file_id", "source_file")).alias("original"), F.count("*").alias("copies"))
    return (known.join(originals.where("copies > 1"), keys)
            .where(F.col("file_id") != F.col("original.file_id"))
            .select("file_id", F.col("original.file_id").alias("original_file_id"), "row_count",
                    (F.col("source_file") == F.col("original.source_file")).alias("same_name")))
