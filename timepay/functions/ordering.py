"""Distributed global row numbering.

``row_number()`` over an unpartitioned window pulls every row into one task.
Here the rows are range-partitioned and sorted by the order columns, each row
gets its position inside its partition from ``monotonically_increasing_id``
(partition index in the upper bits, position in the lower 33 bits), and a
second small aggregate turns per-partition counts into offsets. The offsets
table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.

The sorted rows are checkpointed first: range boundaries come from sampling,
and both passes must see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepay.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def with_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with a 1-based ``name`` column numbering rows in ``order``, rows in that order.

    Needs a checkpoint directory on shared storage (``spark.checkpoint.dir``).
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    pinned = ranged.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), 33)
    counts = pinned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = pinned.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)) + 1
    return (numbered.withColumn(name, position.cast("bigint"))
            .sortWithinPartitions(name)
            .drop("_rid", "_part", "_offset"))
