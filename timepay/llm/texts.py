"""Shared plumbing: run a Python function over the whole texts of a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


# Bytes and rows handed to a work function at once. These bound a task's memory
# only; a longer text goes alone, in one piece.
SLICE_BYTES = 1_000_000
SLICE_ROWS = 2_000

Work = Callable[[list[str | None]], list]


def slices(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Row ranges of bounded size that together cover texts of the given sizes."""
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if i > start and (held + size > SLICE_BYTES or i - start >= SLICE_ROWS):
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def map_texts(docs: DataFrame, make: Callable[[], Work], fields: StructType,
              id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_col`` of each row, its columns ``keep``, and the ``fields`` that a work function makes of its text.

    ``make()`` runs once per task and returns the work function, which takes a
    list of texts (null: ``None``) and returns one list of values per field.
    Only the named columns are read, so other columns of ``docs`` never clash.
    """
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("__text"), *keep)
    kept = [source.schema[0], *source.schema[2:]]
    schema = StructType([*[StructField(f.name, f.dataType) for f in kept], *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist()
            for start, end in slices(sizes):
                columns = work(batch.column(1).slice(start, end - start).to_pylist())
                passed = [batch.column(i).slice(start, end - start).cast(field.type)
                          for i, field in zip([0, *range(2, batch.num_columns)], arrow, strict=False)]
                made = [pa.array(values, type=field.type)
                        for values, field in zip(columns, islice(arrow, len(passed), None), strict=True)]
                yield pa.RecordBatch.from_arrays([*passed, *made], schema=arrow)

    return source.mapInArrow(run, schema)


def id_range(df: DataFrame, id_col: str) -> Column:
    """The number of the range that a row's id falls in: ranges hold like numbers of rows.

    There is one range for each shuffle partition of the session. Only the cuts between
    them come to the driver. Null ids are in the first range.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = F.array(*[F.lit(i / ranges) for i in range(ranges)])
    cuts = df.select(F.percentile_approx(id_col, points, 10_000)).first()[0]
    if not cuts:
        return F.lit(0)
    below = F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]), lambda c: c < F.col(id_col))
    return F.greatest(F.size(below), F.lit(0))


def sampled_texts(docs: DataFrame, text_col: str, rows: int, *by: str) -> list[Row]:
    """At most ``rows`` different texts for each value of ``by`` (few and not null), those of least hash.

    The hashes are ranked first, so only the chosen texts come to the driver, whatever the
    number of tasks and of copies.
    """
    marked = docs.select(*by, text_col, F.xxhash64(text_col).alias("__mark"))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy("__mark"))
    marks = marked.select(*by, "__mark").distinct()
    chosen = marks.withColumn("__rank", rank).where(F.col("__rank") <= rows).drop("__rank")
    found = marked.join(F.broadcast(chosen), [*by, "__mark"], "left_semi").dropDuplicates([*by, "__mark"])
    return found.orderBy(*by, "__mark").drop("__mark").collect()
