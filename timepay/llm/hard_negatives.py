"""Mine hard negatives: rows of another label that score just below an anchor's positives.

Candidates are laid out along a Hilbert curve through their first dimensions and saved as
Parquet rows of one block each, with the least and largest value of every dimension (the
zone map). A query asks for scores within a window. Interval arithmetic on the zone map
bounds every score that a block can hold, so a query reads only blocks that may meet its
window; the blocks' values are read after that choice.

Queries are every anchor, in pages of bounded size. Each page meets each page of zone maps
once, in some task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from timepay.session import saved

BLOCK_ROWS = 1024
PAGE_QUERIES = 2048
PAGE_ZONES = 1024
# The curve runs through so many dimensions, each cut into 2^BITS cells.
CURVE_DIMENSIONS, BITS = 15, 4

ROW = "vec_id long, label int, x binary"
# A query for scores from low to high. positive_id is the anchor itself while it looks for positives.
QUERY = "anchor_id long, positive_id long, positive_score double, label int, x binary, low double, high double"
BLOCK = "block long, ids binary, labels binary, x binary, least binary, most binary"
ASKED = ["anchor_id", "positive_id", "positive_score", "label", "x"]
SCORED = "anchor_id long, positive_id long, positive_score double, label int, x binary, vec_id long, score double"
# Hits that a task holds before it drops all but the best of each query; bounds its memory only.
HELD_HITS = 100_000


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each row of ``cells`` (integers below 2^bits) on the Hilbert curve through their grid."""
    x = cells.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns of each level, the coarsest first
        for i in range(len(x)):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(flip, x[0] ^ (q - 1), x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            place = (place << 1) | ((axis >> bit) & 1)
    return place


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, x`` of usable rows, each component as floor(scale * component), with its curve place.

    Rows with a null id, label, vector or component, or one that is not finite, take no
    part, nor do vectors of another length than most.
    """
    usable = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
                         F.col("embedding").cast("array<double>").alias("v")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(
            "v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))))
    size = usable.agg(F.mode(F.size("v"), deterministic=True)).first()[0] or 0
    usable = usable.where(F.size("v") == size)
    axes = range(min(size, CURVE_DIMENSIONS))
    ends = usable.agg(*[f(F.get("v", F.lit(i))) for i in axes for f in (F.min, F.max)]).first() if size else ()
    least, most = np.array(ends[::2], float), np.array(ends[1::2], float)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            v = np.array(batch.column(2).flatten()).reshape(len(batch), size)
            cells = (v[:, :len(least)] - least) / np.where(most > least, most - least, 1) * (1 << BITS)
            place = hilbert_index(np.minimum(cells, (1 << BITS) - 1))
            whole = np.floor(scale * v)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(
                [row.tobytes() for row in whole], pa.binary()), pa.array(place)], ["vec_id", "label", "x", "place"])

    return usable.mapInArrow(run, ROW + ", place long")


def table(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A binary column of float64 vectors as a matrix."""
    return np.frombuffer(b"".join(batch.column(name).to_pylist())).reshape(len(batch), -1)


def in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` along the curve, one saved row for each block. Within a block, ids ascend."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], 0
        for batch in [*batches, None]:
            if batch is not None:
                held.append(batch)
            size = sum(map(len, held))
            while size >= BLOCK_ROWS or (batch is None and size):
                every = pa.Table.from_batches(held).combine_chunks()
                block = every.slice(0, BLOCK_ROWS).sort_by("vec_id").combine_chunks().to_batches()[0]
                held = every.slice(BLOCK_ROWS).to_batches()
                size -= len(block)
                x = table(block, "x")
                ids, labels = (np.array(block.column(c)) for c in ("vec_id", "label"))
                yield pa.RecordBatch.from_pylist([{
                    "block": number, "ids": ids.tobytes(), "labels": labels.tobytes(), "x": x.tobytes(),
                    "least": x.min(0).tobytes(), "most": x.max(0).tobytes()}], pa.schema([
                        ("block", pa.int64()), *[(c, pa.binary()) for c in ("ids", "labels", "x", "least", "most")]]))
                number += 1

    blocks = rows.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").select(
        "vec_id", "label", "x").mapInArrow(run, BLOCK)
    # A task numbers its own blocks; its number in front tells them apart.
    return saved(blocks.withColumn("block", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("block")),
                 "blocks")


def in_pages(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``rows`` packed into Arrow streams of ``size`` rows, one saved row ``page, rows`` each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema) as writer:
                    writer.write_batch(part)
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["rows"])

    return saved(rows.mapInArrow(run, "rows binary").withColumn("page", F.monotonically_increasing_id()), name)


def unpacked(page: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(page.as_py()).read_next_batch()


def reach(x: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest product that each vector can have with one between ``least`` and ``most``."""
    up, down = np.maximum(x, 0), np.minimum(x, 0)
    return up @ least.T + down @ most.T, up @ most.T + down @ least.T


def chosen_blocks(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """``page, block`` of every page of queries and block that one of its windows must read."""
    lanes = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Every page of zone maps is in all lanes and every page of queries in one, so each two meet once.
    zones = in_pages(blocks.select("block", "least", "most"), PAGE_ZONES, "zones").select(
        F.col("rows").alias("zones"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    pairs = queries.withColumn("lane", F.pmod(F.xxhash64("page"), F.lit(lanes)).cast("int")).join(zones, "lane")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, rows, zone in zip(*batch.columns):
                asked, zones = unpacked(rows), unpacked(zone)
                low, high = reach(table(asked, "x"), table(zones, "least"), table(zones, "most"))
                window = [np.array(asked.column(c))[:, None] for c in ("low", "high")]
                met = ((high >= window[0]) & (low <= window[1])).any(axis=0)
                found = zones.column("block").filter(pa.array(met))
                yield pa.RecordBatch.from_arrays([pa.array([page.as_py()] * len(found), pa.int64()), found],
                                                 ["page", "block"])

    return pairs.select("page", "rows", "zones").mapInArrow(run, "page long, block long")


def best_in_windows(queries: DataFrame, blocks: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The ``count`` best rows within each query's window, of its own label or of others, with ``rank``.

    Higher scores come first, ties by smaller id. An anchor never finds itself.
    """
    pages = in_pages(queries, PAGE_QUERIES, "queries")
    read = chosen_blocks(pages, blocks).join(pages, "page").join(blocks.select("block", "ids", "labels", "x"), "block")

    schema = to_arrow_schema(StructType.fromDDL(SCORED))

    def best_of(hits: list[pd.DataFrame]) -> pd.DataFrame:
        query = ["anchor_id", "positive_id"]
        every = pd.concat(hits).sort_values([*query, "score", "vec_id"], ascending=[True, True, False, True])
        return every.groupby(query).head(count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits, size = [], 0
        for batch in batches:
            for rows, ids, labels, x in zip(*batch.columns):
                asked = unpacked(rows)
                anchor, label, low, high = (np.array(asked.column(c)) for c in ("anchor_id", "label", "low", "high"))
                ids, labels = np.frombuffer(ids.as_py(), np.int64), np.frombuffer(labels.as_py(), np.int32)
                x = np.frombuffer(x.as_py()).reshape(len(ids), -1)
                _, first, each = np.unique(anchor, return_index=True, return_inverse=True)
                scores = (table(asked, "x")[first] @ x.T)[each]  # once for each anchor
                fits = (labels == label[:, None]) == same_label
                fits &= (ids != anchor[:, None]) & (scores >= low[:, None]) & (scores <= high[:, None])
                scores[~fits] = -np.inf
                for _ in range(min(count, len(ids))):
                    best = scores.argmax(axis=1)  # the first of equals, so the smallest id
                    top = scores[np.arange(len(best)), best]
                    hit = np.flatnonzero(top > -np.inf)
                    if not len(hit):
                        break
                    scores[hit, best[hit]] = -np.inf
                    hits.append(asked.select(ASKED).take(pa.array(hit)).to_pandas().assign(
                        vec_id=ids[best[hit]], score=top[hit]))
                    size += len(hit)
                if size > HELD_HITS:
                    hits = [best_of(hits)]
                    size = len(hits[0]) // 2  # let as many again come in before the next time
        if hits:
            yield pa.RecordBatch.from_pandas(best_of(hits), schema, preserve_index=False)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    found = read.select("rows", "ids", "labels", "x").mapInArrow(run, SCORED)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def anchor_queries(blocks: DataFrame, every: int, count: int) -> DataFrame:
    """A query for the best rows of its label from each row whose id is divisible by ``every``.

    What the anchor's own block offers sets a floor: scores below its ``count``-th best there
    cannot be among the best anywhere.
    """
    schema = to_arrow_schema(StructType.fromDDL(QUERY))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, x in zip(*batch.columns):
                ids, labels = np.frombuffer(ids.as_py(), np.int64), np.frombuffer(labels.as_py(), np.int32)
                x = np.frombuffer(x.as_py()).reshape(len(ids), -1)
                at = np.flatnonzero(ids % every == 0)
                scores = x[at] @ x.T
                scores[(labels != labels[at][:, None]) | (ids == ids[at][:, None])] = -np.inf
                floor = np.sort(scores, axis=1)[:, -count] if len(ids) >= count else np.full(len(at), -np.inf)
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "anchor_id": ids[at], "positive_id": ids[at], "positive_score": 0.0, "label": labels[at],
                    "x": [row.tobytes() for row in x[at]], "low": floor, "high": np.inf}), schema, preserve_index=False)

    return blocks.select("ids", "labels", "x").mapInArrow(run, QUERY)


def hard_negatives(rows: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best rows of other labels that score a little less.

    ``rows`` have ``vec_id``, ``label`` and ``embedding``; anchors are those whose id is
    divisible by ``every``. A score is the product of two vectors in whole numbers (see
    :func:`whole_vectors`), exact below 2^53. A negative has from ``least_percent`` to
    ``most_percent`` of the positive's score. Pairs without a negative give no row.
    """
    blocks = in_blocks(saved(whole_vectors(rows, scale), "vectors"))
    best = best_in_windows(anchor_queries(blocks, every, positives), blocks, positives, same_label=True)
    windows = best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                          "label", "x", F.ceil(F.col("score") * least_percent / 100).cast("double").alias("low"),
                          F.floor(F.col("score") * most_percent / 100).cast("double").alias("high"))
    found = best_in_windows(windows.where("low <= high"), blocks, negatives, same_label=False)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                        F.col("positive_score").cast("long").alias("positive_score"),
                        F.col("score").cast("long").alias("negative_score"))
