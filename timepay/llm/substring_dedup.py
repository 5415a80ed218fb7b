"""Removal of passages that an earlier document already has.

A passage is a window of consecutive words. Comparing every document with
every other is avoided by anchors: of the short word sequences in a window, the
one with the smallest hash. Equal windows have equal anchors, so a document is
cut into regions of windows with one anchor, and only regions whose anchor
occurs in several documents go on. Of equal regions only those of the smallest
document are looked at further; all later ones are repeats. Regions that share an anchor but differ are put together in
shards; each shard is indexed by a compressed FM-index, and backward search
gives the stretches of each region that an earlier document has.

An anchor with very many different regions is not indexed: its windows are
hashed one by one instead, which splits it over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (ArrayType, BinaryType, LongType, StringType, StructField,
                               StructType)

from timepay.llm.fm_index import FMIndex
from timepay.session import saved
from timepay.sources.tables import read_table

WINDOW_WORDS = 50
ANCHOR_WORDS = 10

# Words that one index holds, and different regions of one anchor that may be indexed together.
SHARD_WORDS = 400_000
ANCHOR_REGIONS = 2_000


def word_hashes(text: str | None) -> np.ndarray:
    """XXH64 of each word; words are runs without ASCII white space."""
    words = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def anchored_regions(hashes: np.ndarray, window: int, anchor: int):
    """Runs of windows with one anchor: anchors, first windows and numbers of windows."""
    count = len(hashes) - window + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    mixed = np.zeros(len(hashes) - anchor + 1, np.uint64)
    for j in range(anchor):
        mixed = (mixed ^ hashes[j:j + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    low, reach, size = mixed, 1, window - anchor + 1
    while reach * 2 <= size:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    low = np.minimum(low[:count], low[size - reach:size - reach + count])
    first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    return low[first], first, np.diff(np.r_[first, count])


def _map(df: DataFrame, schema: StructType, work) -> DataFrame:
    """``work(column lists) -> columns`` over Arrow batches cut to a few hundred rows."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                columns = work(*[c.to_pylist() for c in batch.slice(at, 500).columns])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, schema)


def find_regions(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """``id``, ``start``, ``windows``, ``anchor`` and ``content`` (a hash) of every region."""
    def work(ids, texts):
        found = [[] for _ in range(5)]
        for i, text in zip(ids, texts, strict=True):
            hashes = word_hashes(text)
            anchors, starts, counts = anchored_regions(hashes, window, anchor)
            ends = (starts + counts + window - 1).tolist()
            content = [xxhash.xxh64_intdigest(hashes[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)]
            for column, part in zip(found, ([i] * len(starts), starts, counts, anchors.view(np.int64),
                                            np.array(content, np.uint64).view(np.int64)), strict=True):
                column.append(part)
        ids = [i for part in found[0] for i in part]
        return [ids, *[np.concatenate(part) if part else [] for part in found[1:]]]

    return _map(docs, StructType([docs.schema["id"], *[
        StructField(n, LongType()) for n in ("start", "windows", "anchor", "content")]]), work)


def find_anchors(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """``id`` and ``anchor`` of every region, each pair once for a document."""
    def work(ids, texts):
        found = [np.unique(anchored_regions(word_hashes(t), window, anchor)[0]).view(np.int64) for t in texts]
        return [[i for i, part in zip(ids, found, strict=True) for _ in range(len(part))],
                np.concatenate(found)]

    return _map(docs, StructType([docs.schema["id"], StructField("anchor", LongType())]), work)


def region_words(docs: DataFrame, regions: DataFrame, window: int) -> DataFrame:
    """Word hashes of ``regions``, one row each; of ``crowded`` anchors one row for each window.

    A crowded anchor's windows have their own hash as ``anchor`` and no ``words``.
    """
    wanted = regions.groupBy("id").agg(F.collect_list(F.struct(
        "start", "windows", "anchor", "crowded")).alias("parts"))
    schema = StructType([docs.schema["id"], StructField("start", LongType()), StructField("anchor", LongType()),
                         StructField("words", BinaryType())])

    def work(ids, texts, parts):
        rows = []
        for i, text, regions in zip(ids, texts, parts, strict=True):
            hashes = word_hashes(text)
            for part in regions:
                start, last = part["start"], part["start"] + part["windows"]
                if not part["crowded"]:
                    rows.append((i, start, part["anchor"], hashes[start:last + window - 1].tobytes()))
                    continue
                rows += [(i, a, np.uint64(xxhash.xxh64_intdigest(hashes[a:a + window])).view(np.int64), None)
                         for a in range(start, last)]
        return list(zip(*rows, strict=True)) or [[]] * 4

    return _map(docs.join(wanted, "id").select("id", "text", "parts"), schema, work)


def indexed_matches(words: DataFrame, window: int) -> DataFrame:
    """``id``, ``start`` and ``end`` of stretches that a region of a smaller id has too."""
    schema = StructType([words.schema["id"], StructField("start", LongType()), StructField("end", LongType())])
    arrow = to_arrow_schema(schema)

    def search(rows: list) -> Iterator[pa.RecordBatch]:
        ids = [r[1] for r in rows]
        order = {i: n for n, i in enumerate(sorted(set(ids)))}
        owners = np.array([order[i] for i in ids])
        index = FMIndex([np.frombuffer(r[3], np.uint64) for r in rows], owners)
        # Equal windows have equal anchors, so the smallest id of an anchor has nothing before it.
        first = {r[0]: r[1] for r in reversed(rows)}
        later = np.flatnonzero([r[1] > first[r[0]] for r in rows])
        for row, start, end in index.earlier_matches(owners, window, later):
            base = np.array([rows[r][2] for r in row])
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[r] for r in row], arrow.field(0).type),
                pa.array(base + start), pa.array(base + end)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if size > SHARD_WORDS and row[0] != held[-1][0]:  # a shard holds whole anchors
                    yield from search(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3]) // 8
        if held:
            yield from search(held)

    return (words.select("anchor", "id", "start", "words").repartition("anchor")
            .sortWithinPartitions("anchor", "id", "start").mapInArrow(run, schema))


def repeated_stretches(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS,
                       anchor_regions: int = ANCHOR_REGIONS) -> DataFrame:
    """``id`` and word positions ``start`` to ``end`` of windows that a smaller id has too.

    ``docs`` has ``id`` (unique) and ``text``. Stretches may overlap and repeat.
    """
    docs = docs.where(F.col("id").isNotNull())
    shared = (find_anchors(docs, window, anchor).groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b"))
              .where("a < b").select("anchor"))
    regions = saved(find_regions(docs, window, anchor).join(shared, "anchor", "left_semi"), "regions")
    distinct = regions.groupBy("anchor", "content").agg(F.min("id").alias("first"))
    kinds = distinct.groupBy("anchor").agg(F.count("*").alias("kinds"))
    owned = regions.join(distinct, ["anchor", "content"])
    copies = (owned.where(F.col("id") > F.col("first"))
              .select("id", "start", (F.col("start") + F.col("windows") + window - 1).alias("end")))
    # What is left to find out: which windows of a region other regions of its anchor have earlier.
    words = saved(region_words(docs, owned.where(F.col("id") == F.col("first")).join(
        kinds.where("kinds > 1"), "anchor").select(
        "id", "start", "windows", "anchor", (F.col("kinds") > anchor_regions).alias("crowded")),
        window), "region-words")
    single = words.where("words is null")
    earliest = single.groupBy("anchor").agg(F.min("id").alias("first"))
    windows = (single.join(earliest, "anchor").where(F.col("id") > F.col("first"))
               .select("id", "start", (F.col("start") + window).alias("end")))
    return copies.union(windows).union(indexed_matches(words.where("words is not null"), window))


def drop_repeats(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept``: the words left, joined by blanks.

    Removes every word in a window of ``window`` words that also starts in a row with a
    smaller id; windows are judged on the given texts, not on what is left of them. Null
    and empty texts have no words. Ids are unique; rows without one are kept whole.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    repeats = repeated_stretches(docs, window).distinct().groupBy("id").agg(
        F.collect_list(F.struct("start", "end")).alias("cuts"))
    schema = StructType([StructField(id_col, docs.schema["id"].dataType), StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept", StringType())])

    def work(ids, texts, cuts):
        total, removed, kept = [], [], []
        for text, stretches in zip(texts, cuts, strict=True):
            words = (text or "").encode().split()
            if stretches:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, [s["start"] for s in stretches], 1)
                np.add.at(change, [s["end"] for s in stretches], -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            else:
                left = words
            total.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        return [ids, total, removed, kept]

    return _map(docs.join(repeats, "id", "left").select("id", "text", "cuts"), schema, work)


def substring_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document's passage, and the rest's digest."""
    return drop_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
