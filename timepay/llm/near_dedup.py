"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

Two fingerprints of 64 bits that differ in at most r bits agree in one of r + 1
blocks of bits, so each fingerprint goes to r + 1 shards, one for each block's
value, and every link is found inside a shard. Each shard's fingerprints form a
BK-tree. Shards are not broadcast: their number of fingerprints grows with the
corpus, so trees and queries meet through a shuffle instead. A shard with too
many fingerprints is split again by blocks of its remaining bits until it is
small; a hot value costs more shards, never a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from timepay.llm.bk_tree import lowest_links
from timepay.llm.components import components
from timepay.llm.texts import map_texts
from timepay.session import saved
from timepay.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3

# Fingerprints that one shard may hold before it is split, and that one forest holds at once.
SHARD_SIZE = 4_096
FOREST_SIZE = 200_000


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; zero without words.

    Words are runs without ASCII white space, with A-Z lower-cased. A shingle's hash
    is XXH64 with seed 42, and a bit is set if it is set in over half of the hashes.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1][:max(1, len(ends) - words + 1)].tolist()
    ends = ends[min(words, len(ends)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends, strict=True)),
                         np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col`` and ``simhash`` (64 bits as a signed long) of every text; null counts as empty."""
    def make():
        return lambda texts: [np.array([simhash(t or "", words) for t in texts], np.uint64)
                              .view(np.int64)]

    return map_texts(docs, make, StructType([StructField("simhash", LongType())]), id_col, text_col)


def _blocks(mask: int, count: int) -> list[int]:
    """Cut the bits that ``mask`` leaves free into ``count`` blocks; ``mask`` with each added."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    cuts = [len(free) * i // count for i in range(count + 1)]
    return [mask | sum(1 << bit for bit in free[a:b])
            for a, b in zip(cuts, cuts[1:], strict=False) if b > a]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def shards(values: DataFrame, max_bits: int, shard_size: int = SHARD_SIZE) -> DataFrame:
    """``mask``, ``part`` (the shard) and ``simhash``, so that any two within ``max_bits`` share a shard.

    No shard holds over ``shard_size`` fingerprints, which must be at least 2 ** max_bits:
    a split leaves fewer bits in which a shard's fingerprints can differ.
    """
    @F.pandas_udf(ArrayType(LongType()))
    def finer(masks: pd.Series) -> pd.Series:
        made = {m: [_signed(f) for f in _blocks(m % (1 << 64), max_bits + 1)] for m in set(masks)}
        return masks.map(made)

    def split(rows: DataFrame) -> DataFrame:
        return (rows.select(F.explode(finer("mask")).alias("mask"), "simhash")
                .withColumn("part", F.col("simhash").bitwiseAND(F.col("mask"))))

    rows = split(values.withColumn("mask", F.lit(0).cast("long")))
    small = []
    while True:
        large = saved(rows.groupBy("mask", "part").count().where(F.col("count") > shard_size)
                      .select("mask", "part"), "large-shards")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, small, rows)
        small.append(rows.join(large, ["mask", "part"], "left_anti"))
        rows = saved(split(rows.join(large, ["mask", "part"], "left_semi")), "split-shards")


def shard_links(sharded: DataFrame, max_bits: int) -> DataFrame:
    """``a`` and ``b``: each fingerprint with the first that it is connected to in a shard.

    A shard of n fingerprints gives at most n - 1 links, however many pairs lie within reach.
    """
    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])

    def search(held: pa.Table) -> pa.RecordBatch:
        mask, part, value = (held.column(i).to_numpy() for i in range(3))
        shard = np.cumsum(np.r_[False, (mask[1:] != mask[:-1]) | (part[1:] != part[:-1])])
        low = lowest_links(value.view(np.uint64), shard, max_bits)
        linked = low != np.arange(len(low))
        return pa.record_batch({"a": value[linked], "b": value[low[linked]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held, rows = [*held, batch], rows + len(batch)
            if rows < FOREST_SIZE:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            mask, part = table.column(0).to_numpy(), table.column(1).to_numpy()
            last = np.flatnonzero((mask != mask[-1]) | (part != part[-1]))
            if len(last):  # the last shard may go on in the next batch
                yield search(table.slice(0, last[-1] + 1))
                held = table.slice(last[-1] + 1).to_batches()
                rows = sum(map(len, held))
        if rows:
            yield search(pa.Table.from_batches(held).combine_chunks())

    return (sharded.select("mask", "part", "simhash").repartition("mask", "part").sortWithinPartitions("mask", "part", "simhash")
            .mapInArrow(run, schema))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``simhash`` and ``component_id``: the smallest id reachable by links.

    Texts link if their fingerprints differ in at most ``max_bits`` bits; links chain.
    A null or empty text has fingerprint zero and links like any other. Rows with a
    null id keep their fingerprint and get a component only through other rows.
    """
    marked = saved(fingerprints(docs, words, id_col, text_col), "fingerprints")
    distinct = saved(marked.groupBy("simhash").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    links = shard_links(shards(distinct.select("simhash"), max_bits), max_bits)
    grouped = components(links)
    firsts = (distinct.join(grouped, distinct["simhash"] == grouped["node"], "left")
              .select("simhash", "first_id", F.coalesce("component", "simhash").alias("component")))
    lowest = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = firsts.join(lowest, "component").select("simhash", "component_id")
    return marked.join(classes, "simhash").select(id_col, "simhash", "component_id")


def near_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document, with its fingerprint as 16 hex digits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                        "component_id")
