"""Token-id files for training: Re-Pair grammars, written and read by Spark.

Documents are tokenized and laid end to end in ascending order of id. Each
block of tokens is compressed by itself: the most frequent pairs of neighbours
become new symbols, again and again, until no pair is frequent. A block keeps
its rules, the expanded length of every symbol and the remaining sequence, so
any stretch of tokens can be decoded without expanding what lies before it.

Blocks are rows of a Parquet dataset, which Spark can write to and read from
any store.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StructField,
                               StructType)
from tokenizers import Tokenizer

from timepay.llm.texts import id_range, map_texts
from timepay.session import checkpoint_dir
from timepay.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

BLOCK_TOKENS = 1 << 20
# A pair that occurs less often in a block gets no rule.
MIN_PAIRS = 24

MEMO_SIZE = 400_000


@lru_cache(maxsize=2)
def batch_encoder(content: str):
    """A function from texts to their ids, which remembers words between calls.

    The tokenizer always cuts before a single space that a visible character
    follows, so each word is tokenized once with its space; a text with other
    spacing is tokenized whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    known: dict[str, bytes] = {}

    def run(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > MEMO_SIZE:
            known.clear()
        split = [text.split(" ") for text in texts]
        fresh = set().union(*[words[1:] for words in split]).difference(known)
        odd = {word for word in fresh if not word or word[0].isspace()}
        fresh = list(fresh - odd)
        known.update(zip(fresh, run([" " + word for word in fresh]), strict=True))
        whole = {i for i, words in enumerate(split) if odd and not odd.isdisjoint(words[1:])}
        heads = run([text if i in whole else words[0]
                     for i, (text, words) in enumerate(zip(texts, split, strict=True))])
        return [head if i in whole else head + b"".join(map(known.__getitem__, words[1:]))
                for i, (head, words) in enumerate(zip(heads, split, strict=True))]

    return encode


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file's content (under 2 MB), read on the driver and shipped to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``id_col`` and ``token_ids`` (little-endian unsigned 32-bit) of each text, with ``end_id`` last."""
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    def make():
        encode = batch_encoder(shipped.value)
        return lambda texts: [[ids + end for ids in encode([t or "" for t in texts])]]

    return map_texts(docs, make, StructType([StructField("token_ids", BinaryType())]),
                     id_col, text_col)


def compress(ids: np.ndarray, min_pairs: int = MIN_PAIRS) -> tuple[int, np.ndarray, np.ndarray]:
    """Re-Pair: ``(first, rules, sequence)``; symbol ``first + i`` stands for the pair ``rules[i]``.

    Each round makes rules for all pairs within a factor of the most frequent one, so
    a block takes a few array passes. Of overlapping pairs the leftmost is replaced.
    """
    first = int(ids.max(initial=0)) + 1
    sequence, symbols, rules = ids.astype(np.int64), first, [np.zeros((0, 2), np.int64)]
    while len(sequence) > 1:
        left, right = sequence[:-1], sequence[1:]
        bins = ((left * 0x9E3779B1 + right * 0x85EBCA77) >> 7) & 0xFFFFF
        counts = np.bincount(bins, minlength=1 << 20)
        least = max(min_pairs, int(counts.max()) // 6)
        some = np.flatnonzero(counts[bins] >= least)
        pairs, group, times = np.unique(left[some] << 32 | right[some], return_inverse=True,
                                        return_counts=True)
        rank = np.where(times >= least, np.cumsum(times >= least) - 1, -1)
        if rank.max(initial=-1) < 0:
            if least == min_pairs:
                break
            least = max(min_pairs, int(times.max()))
            rank = np.where(times >= least, np.cumsum(times >= least) - 1, -1)
            if rank.max() < 0:
                break
        chosen = rank[group]
        some, chosen = some[chosen >= 0], chosen[chosen >= 0]
        # In a run of overlapping pairs, every other one is replaced.
        fresh = np.r_[True, np.diff(some) != 1]
        offset = np.arange(len(some)) - np.maximum.accumulate(np.where(fresh, np.arange(len(some)), 0))
        some, chosen = some[offset % 2 == 0], chosen[offset % 2 == 0]
        new = pairs[rank >= 0]
        rules.append(np.stack([new >> 32, new & 0xFFFFFFFF], axis=1))
        sequence[some] = symbols + chosen
        keep = np.ones(len(sequence), bool)
        keep[some + 1] = False
        sequence, symbols = sequence[keep], symbols + len(new)
    return first, np.concatenate(rules), sequence


def symbol_lengths(first: int, rules: np.ndarray) -> np.ndarray:
    """Tokens that each rule's symbol stands for."""
    lengths = np.ones(first + len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist(), first):
        lengths[i] = lengths[a] + lengths[b]
    return lengths[first:]


def expand(first: int, rules: np.ndarray, lengths: np.ndarray, sequence: np.ndarray,
           start: int = 0, stop: int | None = None) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of a block, expanding only the symbols that hold them."""
    sizes = np.where(sequence < first, 1, lengths[np.maximum(sequence - first, 0)]
                     if len(lengths) else 1)
    ends = np.cumsum(sizes)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    a = int(np.searchsorted(ends, start, "right"))
    b = int(np.searchsorted(ends, stop, "left")) + 1
    part, skip = sequence[a:b], start - int(ends[a] - sizes[a]) if a < len(ends) else 0
    while True:
        rule = part >= first
        if not rule.any():
            return part[skip:skip + stop - start]
        at = np.cumsum(1 + rule) - 1 - rule
        wider = np.empty(int(at[-1]) + 1 + int(rule[-1]), part.dtype)
        wider[at] = part
        wider[at[rule]], wider[at[rule] + 1] = rules[part[rule] - first].T
        part = wider


BLOCK = StructType([
    StructField("range", IntegerType()), StructField("block", IntegerType()),
    StructField("range_start", LongType()), StructField("n_tokens", LongType()),
    StructField("doc_lengths", ArrayType(LongType())), StructField("first_symbol", LongType()),
    StructField("rules", BinaryType()), StructField("lengths", BinaryType()),
    StructField("sequence", BinaryType())])


def write_token_files(tokens: DataFrame, path: str, id_col: str = "doc_id",
                      block_tokens: int = BLOCK_TOKENS) -> None:
    """Write the ``token_ids`` of all rows to ``path`` in ascending order of ``id_col``."""
    schema = StructType([*BLOCK, StructField("doc_ids", ArrayType(tokens.schema[id_col].dataType))])
    arrow = to_arrow_schema(schema)

    def pack(number: int, block: int, start: int, ids: list, parts: list[bytes]) -> pa.RecordBatch:
        values = np.frombuffer(b"".join(parts), "<u4")
        first, rules, sequence = compress(values)
        symbols = "<u2" if first + len(rules) <= 1 << 16 else "<u4"
        row = {"range": number, "block": block, "range_start": start, "n_tokens": len(values),
               "doc_lengths": [len(p) // 4 for p in parts], "first_symbol": first,
               "rules": rules.astype("<u4").tobytes(),
               "lengths": symbol_lengths(first, rules).astype("<u4").tobytes(),
               "sequence": sequence.astype(symbols).tobytes(), "doc_ids": ids}
        return pa.RecordBatch.from_pylist([row], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, start, held, ids, parts = None, 0, 0, 0, [], []
        for batch in batches:
            for where, doc, tokens in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if parts and (where != number or held >= block_tokens):
                    yield pack(number, block, start, ids, parts)
                    block, start, held, ids, parts = block + 1, start + held, 0, [], []
                if where != number:
                    number, block, start = where, 0, 0
                ids.append(doc)
                parts.append(tokens)
                held += len(tokens) // 4
        if parts:
            yield pack(number, block, start, ids, parts)

    (tokens.select("range", id_col, "token_ids").repartition("range")
     .sortWithinPartitions("range", id_col).mapInArrow(run, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``start`` (tokens of all rows before) and ``token_ids`` of every stored row."""
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("range").agg(F.sum("n_tokens").alias("n"))  # a row for each range
    before = totals.select("range", F.coalesce(F.sum("n").over(
        Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    schema = StructType([
        StructField(id_col, blocks.schema["doc_ids"].dataType.elementType),
        StructField("start", LongType()), StructField("token_ids", BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2).astype(np.int64)
                symbols = "<u2" if row["first_symbol"] + len(rules) <= 1 << 16 else "<u4"
                ids = expand(row["first_symbol"], rules, np.frombuffer(row["lengths"], "<u4"),
                             np.frombuffer(row["sequence"], symbols).astype(np.int64)).astype("<u4")
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], arrow.field(0).type),
                    pa.array(starts + row["range_start"] + row["before"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    schema=arrow)

    return blocks.join(F.broadcast(before), "range").mapInArrow(run, schema)


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                    path: str | None = None) -> DataFrame:
    """Write all documents' tokens to files and index them from the files: start, length, checksum.

    Files go to ``path``, or to a new folder in the session's shared checkpoint folder.
    """
    docs = read_table(spark, tables_dir, "documents")
    path = path or f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    tokens = tokenize(docs, read_tokenizer(tokenizer_dir))
    write_token_files(tokens.withColumn("range", id_range(docs, "doc_id")), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
