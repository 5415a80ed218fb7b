"""Preparation of a document corpus for training, stage by stage.

Each stage takes what the stage before it kept, written as Parquet, and all but the
last return the columns of ``documents``. ``run`` applies them to the
``documents`` table of a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepay.llm.byte_bpe import encode_texts, read_rank_file
from timepay.llm.decontamination import find_leaks
from timepay.llm.language_id import UNKNOWN, identify_languages, learn_languages
from timepay.llm.near_dedup import near_duplicates
from timepay.llm.personal_data import find_personal_data, learn_personal_data
from timepay.session import checkpoint_dir
from timepay.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A text whose words agree on no language to at least this degree is rejected.
LEAST_LANGUAGE_SCORE = 0.4


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a recognised language. ``lang`` becomes what the text is written in.

    Rows without a ``doc_id`` go too, as no later decision could name them.
    """
    found = identify_languages(docs.where("doc_id is not null"), learn_languages(docs),
                               keep=("text", "source", "n_chars"))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)) \
        .withColumnRenamed("lang_pred", "lang").select(*COLUMNS)


def near_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that repeat a ``doc_id``, one stays.
    """
    firsts = near_duplicates(docs).where(F.col("doc_id") == F.col("component_id"))
    return docs.join(firsts, "doc_id", "left_semi").select(*COLUMNS).dropDuplicates(["doc_id"])


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy or long quote of a benchmark item.

    Items of one word or number, such as the answer "yes", are in unrelated texts too and do not count.
    """
    items = read_table(spark, sf_dir, "benchmark").where(~F.col("text").rlike(r"^\s*[\p{IsLatin}\p{N}]+\s*$"))
    leaks = find_leaks(docs, items)
    return docs.join(leaks, "doc_id", "left_anti").select(*COLUMNS)


def personal_data_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, such as ``[email]``."""
    found = find_personal_data(docs, learn_personal_data(docs), keep=("lang", "source"), masked=True)
    return found.withColumnRenamed("masked", "text").withColumn(
        "n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def encoding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to."""
    tokens = encode_texts(docs, read_rank_file(), decoded=True)
    return tokens.select("doc_id", "n_tokens", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", language_stage),
    ("near_dedup", near_dedup_stage),
    ("decontamination", decontamination_stage),
    ("personal_data", personal_data_stage),
    ("encoding", encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is saved and read again."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
