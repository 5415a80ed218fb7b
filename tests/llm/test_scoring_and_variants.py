"""Causal language model, spelling variants and hard negatives on small invented rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from timepay.llm.hard_negatives import hard_negatives, hilbert_index
from timepay.llm.spelling_variants import Acceptor, count_words, spelling_variants


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_acceptor_finds_exactly_the_pairs_one_edit_apart():
    rng = random.Random(5)
    for letters in ("ab", "abcd"):
        words = sorted({"".join(rng.choices(letters, k=rng.randint(0, 7))) for _ in range(60)})
        pairs = {(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if differ_by_one(words[i], words[j])}
        assert Acceptor(words).one_edit_apart() == pairs


def test_variants_follow_forms_to_the_end(spark):
    # Made-up misspellings: each has at most half the count of the next.
    rows = [("harbour", 40), ("harbor", 20), ("harbr", 5), ("quayside", 3), ("lon", 99), ("x" * 3000, 3),
            ("x" * 3001, 9), (None, 9)]
    words = spark.createDataFrame(rows, "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(words).collect()}
    assert got == {
        "harbour": (None, "harbour", 40, 1, None), "harbor": ("harbour", "harbour", 20, 2, 40),
        "harbr": ("harbor", "harbour", 5, 1, 20), "quayside": (None, "quayside", 3, 0, None),
        "x" * 3000: ("x" * 3001, "x" * 3001, 3, 1, 9), "x" * 3001: (None, "x" * 3001, 9, 1, None)}
    assert spelling_variants(words.limit(0)).count() == 0


def test_words_are_runs_of_letters_in_lower_case(spark):
    docs = spark.createDataFrame([("Élan ÉLAN élan2élan",), (None,), ("",), ("Tea-tea",)], "text string")
    assert {r.word: r.n for r in count_words(docs).collect()} == {"Élan": 2, "élan": 2, "tea": 2}


def test_curve_visits_every_cell_and_moves_to_a_neighbour():
    cells = np.array(np.meshgrid(*[range(4)] * 3)).reshape(3, -1).T
    place = hilbert_index(cells, bits=2)
    assert sorted(place) == list(range(64))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_hard_negatives_of_odd_rows(spark):
    nan = float("nan")
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.0]), (2, 2, [0.8, 0.1]), (3, 2, [0.8, 0.5]), (4, 2, [0.1, 0.9]),
            (5, None, [0.8, 0.0]), (6, 2, None), (7, 2, [0.8, nan]), (8, 2, [0.8, None]), (9, 2, [0.8]), (None, 2, [0.8, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("x", F.lit("clash"))
    # 256 x 0.9 = 230.4 and 256 x 0.8 = 204.8; products with (256, 0).
    assert [tuple(r) for r in hard_negatives(frame).orderBy("rank").collect()] == [
        (0, 1, 1, 2, 256 * 230, 256 * 204), (0, 1, 2, 3, 256 * 230, 256 * 204)]
    assert hard_negatives(frame.limit(0)).count() == 0


def test_one_vector_may_fill_blocks_without_anchors(spark):
    rows = [(i, i % 2, [1.0, 0.0]) for i in range(1, 3000) if i % 50] + [(0, 1, [1.0, 0.0]), (5000, 0, [0.6, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = [tuple(r) for r in hard_negatives(frame).orderBy("anchor_id", "positive_id", "rank").collect()]
    # Only row 5000 scores under its equals: floor(153.6) x 256, against the first five of the odd ids.
    assert got == [(0, i, 1, 5000, 65536, 153 * 256) for i in (1, 3, 5, 7, 9)]
