"""What a text gives does not depend on its neighbours, nor what is learned on the number of copies."""

from __future__ import annotations

import base64
import random
import time
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from timepay.llm import decontamination, language_id
from timepay.llm.texts import sampled_texts


def fewest_edits(text: str, item: str) -> int:
    """Edits of the best copy of ``item`` anywhere in ``text``, by the plain table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def test_leaks_do_not_depend_on_order_or_grouping():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
    item = " ".join(word() for _ in range(24))
    slip = item[:60] + item[61:90] + "z" + item[90:]  # one character lost, one added
    half = len(item) // 2
    texts = [item[:half], item[half:], f"{word()} {slip} {word()}", " ".join(word() for _ in range(30)), ""]
    items = decontamination.Items.of([item])
    alone = [decontamination.search([text], items)[0] for text in texts]
    assert [bool(found) for found in alone] == [True, True, True, False, False]
    assert alone[0][0][3] == alone[1][0][3] == 0
    assert alone[2][0][3] == fewest_edits(texts[2], item) == 2
    for order in permutations(range(len(texts))):
        found = decontamination.search([texts[i] for i in order], items)
        assert found == [alone[i] for i in order], order


def test_number_signs_are_no_letters():
    assert language_id.WORDS.findall("½ ② Ⅳ 7 Straße x² 三") == ["Straße", "x", "三"]


def test_words_are_found_fast_beside_number_signs():
    text = "Straße x² ½ ② Ⅳ 7 三x½y a_b été don't " * 500  # invented
    times = []
    for find in (language_id.WORDS.findall, language_id.words_of):
        start = time.process_time()
        found = find(text)
        times.append(time.process_time() - start)
        assert found == "Straße x 三x y a b été don t".split() * 500
    assert times[1] < times[0] / 2


def test_samples_hold_different_texts_of_each_group(spark):
    rows = [("a", "copied")] * 500 + [("a", f"a{i}") for i in range(20)] + [("b", "only"), ("b", "only")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(8)
    got = sampled_texts(docs, "text", 5, "lang")
    assert [r.lang for r in got] == ["a"] * 5 + ["b"] and len({r.text for r in got}) == 6
    assert len(sampled_texts(docs, "text", 21)) == 21
    assert sampled_texts(docs.where(F.lit(False)), "text", 5, "lang") == []
