"""Group spelling variants: words one edit apart, and the more usual form of each.

The vocabulary is composed with a one-edit transducer and with itself again. Both sides are
the same minimal acceptor, so the composed machine walks pairs of its states: along one
state until the edit, then along two states that must accept the same rest.

The machine is cut at its initial states. Two words one edit apart share their first half or
their last half, so words meet under each half that a partner could share, and each such
group is composed by itself. A group holds only words that agree in half their letters,
however large the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepay.session import saved

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Distinct words that a task counts before it passes the counts on; bounds its memory only.
HELD_WORDS = 200_000


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in all texts, A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def flush() -> pa.RecordBatch:
            lowered = Counter()
            for word, n in counts.items():
                lowered[word.translate(LOWER)] += n
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(lowered.keys(), pa.string()),
                                               pa.array(lowered.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(RUN.findall(text.as_py() or ""))
                if len(counts) > HELD_WORDS:
                    yield flush()
        yield flush()

    parts = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The minimal acyclic automaton of some sorted, distinct words.

    ``states[s]`` is ``(accepts, {character: (state, offset)}, size)``. The offsets on the
    way of a word add up to its place in the sorted list, so results name words by place.
    """

    def __init__(self, words: list[str]):
        self.states: list[tuple[bool, dict, int]] = []
        self._known: dict[tuple, int] = {}
        self._shared: dict[tuple[int, int], list[tuple[int, int]]] = {}
        way, last = [[False, []]], ""  # what the last word passed through and its arcs so far
        for word in [*words, ""]:
            common = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                common += 1
            while len(way) > common + 1:
                state = self._state(*way.pop())
                way[-1][1].append((last[len(way) - 1], state))
            way.extend([False, []] for _ in word[common:])
            way[-1][0] = way[-1][0] or len(word) > 0 or (words[:1] == [""] and word == "")
            last = word
        self.start = self._state(*way[0])

    def _state(self, accepts: bool, arcs: list[tuple[str, int]]) -> int:
        key = (accepts, tuple(arcs))
        if key not in self._known:
            self._known[key] = len(self.states)
            onward, size = {}, int(accepts)
            for character, state in arcs:
                onward[character] = state, size
                size += self.states[state][2]
            self.states.append((accepts, onward, size))
        return self._known[key]

    def shared(self, p: int, q: int) -> list[tuple[int, int]]:
        """Places, within each of two states, of the rests that both accept."""
        memo, todo = self._shared, [(p, q)]
        while todo:
            pair = todo[-1]
            if pair in memo:
                todo.pop()
                continue
            (a, from_a, _), (b, from_b, _) = self.states[pair[0]], self.states[pair[1]]
            steps = [(from_a[c], from_b[c]) for c in from_a.keys() & from_b.keys()]
            missing = [(x[0], y[0]) for x, y in steps if (x[0], y[0]) not in memo]
            if missing:
                todo.extend(missing)
                continue
            found = [(0, 0)] if a and b else []
            for (x, i), (y, j) in steps:
                found.extend((i + k, j + m) for k, m in memo[x, y])
            memo[pair] = found
        return memo[p, q]

    def one_edit_apart(self) -> set[tuple[int, int]]:
        """Places of each two words that differ by one inserted, deleted or replaced character."""
        found, todo = set(), [(self.start, 0)]
        while todo:
            state, base = todo.pop()
            _, onward, size = self.states[state]
            if size < 2:
                continue
            arcs = list(onward.values())
            for k, (p, i) in enumerate(arcs):
                todo.append((p, base + i))
                for a, b in self.shared(p, state):
                    found.add((min(base + i + a, base + b), max(base + i + a, base + b)))
                for q, j in arcs[k + 1:]:
                    found.update((base + i + a, base + j + b) for a, b in self.shared(p, q))
        return found


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """``word, near, near_n``: every ordered pair of ``words`` (word, n) that are one edit apart."""
    length = F.char_length("word")
    # The shorter word of a pair sets how much is shared, so a word also meets words one shorter.
    halves = [F.struct(F.lit(first).alias("first"), (length - less).alias("size"),
                       (F.substring("word", F.lit(1), half) if first else F.right("word", length - less - half))
                       .alias("half"))
              for less in (0, 1) for half in [F.floor((length - less) / 2).cast("int")] for first in (True, False)]
    keyed = words.select("word", "n", F.inline(F.array(*halves))).where(F.col("size") >= least_length)

    def compose(key: tuple, rows: list[tuple[str, int]]) -> Iterator[tuple[str, str, int]]:
        first, size, half = key
        cut = len(half)
        rows = sorted(rows)
        rests = {(w[cut:] if first else w[:-cut]): (w, n) for w, n in rows}
        rests = dict(sorted(rests.items()))
        order = list(rests.values())
        for i, j in Acceptor(list(rests)).one_edit_apart():
            (a, n), (b, m) = order[i], order[j]
            if len(a) > size and len(b) > size:
                continue  # two longer words meet in their own group
            if not first and a[:size // 2] == b[:size // 2]:
                continue  # found under their first half
            yield a, b, m
            yield b, a, n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        out = []
        for key, group in groupby(every, key=lambda row: row[2:]):
            rows = [row[:2] for row in group]
            if len(rows) > 1:
                out.extend(compose(key, rows))
            if len(out) > HELD_WORDS:
                yield pa.RecordBatch.from_pylist([dict(zip(("word", "near", "near_n"), row)) for row in out])
                out = []
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(("word", "near", "near_n"), row)) for row in out])

    keys = ["first", "size", "half"]
    return (keyed.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, "word string, near string, near_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``forms`` (word, form) from each word ends.

    Every round doubles the steps taken, and a form has at least twice its word's count, so
    a handful of rounds suffices.
    """
    reached = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = saved(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Each word of a counted vocabulary (word, n) with its usual form.

    Words have at least ``least_length`` characters and ``least_count`` occurrences. ``form``
    is the near word of largest count (ties: the smallest word), if that is at least
    ``ratio`` times the word's own, else null; ``root`` is the end of the chain of forms.
    ``ratio`` is above 1, so chains end. Null words take no part.
    """
    known = saved(words.where((F.char_length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    near = near_words(known, least_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    formed = saved(known.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.n")).alias("form_n")), "variants")
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
