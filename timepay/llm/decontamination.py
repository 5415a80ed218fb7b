"""Benchmark passages inside documents, found despite small edits.

By the q-gram lemma, a copy of an item of m characters with at most e edits
shares at least m - q + 1 - q e of the item's q-grams with it, and they lie
within e neighbouring diagonals (position in the text minus position in the
item). Shared q-grams are counted in overlapping bands of diagonals; bands that
reach the bound are verified by an alignment confined to the band.

Items are looked for whole and, as a text may quote only a part of one, in
overlapping passages of PASSAGE characters with an edit budget of their own;
passages that overlap in a text are joined. An unchanged quote of at least
PASSAGE + STEP - 1 characters holds a whole passage. Short items are looked for
without edits, between word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from timepay.llm.texts import map_texts
from timepay.sources.tables import read_table

Q = 8
EDIT_SHARE = 0.06  # edits allowed for each character of an item
MIN_CHARS = 40  # shorter items may not have edits
PASSAGE, STEP = 60, 12

# Characters of items that go to the tasks at once; more items take more passes.
BLOCK_CHARS = 2_000_000

# Case and white space do not count as edits. The table covers the basic plane.
FOLD = np.arange(1 << 16, dtype=np.uint32)
for _code in range(1 << 16):
    _char = chr(_code)
    if _char.isspace():
        FOLD[_code] = 32
    elif len(_char.lower()) == 1:
        FOLD[_code] = min(ord(_char.lower()), 0xFFFF)
# Letters and digits of scripts that set words apart.
WORDS = np.array([code < 0x2E80 and chr(code).isalnum() for code in range(1 << 16)])
BREAK = np.uint32(0x110000)  # no character: stands between texts


def fold(text: str) -> np.ndarray:
    """Code points in lower case, with every white space a blank; one for each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    low = FOLD[np.minimum(codes, 0xFFFF)]
    return np.where(codes > 0xFFFF, codes, low).astype(np.uint32)


def grams(codes: np.ndarray) -> np.ndarray:
    """Each run of Q characters as 64 bits, a byte for each. Equal runs give equal values."""
    packed = np.ascontiguousarray((codes ^ (codes >> 8)).astype(np.uint8))
    if len(packed) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray((len(packed) - Q + 1,), "<u8", packed, strides=(1,)).copy()


@dataclass
class Items:
    """Items with their q-grams: sorted values, and the item and position of each occurrence.

    Short items are apart, by length: sorted values of their first characters, and the items.
    """
    numbers: list[int]  # places in the given list of the items that may have edits
    codes: list[np.ndarray]
    values: np.ndarray
    item: np.ndarray
    position: np.ndarray
    seen: np.ndarray  # by a hash of the value, whether an item has it
    short: dict[int, tuple[np.ndarray, list[tuple[int, np.ndarray]]]]

    @classmethod
    def of(cls, texts: list[str]) -> "Items":
        every = [fold(text) for text in texts]
        numbers = [i for i, c in enumerate(every) if len(c) >= MIN_CHARS]
        codes = [every[i] for i in numbers]
        found = [grams(c) for c in codes]
        values = np.concatenate([np.zeros(0, np.uint64), *found])
        order = np.argsort(values, kind="stable")
        item = np.repeat(np.arange(len(codes)), [len(f) for f in found])
        position = np.concatenate([np.zeros(0, int), *[np.arange(len(f)) for f in found]])
        bits = max(16, int(len(values)).bit_length() + 4)
        seen = np.zeros(1 << bits, bool)
        seen[slot(values, bits)] = True
        short: dict = {}
        for i, c in enumerate(every):
            if 0 < len(c) < MIN_CHARS:
                head = grams(np.r_[c, np.zeros(Q, np.uint32)])[0]
                short.setdefault(len(c), []).append((int(head), i, c))
        for size, rows in short.items():
            rows.sort(key=lambda row: row[:2])
            short[size] = np.array([row[0] for row in rows], np.uint64), [row[1:] for row in rows]
        return cls(numbers, codes, values[order], item[order], position[order], seen, short)

    def budgets(self) -> tuple[np.ndarray, np.ndarray]:
        """Edits allowed in each item, and the shared q-grams that so many edits leave."""
        sizes = np.array([len(c) for c in self.codes])
        edits = np.minimum((sizes * EDIT_SHARE).astype(int), (sizes - Q) // Q)
        return edits, sizes - Q + 1 - Q * edits

    def passages(self) -> np.ndarray:
        """How many passages each item has; they start at multiples of STEP."""
        sizes = np.array([len(c) for c in self.codes])
        return np.where(sizes > PASSAGE, (sizes - PASSAGE) // STEP + 1, 0)


PASSAGE_EDITS = int(PASSAGE * EDIT_SHARE)
PASSAGE_BOUND = PASSAGE - Q + 1 - Q * PASSAGE_EDITS


def slot(values: np.ndarray, bits: int) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def dense(hit: np.ndarray, items: Items) -> np.ndarray:
    """Positions of ``hit`` that lie where an item's bound could be reached at all.

    An item's region cut into stretches as long as the shortest region has at
    least one stretch with an even share of the shared q-grams.
    """
    edits, bound = items.budgets()
    sizes = np.array([len(c) for c in items.codes]) + edits
    longest = int(sizes.max())
    if items.passages().any():
        sizes, bound = np.r_[sizes, PASSAGE + PASSAGE_EDITS], np.r_[bound, PASSAGE_BOUND]
    window = int(sizes.min())
    least = int(np.min(-(-bound // -(-sizes // window))))
    total = np.r_[0, np.cumsum(hit, dtype=np.int32)]
    ends = np.minimum(np.arange(len(hit)) + window, len(hit))
    start = np.flatnonzero(total[ends] - total[:-1] >= least)
    if not len(start):
        return start
    reach = longest + window
    change = np.zeros(len(hit) + 1, np.int32)
    cells = start[np.r_[True, np.diff(start) > 1]], start[np.r_[np.diff(start) > 1, True]]
    np.add.at(change, np.maximum(cells[0] - reach, 0), 1)
    np.add.at(change, np.minimum(cells[1] + reach, len(hit)), -1)
    return np.flatnonzero(hit & (np.cumsum(change[:-1]) > 0))


def bands(owner: np.ndarray, diagonal: np.ndarray, edits: np.ndarray, bound: np.ndarray,
          size: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """Owners with the first diagonal of each band that reaches the bound, and the band's width."""
    band = (diagonal + size) // (edits[owner] + 1)  # never negative
    keys = np.concatenate([owner << 40 | band, owner << 40 | (band - 1)])
    found, counts = np.unique(keys, return_counts=True)
    found = found[counts >= bound[found >> 40]]
    for i in np.unique(found >> 40):
        width = int(edits[i]) + 1
        yield int(i), (found[found >> 40 == i] & ((1 << 40) - 1)) * width - size, 2 * width


def candidates(codes: np.ndarray, items: Items) -> Iterator[tuple[int, int | None, np.ndarray, int]]:
    """Bands of whole items (``None``), then of passages, which their first character names."""
    values = grams(codes)
    if not len(values) or not len(items.values):
        return
    at = dense(items.seen[slot(values, len(items.seen).bit_length() - 1)], items)
    low = np.searchsorted(items.values, values[at], "left")
    sizes = np.searchsorted(items.values, values[at], "right") - low
    row = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    item, position, place = items.item[row], items.position[row], np.repeat(at, sizes)
    for i, first, width in bands(item, place - position, *items.budgets(), len(codes)):
        yield i, None, first, width
    count = items.passages()
    base, owners, diagonals = np.cumsum(count) - count, [], []
    for back in range(-(-PASSAGE // STEP)):
        k = position // STEP - back
        inside = (k >= 0) & (k < count[item]) & (position + Q <= k * STEP + PASSAGE)
        owners.append((base[item] + k)[inside])
        diagonals.append((place - position + k * STEP)[inside])
    total = int(count.sum())
    for i, first, width in bands(np.concatenate(owners), np.concatenate(diagonals), np.full(total, PASSAGE_EDITS),
                                 np.full(total, PASSAGE_BOUND), len(codes)):
        owner = int(np.searchsorted(base + count, i, "right"))
        yield owner, (i - int(base[owner])) * STEP, first, width


def align(codes: np.ndarray, item: np.ndarray, first: np.ndarray, width: int, edits: int) -> list:
    """Best alignment of ``item`` in each band: ``(start, end, edits)`` where few enough.

    A cell holds edits and start in one number, so its minimum is the fewest
    edits and then the leftmost start. Text before and after the item is free.
    """
    unit = 1 << 40
    diagonal = first[:, None] - edits + np.arange(width + 2 * edits)
    slope = np.arange(diagonal.shape[1]) * unit
    padded = np.r_[codes, BREAK]
    cost = np.clip(diagonal, 0, len(codes))
    for i, code in enumerate(item):
        at = diagonal + i
        inside = (at >= 0) & (at < len(codes))
        same = padded[np.where(inside, at, len(codes))] == code
        skip = np.c_[cost[:, 1:] + unit, np.full(len(cost), unit << 20)]
        cost = np.minimum(cost + np.where(same, 0, unit), skip)
        cost = np.minimum.accumulate(cost - slope, axis=1) + slope
    best = cost.argmin(axis=1)
    score = cost[np.arange(len(cost)), best]
    ends = diagonal[np.arange(len(cost)), best] + len(item)
    return [(int(s % unit), int(end), int(s // unit)) for s, end in zip(score, ends, strict=True)
            if s // unit <= edits]


@dataclass
class Joined:
    """Several texts in one row of codes, a break after each."""

    codes: np.ndarray
    begins: np.ndarray  # of each text, and the end of the last break

    @classmethod
    def of(cls, folded: list) -> Joined:
        gap = np.full(Q, BREAK)
        return cls(np.concatenate([part for f in folded for part in (f, gap)]) if folded else gap[:0],
                   np.cumsum([0] + [len(f) + Q for f in folded]))

    def align(self, item: np.ndarray, first: np.ndarray, width: int, edits: int) -> list:
        """As :func:`align`, but each match lies within one text: a band over several is searched in each."""
        low = np.searchsorted(self.begins, np.maximum(first - edits, 0), "right") - 1
        last = np.minimum(first + width + edits + len(item), len(self.codes) - Q - 1)
        high = np.searchsorted(self.begins, np.maximum(last, 0), "right") - 1
        found = []
        for text in np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(low, high)])):
            begin, end = int(self.begins[text]), int(self.begins[text + 1]) - Q
            near = first[(low <= text) & (text <= high)] - begin
            found += [(a + begin, b + begin, cost) for a, b, cost in align(
                self.codes[begin:end], item, near, width, edits)]
        return found


def best(matches: list) -> list:
    """Of overlapping matches the one with the fewest edits."""
    taken: list = []
    for match in sorted(set(matches), key=lambda m: (m[2], m[0], m[1])):
        if all(match[1] <= a or match[0] >= b for a, b, _ in taken):
            taken.append(match)
    return taken


def join_passages(texts: Joined, item: np.ndarray, hits: list) -> list:
    """Joins ``(start, end, edits, offset in the item)`` that overlap in text and item alike."""
    codes, joined = texts.codes, []
    for start, end, cost, offset in sorted(hits):
        for group in joined:
            if start < group["end"] and abs(start - offset - group["diagonals"][-1]) <= 2 * PASSAGE_EDITS:
                group["end"], group["last"] = max(end, group["end"]), max(offset + PASSAGE, group["last"])
                group["first"] = min(offset, group["first"])
                group["edits"] += cost
                group["diagonals"].append(start - offset)
                break
        else:
            joined.append({"start": start, "end": end, "first": offset, "last": offset + PASSAGE,
                           "edits": cost, "diagonals": [start - offset]})
    found = []
    for g in joined:
        start, end, first, last, cost = (g[k] for k in ("start", "end", "first", "last", "edits"))
        if cost and len(g["diagonals"]) > 1:  # edits in several passages count once
            low = min(g["diagonals"]) + first
            whole = texts.align(item[first:last], np.array([low]), max(g["diagonals"]) + first - low + 1, cost)
            start, end, cost = whole[0] if whole else (start, end, cost)
        while first > 0 and start > 0 and codes[start - 1] == item[first - 1]:
            start, first = start - 1, first - 1
        while last < len(item) and end < len(codes) and codes[end] == item[last]:
            end, last = end + 1, last + 1
        found.append((start, end, cost))
    return found


def search(texts: list[str], items: Items) -> list[list[tuple[int, int, int, int]]]:
    """``(item, start, end, edits)`` of the copies in each text, the best of overlapping ones."""
    folded = [fold(text) for text in texts]
    joined = Joined.of(folded)
    codes, begins = joined.codes, joined.begins
    edits = items.budgets()[0]
    copies: dict[int, list] = {}
    quotes: dict[int, list] = {}
    for i, offset, first, width in candidates(codes, items):
        if offset is None:
            copies[i] = best(joined.align(items.codes[i], first, width, int(edits[i])))
            continue
        for a, b, _ in copies.get(i, []):  # nothing is left to find inside a whole copy
            first = first[(first + width < a) | (first + PASSAGE > b + width)]
        if len(first):
            passage = items.codes[i][offset:offset + PASSAGE]
            quotes.setdefault(i, []).extend(
                (*m, offset) for m in best(joined.align(passage, first, width, PASSAGE_EDITS)))
    for i, hits in quotes.items():
        whole = copies.setdefault(i, [])
        whole += [q for q in best(join_passages(joined, items.codes[i], hits))
                  if all(q[1] <= a or q[0] >= b for a, b, _ in whole)]
    found: list[list] = [[] for _ in texts]
    for i, matches in [*((items.numbers[i], m) for i, m in copies.items()), *short_copies(codes, items)]:
        for start, end, cost in matches:
            text = int(np.searchsorted(begins, start, "right")) - 1
            size = len(folded[text])
            start, end = start - int(begins[text]), end - int(begins[text])
            found[text].append((i, min(start, size), min(end, size), cost))
    return [sorted(f, key=lambda m: (m[1], m[0])) for f in found]


def short_copies(codes: np.ndarray, items: Items) -> Iterator[tuple[int, list]]:
    """Unchanged copies of the short items that begin and end with a word."""
    if not items.short or not len(codes):
        return
    word = WORDS[np.minimum(codes, 0xFFFF)] & (codes <= 0xFFFF)
    edge = np.r_[True, ~(word[1:] & word[:-1]), True]
    starts = np.flatnonzero(edge[:len(codes) - Q + 1])
    values = grams(codes)[starts]
    for size, (known, rows) in items.short.items():
        head = values & np.uint64((1 << 8 * min(size, Q)) - 1)
        low = np.minimum(np.searchsorted(known, head), len(known) - 1)
        found: dict[int, list] = {}
        for n in np.flatnonzero(known[low] == head):
            start, at = int(starts[n]), int(low[n])
            while at < len(known) and known[at] == head[n]:
                number, item = rows[at]
                if edge[min(start + size, len(codes))] and np.array_equal(codes[start:start + size], item):
                    found.setdefault(number, []).append((start, start + size, 0))
                at += 1
        yield from found.items()


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str,
                chars: int = BLOCK_CHARS) -> Iterator[tuple[list, list[str]]]:
    """Distinct item texts in blocks of bounded size, each with its smallest id."""
    rows = (benchmark.where(F.col(text_col).rlike(r"\S"))
            .groupBy(F.col(text_col).alias("t")).agg(F.min(id_col).alias("i")).orderBy("i", "t"))
    ids, texts, held = [], [], 0
    for row in rows.toLocalIterator():
        if texts and held + len(row["t"]) > chars:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(row["i"])
        texts.append(row["t"])
        held += len(row["t"])
    if texts:
        yield ids, texts


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Copies and quotes of benchmark items: ``id_col``, ``item_col``, ``start``, ``end`` and ``edits``.

    Positions are code points, the end exclusive. A quote's edits are those within it. Items with equal texts count as
    the one with the smallest id. Null and empty texts hold no copies, and an
    empty benchmark leaks nowhere.
    """
    match = StructType([StructField(n, LongType()) for n in ("item", "start", "end", "edits")])
    fields = StructType([StructField("found", ArrayType(match))])
    kind = benchmark.schema[item_col].dataType
    spark, parts = docs.sparkSession, []
    for ids, texts in item_blocks(benchmark, item_col, "text"):
        block = spark.sparkContext.broadcast(Items.of(texts))

        def make(block=block):
            return lambda rows: [[[dict(zip(match.names, m, strict=True)) for m in found]
                                  for found in search([t or "" for t in rows], block.value)]]

        names = F.array(*[F.lit(i) for i in ids])
        parts.append(map_texts(docs, make, fields, id_col, text_col)
                     .select(id_col, F.explode("found").alias("m"))
                     .select(id_col, names[F.col("m.item").cast("int")].cast(kind).alias(item_col),
                             "m.start", "m.end", "m.edits"))
    if not parts:
        empty = StructType([docs.select(id_col).schema[0], StructField(item_col, kind), *match[1:]])
        return spark.createDataFrame([], empty)
    return reduce(DataFrame.unionByName, parts)


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every copy or long quote of a benchmark item in a document; documents without one have no row."""
    return find_leaks(read_table(spark, tables_dir, "documents"),
                      read_table(spark, tables_dir, "benchmark"))
