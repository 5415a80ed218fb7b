"""Personal data in whole texts: known forms, and what a character model finds beyond them.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. A
bidirectional LSTM over characters, with the transitions of a conditional
random field on top, also marks values in other notations. It is trained in
numpy on labelled spans: values in many notations, placed into sampled texts.
A text is decoded in overlapping windows; each character takes its label from
the window that has it in its core, and the labels of the whole text are then
joined into spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from timepay.llm.chain import forward_backward, seen_moves, windows
from timepay.llm.texts import map_texts, sampled_texts
from timepay.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0: none

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# One class for digits, small letters, capitals and other signs each, and one for each mark below.
MARKS = " \n.,-()+@_%:=\"'/[]"
CLASSES = len(MARKS) + 5
CLASS = np.full(129, 4, np.uint8)
for _code in range(128):
    _char = chr(_code)
    CLASS[_code] = (5 + MARKS.index(_char) if _char in MARKS else 1 if _char.isdigit()
                    else 2 if _char.islower() else 3 if _char.isupper() else 4)
CLASS[128] = 2  # most characters beyond ASCII are letters

HIDDEN = 6
CORE, CONTEXT = 224, 16
BATCH_WINDOWS = 2_048

# Texts that training samples, the longest of them, and the training schedule.
SAMPLE_ROWS, SAMPLE_CHARS = 1_000, 20_000
STEPS, BATCH, LENGTH, RATE = 500, 64, 80, 0.02

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> list[Span]:
    """Leftmost addresses, found from their @ signs so that long words cost no more than short ones."""
    found, low = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[low:at]
        start = low + len(before.rstrip(LOCAL))
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            found.append(("email", start, host.end()))
        low = host.end() if host else at + 1
        at = text.find("@", low)
    return found


def base_spans(text: str) -> list[Span]:
    """Spans of the four known forms, leftmost and non-overlapping within each."""
    found = emails(text)
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = digits_of(m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in PHONE.finditer(text)
                    if 8 <= len(digits_of(m[0])) <= 15]


def classes(text: str) -> np.ndarray:
    """The class of each character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return CLASS[np.minimum(codes, 128)]


@dataclass
class Tagger:
    """Two LSTMs (forward and backward in time) and the transitions between labels.

    Gates are cut-off lines in place of sigmoids, which keeps long texts cheap. Rows of
    ``into`` and ``again`` are the input, forget and output gates and the new value.
    """
    into: np.ndarray  # (2, 4 * HIDDEN, CLASSES)
    again: np.ndarray  # (2, 4 * HIDDEN, HIDDEN)
    out: np.ndarray  # (2, LABELS, HIDDEN)
    bias: np.ndarray  # (LABELS, 1)
    moves: np.ndarray  # (LABELS, LABELS)

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> "Tagger":
        into = rng.normal(0, 0.3, (2, 4 * HIDDEN, CLASSES))
        into[:, :3 * HIDDEN] += 0.5
        into[:, :, 0] = 0  # padding closes all gates
        return cls(*(a.astype(np.float32) for a in (
            into, rng.normal(0, 0.2, (2, 4 * HIDDEN, HIDDEN)), rng.normal(0, 0.3, (2, LABELS, HIDDEN)),
            np.zeros((LABELS, 1)), np.eye(LABELS) * 2)))

    def parts(self) -> list[np.ndarray]:
        return [self.into, self.again, self.out, self.bias, self.moves]


LOW = np.repeat(np.array([0, 0, 0, -1], np.float32), HIDDEN)[:, None]


def run_lstm(into: np.ndarray, again: np.ndarray, chars: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states (steps, HIDDEN, windows) over ``chars`` (steps, windows); ``keep`` gets the rest."""
    count = chars.shape[1]
    hidden = np.zeros((len(chars) + 1, HIDDEN, count), np.float32)
    cell = np.zeros((HIDDEN, count), np.float32)
    gates = np.empty((4 * HIDDEN, count), np.float32)
    low, high = np.broadcast_to(LOW, gates.shape).copy(), np.ones_like(gates)  # faster than scalars
    for t, column in enumerate(chars):
        np.matmul(again, hidden[t], out=gates)
        gates += np.take(into, column, axis=1)
        np.maximum(gates, low, out=gates)
        np.minimum(gates, high, out=gates)
        admit, forget, show, value = gates.reshape(4, HIDDEN, count)
        before = cell
        cell = forget * before
        cell += admit * value
        bounded = np.maximum(cell, low[3 * HIDDEN:])
        np.multiply(show, np.minimum(bounded, high[:HIDDEN], out=bounded), out=hidden[t + 1])
        if keep is not None:
            keep.append((gates.copy(), before, cell))
    return hidden[1:]


def emissions(tagger: Tagger, chars: np.ndarray, keep: list | None = None):
    """Label scores (steps, LABELS, windows) from both directions, and the hidden states."""
    traces = [None, None] if keep is None else [[], []]
    ahead = run_lstm(tagger.into[0], tagger.again[0], chars, traces[0])
    back = run_lstm(tagger.into[1], tagger.again[1], chars[::-1], traces[1])[::-1]
    if keep is not None:
        keep += traces
    return tagger.out[0] @ ahead + tagger.out[1] @ back + tagger.bias, (ahead, back)


def _lstm_gradients(again: np.ndarray, chars: np.ndarray, hidden: np.ndarray, trace: list,
                    error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``into`` and ``again`` from errors (steps, HIDDEN, windows) of the hidden states."""
    into, repeat = np.zeros((4 * HIDDEN, CLASSES), np.float32), np.zeros_like(again)
    later = np.zeros_like(error[0])
    carried = np.zeros_like(error[0])
    one_hot = np.eye(CLASSES, dtype=np.float32)
    for t in range(len(chars) - 1, -1, -1):
        gates, before, cell = trace[t]
        admit, forget, show, value = gates.reshape(4, HIDDEN, -1)
        total = error[t] + later
        carried = carried + total * show * (np.abs(cell) < 1)
        back = np.concatenate([carried * value, carried * before, total * np.clip(cell, -1, 1),
                               carried * admit])
        back *= (gates > LOW) & (gates < 1)
        carried = carried * forget
        into += back @ one_hot[chars[t]]
        if t:
            repeat += back @ hidden[t - 1].T
        later = again.T @ back
    into[:, 0] = 0
    return into, repeat


def made_value(kind: int, rng: np.random.Generator) -> str:
    """An invented value of a kind in one of many notations; kind 0 is a harmless number."""
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    letters = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    pick = lambda *options: options[rng.integers(len(options))]
    if kind == 1:
        name = letters(rng.integers(2, 12)) + pick("", ".", "_", "-") + pick(letters(4), digits(2))
        host = letters(rng.integers(3, 9)) + pick("", digits(1))
        return name + pick("@", "@", "@", " @ ", "(at)", "[at]") + host + pick(".", ".", ".example.") + pick("com", "org", "de")
    if kind == 2:
        return pick(".", ".", ".", " . ").join(str(n) for n in rng.integers(0, 256, 4))
    if kind == 3:
        return pick("", " ", "-", ".").join(digits(4) for _ in range(4))
    if kind == 4:
        a, b, c = digits(3), digits(3), digits(4)
        return pick(f"+{digits(1)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+{digits(2)} {a} {b}{c}",
                    f"{a}.{b}.{c}", f"0{a} {b} {c}", f"+{digits(1)}-{a}-{b}-{c}")
    return pick(digits(rng.integers(1, 6)), f"{digits(1)}.{digits(2)}", f"20{digits(2)}-0{digits(1)}-1{digits(1)}",
                f"{digits(2)}:{digits(2)}", f"{digits(1)}.{digits(1)}.{digits(1)}", f"{digits(2)},{digits(3)}",
                f'token = "{letters(3)}{digits(3)}{letters(2)}{digits(9)}{letters(4)}"', f"{digits(2)}%")


def training_batch(texts: list[str], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Characters and labels (LENGTH, BATCH): pieces of texts with made values put between words."""
    chars, labels = np.zeros((LENGTH, BATCH), np.uint8), np.zeros((LENGTH, BATCH), int)
    for b in range(BATCH):
        text = texts[rng.integers(len(texts))]
        at = int(rng.integers(max(1, len(text) - LENGTH)))
        piece = text[at:at + LENGTH]
        marks = np.zeros(len(piece), int)
        for kind, start, end in base_spans(piece):
            marks[start:end] = KINDS.index(kind) + 1
        if rng.random() < 0.7:
            cut = piece.find(" ", int(rng.integers(0, LENGTH // 2)))
            if cut >= 0 and not marks[cut]:
                kind = int(rng.integers(0, LABELS))
                value = made_value(kind, rng)
                piece = f"{piece[:cut]} {value}{piece[cut:]}"
                marks = np.r_[marks[:cut], 0, np.full(len(value), kind), marks[cut:]]
        size = min(LENGTH, len(piece))
        chars[:size, b], labels[:size, b] = classes(piece)[:size], marks[:size]
    return chars, labels


def train(texts: list[str], steps: int = STEPS, seed: int = 7) -> Tagger:
    """Fit by Adam on the log-likelihood of labelled pieces; the same texts give the same model."""
    rng = np.random.default_rng(seed)
    tagger, texts = Tagger.fresh(rng), texts or [" "]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in tagger.parts()]
    for step in range(1, steps + 1):
        chars, labels = training_batch(texts, rng)
        real, traces = chars > 0, []
        scores, (ahead, back) = emissions(tagger, chars, traces)
        guess, expected = forward_backward(scores.transpose(0, 2, 1).astype(float), real, tagger.moves)
        error = ((guess - np.eye(LABELS)[labels]) * real[:, :, None] / real.sum(axis=0).mean() / BATCH * 8
                 ).transpose(0, 2, 1).astype(np.float32)
        first = _lstm_gradients(tagger.again[0], chars, ahead, traces[0], tagger.out[0].T @ error)
        second = _lstm_gradients(tagger.again[1], chars[::-1], back[::-1], traces[1],
                                 (tagger.out[1].T @ error)[::-1])
        moves = (expected - seen_moves(labels, real, LABELS)) / real.sum() * 8
        out = np.stack([np.einsum("tlb,thb->lh", error, h, optimize=True) for h in (ahead, back)])
        gradients = [np.stack([first[0], second[0]]), np.stack([first[1], second[1]]), out,
                     error.sum(axis=(0, 2))[:, None], moves]
        norm = np.sqrt(sum(float((g * g).sum()) for g in gradients))
        rate = RATE * (1 - 0.95 * step / steps)
        for part, grad, (m, v) in zip(tagger.parts(), gradients, moments, strict=True):
            grad = grad / max(1.0, norm)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            part -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return tagger


def best_labels(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Labels (steps, windows) of the best path through ``scores`` (steps, LABELS, windows).

    Where "none" leads at every step by more than other moves can win back, the best
    path is known to be "none" throughout; only other windows are decoded.
    """
    inner = max(0.0, float(moves[1:, 1:].max() - moves[0, 0]))
    edge = max(0.0, float(max(moves[0, 1:].max(), moves[1:, 0].max()) - moves[0, 0]))
    labels = np.zeros((len(scores), scores.shape[2]), np.uint8)
    lead = (scores[:, 0] - scores[:, 1:].max(axis=1)).min(axis=0)
    open_ = np.flatnonzero(lead <= inner + 2 * edge)
    scores = scores[:, :, open_]
    best, came = scores[0], np.zeros(scores.shape, np.uint8)
    for t in range(1, len(scores)):
        ways = best[:, None] + moves[:, :, None]  # (from, to, window)
        came[t] = ways.argmax(axis=0)
        best = ways.max(axis=0) + scores[t]
    at = best.argmax(axis=0)
    for t in range(len(scores) - 1, -1, -1):
        labels[t, open_] = at
        at = came[t, at, np.arange(len(open_))]
    return labels


def tag(tagger: Tagger, texts: list[str]) -> list[np.ndarray]:
    """The label of every character of each text."""
    sizes = np.array([len(t) for t in texts])
    chars = np.concatenate([np.zeros(0, np.uint8), *map(classes, texts)])
    begin, labels = np.cumsum(sizes) - sizes, np.zeros(len(chars), np.uint8)
    owner, at, real, core = windows(sizes, CORE, CONTEXT)
    for a in range(0, len(owner), BATCH_WINDOWS):
        part = slice(a, a + BATCH_WINDOWS)
        where = np.where(real[:, part], at[:, part] + begin[owner[part]], 0)
        seen = np.where(real[:, part], chars[where], 0)
        found = best_labels(emissions(tagger, seen)[0], tagger.moves)
        own = core[:, part] & (found > 0)
        labels[where[own]] = found[own]
    return np.split(labels, begin[1:]) if len(texts) else []


def model_spans(text: str, labels: np.ndarray, known: list[Span]) -> list[Span]:
    """Runs of one label that hold enough of a value and touch no ``known`` span."""
    marked = np.flatnonzero(labels)
    if not len(marked):
        return []
    breaks = np.flatnonzero((np.diff(marked) > 1) | (np.diff(labels[marked].astype(int)) != 0))
    found = []
    for start, end in zip(marked[np.r_[0, breaks + 1]].tolist(), marked[np.r_[breaks, -1]].tolist(), strict=True):
        value = text[start:end + 1]
        start += len(value) - len(value.lstrip())
        end = start + len(value.strip())
        kind, count = KINDS[labels[marked[0]] - 1 if start == marked[0] else labels[start] - 1], len(digits_of(value))
        enough = {"email": "@" in value or "at" in value, "ip": value.count(".") == 3 and all(0 <= int(digits_of(p)[:4] or -1) <= 255 for p in value.split(".")),
                  "card": 13 <= count <= 19 and luhn(digits_of(value)), "phone": 7 <= count <= 15}[kind]
        if enough and not any(start < b and a < end for _, a, b in known):
            found.append((kind, start, end))
    return found


def learn_personal_data(docs: DataFrame, text_col: str = "text", rows: int = SAMPLE_ROWS,
                        chars: int = SAMPLE_CHARS) -> Tagger:
    """Train on at most ``rows`` different texts of at most ``chars`` characters, chosen by a hash."""
    sample = sampled_texts(docs.select(F.col(text_col).alias("t")).where(F.char_length("t").between(1, chars)), "t", rows)
    return train([row["t"] for row in sample])


def mask(text: str, spans: list[tuple]) -> str:
    """The text with each span (kind, start, end, ...) replaced by its kind in brackets.

    Of overlapping spans the leftmost gives the kind for all they cover.
    """
    parts, at = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda s: (s[1], s[2], s[0])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id",
                       text_col: str = "text", keep: tuple[str, ...] = (), masked: bool = False) -> DataFrame:
    """``id_col``, columns ``keep`` and ``spans`` (kind, start, end, known) of each text.

    Starts and ends are code points, the end exclusive. ``masked`` adds the column of that
    name: the text with every span replaced by its kind, such as ``[email]``; null stays null.

    ``known`` tells spans of the known forms from the model's. Spans are ordered by kind,
    then start. Null and empty texts have none.
    """
    shape = StructType([StructField("kind", StringType()), StructField("start", LongType()),
                        StructField("end", LongType()), StructField("known", LongType())])

    def make():
        def work(texts):
            rows, clean = [], []
            for given, labels in zip(texts, tag(tagger, [t or "" for t in texts]), strict=True):
                text = given or ""
                known = base_spans(text)
                spans = [(*s, 1) for s in known] + [(*s, 0) for s in model_spans(text, labels, known)]
                if masked:
                    clean.append(given if given is None else mask(given, spans))
                rows.append([dict(zip(shape.names, s, strict=True))
                             for s in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))])
            return [rows, clean] if masked else [rows]
        return work

    fields = [StructField("spans", ArrayType(shape)), StructField("masked", StringType())]
    return map_texts(docs, make, StructType(fields if masked else fields[:1]), id_col, text_col, keep)


def joined(spans):
    """Spans as ``kind:start:end`` texts joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the known forms, their digest and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, learn_personal_data(docs))
    known = F.filter("spans", lambda s: s["known"] == 1)
    return found.select(
        "doc_id",
        *[F.array_size(F.array_remove(F.transform(known, lambda s: s["kind"] == F.lit(kind)), False))
          .cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined(known), 256).alias("base_sha256"), joined("spans").alias("spans"))
