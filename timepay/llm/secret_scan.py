"""Secrets in whole texts: known credential forms, and strings too random to be words.

Three forms are found by pattern. Beyond them, every run of at least 16 credential
characters is a candidate: a window slides over it, its character counts are
updated as one character enters and one leaves, and windows whose Shannon
entropy is usual for random strings of their character class are joined into an
``entropy`` span, unless words and plain numbers fill most of them. Strings on an
allow-list, such as identifiers with a public form, are left out.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from math import log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from timepay.llm.texts import map_texts
from timepay.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

WINDOW = 20
SHORTEST = 16  # a shorter string is too little evidence; one under WINDOW is a window of its own
# Bits per character from which windows of 16, 17, 18, 19 and 20 characters count as random, by
# the narrowest class that holds the window: the 5th percentile of random windows of that class.
# Digits count from 20 on, as card, order and phone numbers look as random; with signs they are dates.
NEVER = 9.0
THRESHOLDS = (
    (re.compile(r"[0-9]+"), (NEVER, NEVER, NEVER, NEVER, 2.66)),
    (re.compile(r"[0-9+/_=-]+"), (NEVER,) * 5),
    (re.compile(r"[0-9a-f+/_=-]+|[0-9A-F+/_=-]+"), (2.85, 2.89, 2.96, 3.01, 3.04)),
    (re.compile(r"[a-z+/_=-]+|[A-Z+/_=-]+"), (3.15, 3.17, 3.26, 3.32, 3.38)),
    (re.compile(r"[a-z0-9+/_=-]+|[A-Z0-9+/_=-]+"), (3.25, 3.29, 3.37, 3.43, 3.48)),
    (re.compile(r"[A-Za-z+/_=-]+"), (3.45, 3.49, 3.57, 3.64, 3.68)),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), (3.50, 3.57, 3.64, 3.68, 3.78)),
)
LOWEST = tuple(min(bits[i] for _, bits in THRESHOLDS) for i in range(5))

# Words are as varied as random letters, but most of their neighbouring letters are frequent pairs.
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
PAIRS = frozenset((
    "aa ab ac ad ae ag ai al am an ap ar as at au be bj bl bo bu by ca ce ch ci ck cl co ct cu "
    "da de di do dt du ea eb ec ed ee ef eh ei el em en eo ep eq er es et eu ev ex ez fa fi fo "
    "fr fu ga ge gi gu ha hb hc he hg hh hi hl hn ho hr hs ht hu ia ic id ie if ig il im in io "
    "ir is it iv ja je ke la le lf li ll lo ls lt lu ly ma mb me mi mo mp na nb nc nd ne ng nh "
    "ni nk nl nm nn no np nq nr ns nt nu nv nw nz oa ob oc od oe of oi ol om on op or os ot ou "
    "ow pa pe pf pl po pr pt qu ra rb re rg rh ri rm rn ro rr rs rt ru ry sa sc sd se sg sh si "
    "sj sl sm so sp sq sr ss st su ta tb te th ti tl to tr ts tt tu ty tz ua ue uf ui ul um un "
    "uo up ur us ut ux va ve vi vo wh wi xa xe xo xt yp yt zu ").split())
ALLOWED = (
    r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",  # UUID
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",  # the key that cloud manuals print
)
KINDS = ("assign", "access", "hex", "entropy")
Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Spans of the three known forms, leftmost and non-overlapping within each."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


# c * log2(c) for every count that a window can hold.
TERMS = [0.0] + [c * log2(c) for c in range(1, WINDOW + 1)]


def plain_tokens(value: str) -> list[tuple[int, int]]:
    """Words and numbers in ``value``: known by their letter pairs, their length or signs around them."""
    found = []
    for m in TOKEN.finditer(value):
        start, end = m.span()
        size, token = end - start, m[0].lower()
        alone = not (value[start - 1:start].isalnum() or value[end:end + 1].isalnum())
        if token.isdigit():
            plain = size < WINDOW and (alone or size >= 6)
        elif size < 4:
            plain = alone
        else:
            plain = sum(token[i:i + 2] in PAIRS or ord(token[i + 1]) - ord(token[i]) == 1  # as in an alphabet
                        for i in range(size - 1)) >= 0.6 * (size - 1)
        if plain:
            found.append((start, end))
    return found


def random_parts(value: str, threshold: float, width: int = WINDOW,
                 judge: Callable[[int, float], bool] = lambda start, bits: True) -> list[tuple[int, int]]:
    """Parts of ``value`` covered by windows whose entropy is at least ``threshold``.

    With counts c in a window of w characters the entropy is log2(w) - sum(c log2 c) / w,
    so one character entering and one leaving change two terms of the sum. ``judge`` takes
    such a window's start and entropy and may refuse it.
    """
    most = (log2(width) - threshold) * width + 1e-9
    counts: dict[str, int] = {}
    total, parts = 0.0, []
    for end, char in enumerate(value, 1):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += TERMS[min(c + 1, WINDOW)] - TERMS[c]
        start = end - width
        if start >= 0:
            if total <= most and judge(start, log2(width) - total / width):
                if parts and start <= parts[-1][1]:
                    parts[-1] = (parts[-1][0], end)
                else:
                    parts.append((start, end))
            c = counts[value[start]]
            counts[value[start]] = c - 1
            total += TERMS[c - 1] - TERMS[c]
    return parts


def secret_parts(value: str) -> list[tuple[int, int]]:
    """Parts of ``value`` that are random for their class and not mostly words and numbers."""
    width, tokens = min(WINDOW, len(value)), plain_tokens(value)
    plain = bytearray(len(value))
    for start, end in tokens:
        plain[start:end] = b"\1" * (end - start)

    def judge(start: int, bits: float) -> bool:
        window = value[start:start + width]
        least = next(b for form, b in THRESHOLDS if form.fullmatch(window))[width - SHORTEST]
        return bits >= least - 1e-9 and 2 * plain.count(1, start, start + width) <= sum(map(str.isalnum, window))

    parts = []
    for start, end in random_parts(value, LOWEST[width - SHORTEST], width, judge):
        # A word at the edge, set off by a sign, is the secret's name or path.
        for a, b in tokens:
            if a <= start + (not value[start].isalnum()) < b < end and b - a >= 4 and not value[b].isalnum():
                start = b + 1
        for a, b in reversed(tokens):
            if start < a < end <= b + (not value[end - 1].isalnum()) and b - a >= 4 and not value[a - 1].isalnum():
                end = a - 1
        if end - start >= SHORTEST:
            parts.append((start, end))
    return parts


def entropy_spans(text: str, known: list[Span], allowed: re.Pattern) -> list[Span]:
    """High-entropy spans of ``text`` that no ``known`` span already covers.

    What matches ``allowed`` is left out; the characters before and after it are judged alone.
    """
    found = []
    for m in CANDIDATE.finditer(text):
        at, pieces = m.start(), []
        for free in allowed.finditer(m[0]):
            pieces.append((at, m.start() + free.start()))
            at = m.start() + free.end()
        for begin, stop in [*pieces, (at, m.end())]:
            if stop - begin < SHORTEST:
                continue
            for start, end in secret_parts(text[begin:stop]):
                start, end = start + begin, end + begin
                if not any(a <= start and end <= b for _, a, b in known):
                    found.append(("entropy", start, end))
    return found


def scan_secrets(docs: DataFrame, allow: tuple[str, ...] = ALLOWED, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` (kind, start, end in code points, end exclusive) of each text.

    Spans are ordered by start, then kind. Null and empty texts have none. ``allow``
    holds patterns of strings that are no secrets, where no letter or digit adjoins them; it
    suppresses only ``entropy`` spans, and of these only what matches.
    """
    def make():
        allowed = re.compile(rf"(?<![A-Za-z0-9])(?:{'|'.join(f'(?:{p})' for p in allow)})(?![A-Za-z0-9])"
                             if allow else r"(?!)", re.IGNORECASE)

        def spans(text):
            known = base_spans(text)
            return sorted(known + entropy_spans(text, known, allowed),
                          key=lambda s: (s[1], KINDS.index(s[0]), s[2]))

        return lambda texts: [[[dict(zip(("kind", "start", "end"), s, strict=True))
                                for s in spans(text or "")] for text in texts]]

    span = StructType([StructField("kind", StringType()), StructField("start", LongType()),
                       StructField("end", LongType())])
    return map_texts(docs, make, StructType([StructField("spans", ArrayType(span))]),
                     id_col, text_col)


def of_kinds(spans: str, kinds: tuple[str, ...]):
    return F.filter(F.col(spans), lambda s: s["kind"].isin(*kinds))


def joined(spans):
    """Spans as ``kind:start:end`` texts joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest and all spans."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    known = KINDS[:3]
    return found.select(
        "doc_id",
        *[F.size(of_kinds("spans", (kind,))).cast("long").alias(f"n_{kind}") for kind in known],
        F.sha2(joined(of_kinds("spans", known)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
