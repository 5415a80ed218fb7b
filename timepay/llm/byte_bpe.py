"""Byte-level byte-pair encoding and decoding of whole texts.

The encoder never replays merges. An Aho-Corasick automaton over the vocabulary
(bytes mapped to Latin-1 characters) finds the longest token at each position;
a token may follow another only if merging their joined bytes would give just
these two, which is memoised per pair; where no token fits, the encoder steps
back to a shorter one. Each position is given up at most once, so the time is
linear in the text, and the ids are those of exact merging.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from timepay.llm.texts import map_texts
from timepay.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"

# The split pattern that belongs to the rank files, with white space as Unicode defines it.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# Entries a task remembers before it starts afresh; bounds memory, never results.
MEMO_SIZE = 120_000


class OddSpacing(Exception):
    """A text cannot be cut at single spaces and must go through the split pattern whole."""


class Encoder:
    """Encodes with one vocabulary of byte strings by rank, as exact merging in rank order would."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        count = max(ranks.values()) + 1
        self.size = [0] * count
        self.shorter = [-1] * count  # the longest token that is a proper prefix
        self.packed = [rank.to_bytes(4, "little") for rank in range(count)]
        self.parts: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
            self.size[rank] = len(token)
            for end in range(len(token) - 1, 0, -1):
                if token[:end] in ranks:
                    self.shorter[rank] = ranks[token[:end]]
                    break
            if len(token) > 1:
                pair = self._merge(token, below=rank)
                if len(pair) == 2:
                    self.parts[rank] = (pair[0], pair[1])
        self.automaton.make_automaton()
        self.joined = {pair: rank for rank, pair in self.parts.items()}
        self.fits = Pairs(self)
        self.pieces: dict[str, bytes] = {}
        self.words = Words(self)
        self.split = regex.compile(PATTERN).findall

    def _merge(self, token: bytes, below: int) -> list[int]:
        """Merge single bytes in rank order, using only merges older than ``below``."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], below), i)
                           for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two tokens again.

        Undoes the newest merge on either side of the boundary, one at a time; the
        pair is broken if a merge across the boundary would have come before it.
        """
        before = float("inf")
        while True:
            across = self.joined.get((left, right))
            if across is not None and across < before:
                return False
            inner_left, inner_right = self.parts.get(left), self.parts.get(right)
            if inner_left is None and inner_right is None:
                return True
            if inner_right is None or (inner_left is not None and left > right):
                before, left = left, inner_left[1]
            else:  # of equal merges the leftmost goes first, so one across the boundary wins
                before, right = right + 1, inner_right[0]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        size, shorter, fits = self.size, self.shorter, self.fits
        longest = [0] * (len(piece) + 1)
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - size[token]] = token  # later matches at a start are longer
        ids: list[int] = []
        dead = bytearray(len(piece) + 1)
        at, token = 0, longest[0]
        while at < len(piece):
            end = at + size[token]
            if not dead[end] and (not ids or fits[ids[-1], token]):
                ids.append(token)
                at, token = end, longest[end]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                dead[at] = 1
                token = ids.pop()
                at -= size[token]
        return ids

    def encode_slice(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers, through the split pattern."""
        found, packed = [], self.packed
        for piece in self.split(text):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = b"".join([packed[i] for i in self.encode_piece(piece.encode())])
                if len(self.pieces) >= MEMO_SIZE:
                    self.pieces.clear()
                if len(piece) <= 64:
                    self.pieces[piece] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers.

        The split pattern always cuts before a single space that a visible
        character follows, so the words between spaces are encoded and
        remembered one by one; a text with other spacing is encoded whole.
        """
        first, *rest = text.split(" ")
        try:
            return self.encode_slice(first) + b"".join(map(self.words.__getitem__, rest))
        except OddSpacing:
            return self.encode_slice(text)


class Pairs(dict):
    """Whether two tokens may stand side by side, worked out when first asked for."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= MEMO_SIZE:
            self.clear()
        fits = self[pair] = self.encoder.compatible(*pair)
        return fits


class Words(dict):
    """Ids of words that follow a space, encoded when first asked for."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise OddSpacing
        ids = self.encoder.encode_slice(" " + word)
        if len(self) >= 2 * MEMO_SIZE:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes by rank from a file of ``base64 rank`` lines."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=2)
def encoder_of(content: bytes) -> Encoder:
    return Encoder(parse_ranks(content))


@lru_cache(maxsize=2)
def token_table(content: bytes) -> list[bytes]:
    ranks = parse_ranks(content)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def read_rank_file(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file's content, read on the driver (under 1 MB) and shipped to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def decode(table: list[bytes], ids: bytes) -> bytes:
    """The bytes that little-endian unsigned 32-bit ids stand for."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text",
                 decoded: bool = False) -> DataFrame:
    """``id_col``, ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit) of each text.

    ``decoded`` adds the column of that name, decoded from the ids in the same pass. Null and
    empty texts have no tokens. Repeated rows are encoded alike, and special-token strings in
    a text are ordinary text.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(rank_file)

    def make():
        encode, table = encoder_of(shipped.value).encode, token_table(shipped.value)

        def work(texts):
            ids = [encode(text) if text else b"" for text in texts]
            columns = [[len(x) // 4 for x in ids], ids]
            return [*columns, [decode(table, x) for x in ids]] if decoded else columns
        return work

    fields = [StructField("n_tokens", LongType()), StructField("token_ids", BinaryType()),
              StructField("decoded", BinaryType())]
    return map_texts(docs, make, StructType(fields if decoded else fields[:2]), id_col, text_col)


def decode_tokens(tokens: DataFrame, rank_file: bytes, ids_col: str = "token_ids") -> DataFrame:
    """``tokens`` with the column ``decoded``: the bytes that stored ids in ``ids_col`` stand for."""
    shipped = tokens.sparkSession.sparkContext.broadcast(rank_file)

    @F.pandas_udf(BinaryType())
    def decoded(ids: pd.Series) -> pd.Series:
        table = token_table(shipped.value)
        return ids.map(lambda x: None if x is None else decode(table, x))

    return tokens.withColumn("decoded", decoded(F.col(ids_col)))


def byte_bpe_job(spark: SparkSession, tables_dir: str,
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and decoded bytes."""
    ranks = read_rank_file(tokenizer_dir)
    tokens = encode_texts(read_table(spark, tables_dir, "documents"), ranks, decoded=True)
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
