"""Document quality from raw bytes, by a small convolutional network in numpy.

Learned filters pass over a text's bytes. Each filter's strongest response is
kept for every chunk of 256 bytes; chunks overlap by half and cover the whole
text. The mean, the largest and the smallest response over all chunks go
through one logistic unit, so a text of any length gets one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from timepay.llm.texts import map_texts
from timepay.sources.tables import read_table

FILTERS, WIDTH, STRIDE = 16, 8, 2
CELL = 64  # bytes; a chunk is four cells, and the next one starts two cells later
STEPS = CELL // STRIDE

# Labelled rows that the network is fitted on, and the longest text among them.
SAMPLE_ROWS, SAMPLE_CHARS = 4_000, 20_000
EPOCHS, BATCH, RATE = 12, 64, 0.01


@dataclass
class Network:
    tables: np.ndarray  # (WIDTH, 256, FILTERS): a filter's weight for each byte at each offset
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 7) -> "Network":
        rng = np.random.default_rng(seed)
        tables = rng.normal(0, 0.25, (WIDTH, 256, FILTERS)).astype(np.float32)
        tables[:, 0] = 0
        return cls(tables, np.zeros(FILTERS, np.float32), np.zeros(3 * FILTERS, np.float32),
                   np.zeros(1, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.tables, self.bias, self.out, self.out_bias]


def _layout(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes with zeros after each text, the first cell of each chunk, and each text's first chunk."""
    cells = np.array([max(4, -(-len(t) // CELL) + (-(-len(t) // CELL)) % 2) for t in texts])
    data = np.frombuffer(b"".join(t.ljust(n * CELL, b"\0") for t, n in zip(texts, cells, strict=True))
                         + bytes(WIDTH), np.uint8)
    chunks = cells // 2 - 1
    first = np.cumsum(chunks) - chunks
    within = np.arange(chunks.sum()) - np.repeat(first, chunks)
    return data, np.repeat(np.cumsum(cells) - cells, chunks) + 2 * within, first


def _responses(net: Network, data: np.ndarray) -> np.ndarray:
    """Filter responses at every second byte, by cell: (cells, STEPS, FILTERS)."""
    length = len(data) - WIDTH
    total = np.take(net.tables[0], data[0:length:STRIDE], axis=0)
    for j in range(1, WIDTH):
        total += np.take(net.tables[j], data[j:j + length:STRIDE], axis=0)
    return total.reshape(-1, STEPS, FILTERS)


def _pool(cells: np.ndarray, chunk: np.ndarray, first: np.ndarray, bias: np.ndarray):
    peaks = np.maximum(np.maximum(cells[chunk], cells[chunk + 1]),
                       np.maximum(cells[chunk + 2], cells[chunk + 3]))
    strong = np.maximum(peaks + bias, 0)
    count = np.diff(np.r_[first, len(chunk)])[:, None]
    features = np.hstack([np.add.reduceat(strong, first) / count, np.maximum.reduceat(strong, first),
                          np.minimum.reduceat(strong, first)])
    return peaks, strong, count, features


def scores(net: Network, texts: list[bytes]) -> np.ndarray:
    """Probability of label 1 for each text."""
    if not texts:
        return np.zeros(0)
    data, chunk, first = _layout(texts)
    cells = np.concatenate([_responses(net, data[a:a + (1 << 20) + WIDTH]).max(axis=1)
                            for a in range(0, len(data) - WIDTH, 1 << 20)])
    features = _pool(cells, chunk, first, net.bias)[3]
    return 1 / (1 + np.exp(-(features @ net.out + net.out_bias).astype(np.float64)))


def _gradients(net: Network, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
    data, chunk, first = _layout(texts)
    responses = _responses(net, data)
    where = responses.argmax(axis=1)
    cells = np.take_along_axis(responses, where[:, None], axis=1)[:, 0]
    peaks, strong, count, features = _pool(cells, chunk, first, net.bias)
    error = (1 / (1 + np.exp(-(features @ net.out + net.out_bias))) - labels) / len(texts)
    back = error[:, None] * net.out
    owner = np.repeat(np.arange(len(texts)), count[:, 0])
    mean, top, low = np.split(back, 3, axis=1)
    grad = (mean / count)[owner]
    for part, extreme in ((top, np.maximum), (low, np.minimum)):
        hit = strong == extreme.reduceat(strong, first)[owner]
        grad = grad + part[owner] * hit / np.add.reduceat(hit.astype(np.float32), first)[owner]
    grad = grad * (strong > 0)
    # Only the byte window behind each chunk's strongest response learns.
    four = np.stack([cells[chunk + k] for k in range(4)])
    cell = chunk[:, None] + four.argmax(axis=0)
    filters = np.broadcast_to(np.arange(FILTERS), cell.shape)
    start = (cell * STEPS + where[cell, filters]) * STRIDE
    tables = np.stack([np.bincount((data[start + j].astype(np.int64) * FILTERS + filters).ravel(),
                                   grad.ravel(), 256 * FILTERS).reshape(256, FILTERS)
                       for j in range(WIDTH)])
    tables[:, 0] = 0
    return [tables, grad.sum(axis=0), error @ features, error.sum(keepdims=True)]


def fit(texts: list[bytes], labels: list[int], epochs: int = EPOCHS, seed: int = 7) -> Network:
    """Fit by Adam on the mean log loss; the same rows give the same network."""
    net, rng = Network.fresh(seed), np.random.default_rng(seed)
    target = np.asarray(labels, np.float32)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parts()]
    steps, total = 0, epochs * -(-len(texts) // BATCH)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows, steps = order[at:at + BATCH], steps + 1
            rate = RATE * (1 - 0.9 * steps / total)
            gradients = _gradients(net, [texts[i] for i in rows], target[rows])
            for part, grad, (m, v) in zip(net.parts(), gradients, moments, strict=True):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                part -= (rate * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.999 ** steps)) + 1e-7)
                         ).astype(np.float32)
    return net


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS,
                  chars: int = SAMPLE_CHARS) -> Network:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id.

    Rows without a label or text, and texts of over ``chars`` characters, are not learned
    from. Without any row the network gives 0.5 to every text.
    """
    known = (labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    sample = (docs.select("doc_id", "text").where(F.char_length("text") <= chars)
              .join(known, "doc_id").orderBy("doc_id", "quality").toPandas())
    if sample.empty:
        return Network.fresh()
    return fit([t.encode() for t in sample["text"]], sample["quality"].tolist())


def score_quality(docs: DataFrame, net: Network, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every whole text; null and empty texts have one score too."""
    def make():
        return lambda texts: [scores(net, [(t or "").encode() for t in texts])]

    return map_texts(docs, make, StructType([StructField("score", DoubleType())]), id_col, text_col)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    net = learn_quality(docs, labels.where(~held_out))
    return score_quality(docs, net).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
