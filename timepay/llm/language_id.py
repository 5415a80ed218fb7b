"""Language of whole texts, word by word, by a linear-chain conditional random field.

A word's affixes, inner letter trigrams and, if it is in the lexicon of frequent
words, the word itself vote for languages; learned transitions tie neighbours
together, so that a text may switch languages. The forward-backward algorithm
gives each word's probabilities, and their mean is the text's.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from timepay.llm.chain import forward_backward, label_chances, seen_moves, windows
from timepay.llm.texts import map_texts, sampled_texts
from timepay.sources.tables import read_table

# Word characters that are numbers but no letters, such as fractions and Roman numeral signs.
_NUMBER_SIGNS = "".join(c for c in map(chr, range(0x110000)) if c.isnumeric() and not c.isalpha())
WORDS = re.compile(rf"[^\W\d_{_NUMBER_SIGNS}]+")
_RUNS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"

# Rows for each language that the model is fitted on, and the longest text among them.
SAMPLE_ROWS, SAMPLE_CHARS = 400, 20_000
LEXICON_COUNT, FEATURE_COUNT = 5, 3
SEQUENCE, EPOCHS, BATCH, RATE = 48, 6, 128, 0.05
# Pieces of half a sequence that are learned from: of one text, and of one language.
TEXT_PIECES, LANGUAGE_PIECES = 16, 1_500

# A text goes through the chain in segments, each with some words of its neighbours as context.
SEGMENT, CONTEXT = 256, 16
MEMO_SIZE = 300_000


def words_of(text: str) -> list[str]:
    """What ``WORDS`` finds in a text.

    It tests each letter against a thousand number signs, so it only reads runs that hold one.
    """
    runs = _RUNS.findall(text)
    if all(map(str.isalpha, runs)):
        return runs
    return [word for run in runs for word in ([run] if run.isalpha() else WORDS.findall(run))]


def features(word: str) -> list[str]:
    """Affixes of up to three letters, inner trigrams and the word itself."""
    found = [f"={word}", f"^{word[:1]}", f"^{word[:2]}", f"^{word[:3]}",
             f"{word[-1:]}$", f"{word[-2:]}$", f"{word[-3:]}$"]
    return found + [word[i:i + 3] for i in range(1, len(word) - 3)]


@dataclass
class Chain:
    languages: list[str]
    index: dict[str, int]  # of features
    weights: np.ndarray  # (features, languages)
    moves: np.ndarray  # (languages, languages), from the word before

    def emissions(self, words: list[str]) -> np.ndarray:
        """Score of each word for each language, from its known features."""
        get, rows, sizes = self.index.get, [], []
        for word in words:
            known = [i for i in map(get, features(word)) if i is not None]
            rows += known or [0]
            sizes.append(len(known) or 1)
        if not words:
            return np.zeros((0, len(self.languages)))
        return np.add.reduceat(self.weights[rows], np.cumsum(sizes) - sizes)


def fit(texts: list[str], langs: list[str], seed: int = 7, text_pieces: int = TEXT_PIECES,
        language_pieces: int = LANGUAGE_PIECES) -> Chain:
    """Fit on texts of known language, joined in pieces so that sequences switch languages.

    At most ``text_pieces`` come from a text, from all over it, and ``language_pieces`` from a language.
    """
    rng, languages = np.random.default_rng(seed), sorted(set(langs))
    words = [[w.lower() for w in words_of(text)] for text in texts]
    pieces = [(languages.index(lang), text[a:a + SEQUENCE // 2]) for lang, text in zip(langs, words, strict=True)
              for starts in [range(0, len(text), SEQUENCE // 2)]
              for a in sorted(rng.choice(starts, min(len(starts), text_pieces), replace=False).tolist() if text else [])]
    # As many pieces of each language, so that the common one isn't the answer to everything.
    by_language = [[p for k, p in pieces if k == i] for i in range(len(languages))]
    most = min(language_pieces, max(map(len, by_language), default=0))
    pieces = [(i, own[j]) for i, own in enumerate(by_language) if own
              for j in rng.choice(len(own), most, replace=len(own) < most)]
    counts: dict[str, int] = {}
    for _, piece in pieces:
        for word in piece:
            for f in features(word):
                counts[f] = counts.get(f, 0) + 1
    kept = sorted(f for f, n in counts.items() if n >= (LEXICON_COUNT if f[0] == "=" else FEATURE_COUNT))
    chain = Chain(languages, {f: i for i, f in enumerate(kept, 1)},
                  np.zeros((len(kept) + 1, len(languages))), np.zeros((len(languages),) * 2))
    if len(languages) < 2:
        return chain
    squares = [np.full_like(chain.weights, 1e-6), np.full_like(chain.moves, 1e-6)]
    for _ in range(EPOCHS):
        order = rng.permutation(len(pieces))
        for at in range(0, len(order) - 1, 2 * BATCH):
            # Half of the sequences join two pieces, which mostly differ in language.
            chosen = [pieces[i] for i in order[at:at + 2 * BATCH]]
            joined = [[chosen[i], chosen[i + 1]] for i in range(0, len(chosen) - 1, 2)]
            _step(chain, joined, squares)
    return chain


def _step(chain: Chain, sequences: list, squares: list[np.ndarray]) -> None:
    """One AdaGrad step on the log-likelihood of labelled sequences."""
    k = len(chain.languages)
    labels = np.zeros((SEQUENCE, len(sequences)), int)
    real = np.zeros((SEQUENCE, len(sequences)), bool)
    scores = np.zeros((SEQUENCE, len(sequences), k))
    rows, owners = [], []
    for s, parts in enumerate(sequences):
        tagged = [(label, word) for label, piece in parts for word in piece]
        for t, (label, word) in enumerate(tagged):
            labels[t, s], real[t, s] = label, True
            known = [i for i in map(chain.index.get, features(word)) if i is not None] or [0]
            rows += known
            owners += [t * len(sequences) + s] * len(known)
    np.add.at(scores.reshape(-1, k), owners, chain.weights[rows])
    guess, expected = forward_backward(scores, real, chain.moves)
    miss = (np.eye(k)[labels] - guess) * real[:, :, None] / max(1, real.sum())
    weights = np.zeros_like(chain.weights)
    np.add.at(weights, rows, miss.reshape(-1, k)[owners])
    moves = (seen_moves(labels, real, k) - expected) / max(1, real.sum())
    for part, grad, square in zip((chain.weights, chain.moves), (weights, moves), squares, strict=True):
        square += grad * grad
        part += RATE * 4 * grad / np.sqrt(square)


def _label(chain: Chain, texts: list[str], memo: dict[str, int], table: list) -> list:
    """Language and score of each text. ``memo`` numbers known words, ``table[0]`` holds their scores."""
    words = [words_of(text.lower()) for text in texts]
    fresh = list(set().union(*words).difference(memo))
    memo.update(zip(fresh, range(len(memo), len(memo) + len(fresh)), strict=True))
    table[0] = np.concatenate([table[0], chain.emissions(fresh)])
    sizes = np.array([len(w) for w in words])
    ids = np.fromiter((memo[w] for text in words for w in text), np.int64, sizes.sum())
    totals = np.zeros((len(texts), len(chain.languages)))
    if len(ids):
        owner, at, real, core = windows(sizes, SEGMENT, CONTEXT)
        begin = np.cumsum(sizes) - sizes
        scores = table[0][ids[np.where(real, at + begin[owner], 0)]]
        chances = label_chances(scores, real, chain.moves)[0]
        np.add.at(totals, owner, (chances * core[:, :, None]).sum(axis=0))
    share = totals / np.maximum(sizes, 1)[:, None]
    best = share.argmax(axis=1) if len(chain.languages) else np.zeros(len(texts), int)
    return [[chain.languages[b] if n and chain.languages else UNKNOWN for b, n in zip(best, sizes, strict=True)],
            [float(s[b]) if n and chain.languages else 0.0 for s, b, n in zip(share, best, sizes, strict=True)]]


def learn_languages(docs: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> Chain:
    """Fit on at most ``rows`` different texts of each ``lang``, chosen by a hash.

    Rows without text or language, and texts of over ``chars`` characters, are not learned from.
    """
    known = docs.select("text", "lang").where(
        F.col("lang").isNotNull() & (F.char_length("text") <= chars))
    sample = sampled_texts(known, "text", rows, "lang")
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


def identify_languages(docs: DataFrame, chain: Chain, id_col: str = "doc_id",
                       text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, columns ``keep``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    Null texts and texts without letters get ``und`` and score 0.
    """
    def make():
        memo, table = {}, [np.zeros((0, len(chain.languages)))]

        def work(texts):
            if len(memo) > MEMO_SIZE:
                memo.clear()
                table[0] = table[0][:0]
            return _label(chain, [t or "" for t in texts], memo, table)
        return work

    return map_texts(docs, make, StructType([
        StructField("lang_pred", StringType()), StructField("score", DoubleType())]), id_col, text_col, keep)


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
