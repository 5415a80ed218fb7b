"""Linear-chain conditional random fields over many sequences at once, in numpy.

Arrays are (steps, sequences, labels). ``real`` (steps, sequences) is false for
padding, which passes messages on unchanged.
"""

from __future__ import annotations

import numpy as np


def label_chances(scores: np.ndarray, real: np.ndarray, moves: np.ndarray):
    """Each step's label probabilities, and the messages that they come from: local, ahead and back."""
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    local[~real] = 1
    go, stay = np.exp(moves - moves.max()), ~real[:, :, None]
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[0] = local[0] / local[0].sum(axis=1, keepdims=True)
    for t in range(1, len(local)):
        new = np.where(stay[t] | stay[t - 1], ahead[t - 1] * local[t], (ahead[t - 1] @ go) * local[t])
        ahead[t] = new / new.sum(axis=1, keepdims=True)
    for t in range(len(local) - 2, -1, -1):
        new = back[t + 1] * local[t + 1]
        new = np.where(stay[t + 1] | stay[t], new, new @ go.T)
        back[t] = new / new.sum(axis=1, keepdims=True)
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), local, ahead, back


def forward_backward(scores: np.ndarray, real: np.ndarray, moves: np.ndarray):
    """Each step's label probabilities, and the expected number of moves between labels."""
    chances, local, ahead, back = label_chances(scores, real, moves)
    go = np.exp(moves - moves.max())
    pairs = real[1:] & real[:-1]
    joint = ahead[:-1][pairs][:, :, None] * go * (local * back)[1:][pairs][:, None, :]
    return chances, (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def seen_moves(labels: np.ndarray, real: np.ndarray, count: int) -> np.ndarray:
    """Number of moves between labels in labelled sequences."""
    pairs = real[1:] & real[:-1]
    both = labels[:-1][pairs] * count + labels[1:][pairs]
    return np.bincount(both, minlength=count * count).reshape(count, count)


def windows(sizes: np.ndarray, core: int, context: int):
    """Cut sequences of the given sizes into cores of ``core`` steps with ``context`` on both sides.

    Returns each window's sequence, and by step and window: the step within the
    sequence, whether it exists, and whether it belongs to the window's own core.
    """
    counts = -(-sizes // core)
    owner = np.repeat(np.arange(len(sizes)), counts)
    begin = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * core
    at = begin + np.arange(-context, core + context)[:, None]
    real = (at >= 0) & (at < sizes[owner])
    return owner, at, real, real & (at >= begin) & (at < begin + core)
