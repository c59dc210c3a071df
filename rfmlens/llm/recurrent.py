"""A small text classifier in numpy: word and character inputs, recurrence both ways, attention.

A word's input is a vector of the word itself beside the mean vector of its character
sequences, both found by hash, so unseen forms of a known stem are still recognised.  Gated
recurrent units read overlapping windows of words forwards and backwards, and attention weighs
the states of a window into one, which gives the window's score.  A text scores as its highest
window.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

from rfmlens.llm.shingles import find_words, groups

#: Words in a window, and from the start of one window to that of the next.
WINDOW, STRIDE = 64, 48
UNITS, WORD_SIZE, CHAR_SIZE, BUCKETS = 8, 6, 12, 1 << 15
#: Bytes in a character sequence; an edge of the word counts as one.
SEQUENCE = 4
#: Bytes of text read at once.  A longer text is read in pieces that share OVERLAP bytes.
PIECE, OVERLAP = 1 << 21, 1 << 10
_BETWEEN = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
#: A gate this wide open keeps the state as it is.
_OPEN = 40.0


@dataclass(frozen=True)
class Inputs:
    """The distinct words of some texts, and the windows over these words."""

    words: np.ndarray  # bucket of each distinct word
    chars: np.ndarray  # buckets of the words' character sequences, one word after the other
    heads: np.ndarray  # where each word's sequences begin, and the end
    windows: np.ndarray  # place in the window, window: number of the word; that after the last is none
    owner: np.ndarray  # text of each window


def read(texts: list[bytes]) -> Inputs:
    """The inputs of texts; a text without words has no window."""
    data = b"\n".join(texts)
    starts, ends, hashes = find_words(data)
    _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    begin, size = starts[first], (ends - starts)[first]
    heads = np.append(0, np.cumsum(size))
    within = np.arange(heads[-1]) - np.repeat(heads[:-1], size)
    at, rest = np.repeat(begin, size) + within - 1, np.repeat(size, size) - within
    letters = np.frombuffer(data.lower() + bytes(SEQUENCE), np.uint8)
    chars = np.zeros(len(at), np.uint32)
    for j in range(SEQUENCE):
        inside = (j <= rest) if j else (within > 0)
        chars = (chars ^ (letters[at + j] * inside)) * np.uint32(0x9E3779B1)
        chars ^= chars >> np.uint32(15)

    bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    count = np.diff(bounds)
    n_windows = np.where(count > 0, 1 + np.maximum(0, -(-(count - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(texts)), n_windows)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    words = np.arange(WINDOW)[:, None] + (bounds[owner] + number * STRIDE)[None, :]
    known = np.append(place, len(first))
    windows = known[np.where(words < bounds[owner + 1], words, len(place))]
    buckets = (hashes[first] % np.uint64(BUCKETS)).astype(np.int64)
    return Inputs(buckets, (chars % np.uint32(BUCKETS)).astype(np.int64), heads, windows, owner)


def new_weights(seed: int = 1) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    shapes = {
        "word": (BUCKETS, WORD_SIZE), "char": (BUCKETS, CHAR_SIZE), "input": (2, WORD_SIZE + CHAR_SIZE, 3 * UNITS),
        "bias": (2, 1, 3 * UNITS), "state": (2, UNITS, 3 * UNITS), "attention": (2 * UNITS,), "output": (2 * UNITS,), "offset": (1,),
    }
    scale = {"word": 0.1, "char": 0.3, "bias": 0.0, "offset": 0.0}
    return {k: (draw.normal(size=s) * scale.get(k, 0.4)).astype(np.float32) for k, s in shapes.items()}


def _vectors(weights: dict, inputs: Inputs) -> np.ndarray:
    if not len(inputs.words):
        return np.zeros((0, WORD_SIZE + CHAR_SIZE), np.float32)
    chars = np.add.reduceat(np.take(weights["char"], inputs.chars, axis=0), inputs.heads[:-1]) / np.diff(inputs.heads)[:, None]
    return np.concatenate([weights["word"][inputs.words], chars], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _sums(columns: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """The rows of ``columns`` summed by place."""
    return np.stack([np.bincount(places, column, n) for column in columns.T], axis=1).astype(np.float32)


def _forward(weights: dict, vectors: np.ndarray, windows: np.ndarray, trace: list | None = None):
    """The scores of windows before the final sigmoid, with the states and attention behind them."""
    gates = vectors @ weights["input"] + weights["bias"]
    none = np.zeros((2, 1, 3 * UNITS), np.float32)
    none[:, :, :UNITS] = _OPEN
    gates = np.concatenate([gates, none], axis=1)
    n = windows.shape[1]
    states = np.zeros((WINDOW, n, 2 * UNITS), np.float32)
    h, g = np.zeros((2, n, UNITS), np.float32), np.zeros((2, n, 3 * UNITS), np.float32)
    for t in range(WINDOW):
        back = WINDOW - 1 - t
        np.take(gates[0], windows[t], axis=0, out=g[0], mode="clip")
        np.take(gates[1], windows[back], axis=0, out=g[1], mode="clip")
        past = h @ weights["state"]
        # Inputs of the two gates count double, which saves halving them here.
        both = np.tanh(g[:, :, :2 * UNITS] + past[:, :, :2 * UNITS])
        both *= np.float32(0.5)
        both += np.float32(0.5)
        keep, reset = both[:, :, :UNITS], both[:, :, UNITS:]
        new = np.tanh(g[:, :, 2 * UNITS:] + reset * past[:, :, 2 * UNITS:])
        if trace is not None:
            trace.append((h, keep, reset, new, past[:, :, 2 * UNITS:]))
        h = new + keep * (h - new)
        states[t, :, :UNITS], states[back, :, UNITS:] = h
    focus = np.where(windows < len(vectors), states @ weights["attention"], -np.inf)
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", focus, states)
    return pooled @ weights["output"] + weights["offset"], states, focus, pooled


def _gradients(weights: dict, inputs: Inputs, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss over windows."""
    vectors, trace = _vectors(weights, inputs), []
    score, states, focus, pooled = _forward(weights, vectors, windows, trace)
    wrong = ((_sigmoid(score) - target) / len(target)).astype(np.float32)
    to_pooled = wrong[:, None] * weights["output"]
    to_focus = np.einsum("tnh,nh->tn", states, to_pooled)
    to_focus = focus * (to_focus - (focus * to_focus).sum(axis=0))
    to_states = focus[:, :, None] * to_pooled + to_focus[:, :, None] * weights["attention"]
    grads = {
        "output": wrong @ pooled, "offset": wrong.sum(keepdims=True), "attention": np.einsum("tn,tnh->h", to_focus, states),
        "state": np.zeros_like(weights["state"]),
    }
    to_gates = np.zeros((2, WINDOW, len(target), 3 * UNITS), np.float32)
    dh = np.zeros((2, len(target), UNITS), np.float32)
    for t in reversed(range(WINDOW)):
        back = WINDOW - 1 - t
        h, keep, reset, new, past = trace[t]
        dh = dh + np.stack([to_states[t, :, :UNITS], to_states[back, :, UNITS:]])
        to_new = dh * (1 - keep) * (1 - new * new)
        to_keep, to_reset = 2 * dh * (h - new) * keep * (1 - keep), 2 * to_new * past * reset * (1 - reset)
        to_past = np.concatenate([to_keep, to_reset, to_new * reset], axis=2)
        grads["state"] += h.transpose(0, 2, 1) @ to_past
        to_gates[0, t], to_gates[1, back] = np.concatenate([to_keep, to_reset, to_new], axis=2)
        dh = dh * keep + to_past @ weights["state"].transpose(0, 2, 1)
    by_word = np.stack([_sums(g.reshape(-1, 3 * UNITS), windows.ravel(), len(vectors) + 1)[:-1] for g in to_gates])
    grads["bias"], grads["input"] = by_word.sum(axis=1, keepdims=True), vectors.T @ by_word
    to_vectors = (by_word @ weights["input"].transpose(0, 2, 1)).sum(axis=0)
    sizes = np.diff(inputs.heads)
    grads["word"] = _sums(to_vectors[:, :WORD_SIZE], inputs.words, BUCKETS)
    grads["char"] = _sums(np.repeat(to_vectors[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0), inputs.chars, BUCKETS)
    return grads


def _slices(text: bytes) -> list[bytes]:
    """A text whole, or in pieces that begin between words and overlap."""
    if len(text) <= PIECE + OVERLAP:
        return [text]
    cuts = [0]
    for at in range(PIECE, len(text), PIECE):
        gap = _BETWEEN.search(text, at, at + OVERLAP // 2)
        cuts.append(gap.start() if gap else at)
    return [text[a:b + OVERLAP] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def highest(weights: dict, texts: list[bytes]) -> np.ndarray:
    """For each text the highest score of its windows before the sigmoid, -inf without words."""
    pieces = [(i, piece) for i, text in enumerate(texts) for piece in _slices(text)]
    owners, cut = np.array([i for i, _ in pieces], np.int64), [piece for _, piece in pieces]
    found = np.full(len(texts), -np.inf)
    for a, b in groups(cut, PIECE):
        inputs = read(cut[a:b])
        if len(inputs.owner):
            score = _forward(weights, _vectors(weights, inputs), inputs.windows)[0]
            np.maximum.at(found, owners[a:b][inputs.owner], score)
    return found


def train(texts: list[bytes], target: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.02) -> dict[str, np.ndarray]:
    """Weights learned from texts marked 1 or 0.

    Only the text is marked, not the place, so every epoch takes the window of each text that
    scores highest so far, and a second one by chance from texts marked 0.
    """
    draw, weights = np.random.default_rng(0), new_weights()
    mean, spread = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = draw.permutation(len(texts))
        for a in range(0, len(order), batch):
            own = order[a:a + batch]
            inputs = read([texts[i] for i in own])
            if not len(inputs.owner):
                continue
            score = _forward(weights, _vectors(weights, inputs), inputs.windows)[0] if epoch else draw.random(len(inputs.owner))
            best = np.lexsort((-score, inputs.owner))
            chosen = best[np.append(True, np.diff(inputs.owner[best]) != 0)]
            other = draw.permutation(len(inputs.owner))[:len(chosen)]
            chosen = np.union1d(chosen, other[target[own][inputs.owner[other]] == 0])
            grads = _gradients(weights, inputs, inputs.windows[:, chosen], target[own][inputs.owner[chosen]])
            step += 1
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                weights[k] -= rate * (1 - epoch / epochs) * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-6)
    return weights
