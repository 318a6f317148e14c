"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words.  A word enters as a learned vector of its hash
bucket beside rectified sums of learned vectors of its characters by position,
so that unseen forms of a known stem look alike.  In a long word these sums are
made from every place on and the greatest count, so that a stem is known again at
the end of a compound; still longer runs enter in pieces.  Both directions
run as one batch; attention weighs the states of all words of a window into
one vector, whose logit is the window's score.
"""

from __future__ import annotations

import numpy as np

LETTERS = 10  # characters that enter by position at once
LONGEST = 2 * LETTERS  # characters of a piece
_SHORTEST = 3  # characters at the end of a long word that are still looked at alone
_CODES = 256
_BUCKETS = 1 << 13
_WORD, _CHAR, _HIDDEN = 8, 24, 8


def split_runs(words: list[str]) -> list[str]:
    """The words, with longer runs in pieces of at most ``LONGEST`` characters.  Each piece
    begins in the middle of the one before, so that no stem is only seen cut."""
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [word[i:i + LONGEST] for word in words for i in range(0, max(1, len(word) - LETTERS), LETTERS)]


def word_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash bucket of each word (0 for padding), rows of character codes, and the first
    row of each word.  A word of more than ``LETTERS`` characters has a row from each place on."""
    codes = np.array(words, dtype=f"U{LONGEST}").view(np.uint32).reshape(len(words), LONGEST)
    mixed = np.full(len(words), 2166136261, dtype=np.uint32)
    for column in codes.T:
        mixed = (mixed ^ column) * np.uint32(16777619)
    bucket = 1 + (mixed >> 7) % (_BUCKETS - 1)
    length = np.fromiter(map(len, words), np.int64, len(words))
    rows = np.where(length > LETTERS, length - _SHORTEST + 1, 1)
    first = np.cumsum(rows) - rows
    word = np.repeat(np.arange(len(words)), rows)
    padded = np.pad((codes % _CODES).astype(np.uint8), ((0, 0), (0, LETTERS)))
    letters = np.lib.stride_tricks.sliding_window_view(padded, LETTERS, axis=1)[word, np.arange(len(word)) - first[word]]
    return bucket.astype(np.int64), letters, first


def common_buckets(buckets: np.ndarray, texts_with: np.ndarray, least: int) -> np.ndarray:
    """Buckets whose words together occur in at least ``least`` texts."""
    return np.bincount(buckets, weights=texts_with, minlength=_BUCKETS) >= least


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedNetwork:
    """``common`` marks the hash buckets whose words get vectors of their own; the
    words of the others are told by their characters alone."""

    def __init__(self, seed: int = 7, common: np.ndarray | None = None):
        self.common = np.ones(_BUCKETS, bool) if common is None else common
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale=0.3: rng.normal(0, scale, shape).astype(np.float32)
        inputs, gates = _WORD + _CHAR, 3 * _HIDDEN
        self.weights = {
            "word": np.zeros((_BUCKETS, _WORD), np.float32), "char": draw(LETTERS, _CODES, _CHAR), "char_bias": draw(_CHAR),
            "input": draw(inputs, 2 * gates), "input_bias": draw(2 * gates, scale=0.01), "state": draw(2, _HIDDEN, gates),
            "attend": draw(2 * _HIDDEN), "out": draw(2 * _HIDDEN), "out_bias": np.full(1, -1, np.float32)}

    def word_gates(self, buckets: np.ndarray, letters: np.ndarray, first: np.ndarray, keep: dict | None = None,
                   seen: np.ndarray | None = None) -> np.ndarray:
        """What each word adds to the gates of both directions; row 0 is padding."""
        w = self.weights
        sums = np.repeat(w["char_bias"][None], len(letters), axis=0)
        for place in range(LETTERS):
            sums += w["char"][place][letters[:, place]]
        greatest = np.maximum.reduceat(sums, first) if len(letters) > len(first) else sums
        own = w["word"][buckets] if seen is None else w["word"][buckets] * seen[:, None]
        inputs = np.concatenate([own, np.maximum(greatest, 0)], axis=1)
        inputs = np.concatenate([np.zeros((1, inputs.shape[1]), np.float32), inputs])
        if keep is not None:
            keep.update(inputs=inputs, sums=sums)
        return inputs @ w["input"] + w["input_bias"]

    def window_scores(self, gates: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logits of windows, given as rows of word numbers (0: padding)."""
        w, (count, steps) = self.weights, windows.shape
        found = gates[windows.T].reshape(steps, count, 2, 3 * _HIDDEN)
        states = np.empty((steps, count, 2, _HIDDEN), np.float32)
        state = np.zeros((2, count, _HIDDEN), np.float32)
        trace = []
        for t in range(steps):
            given = np.stack([found[t, :, 0], found[steps - 1 - t, :, 1]])
            back = state @ w["state"]
            both = _sigmoid(given[..., :2 * _HIDDEN] + back[..., :2 * _HIDDEN])
            update, reset = both[..., :_HIDDEN], both[..., _HIDDEN:]
            new = np.tanh(given[..., 2 * _HIDDEN:] + reset * back[..., 2 * _HIDDEN:])
            if keep is not None:
                trace.append((state, update, reset, new, back[..., 2 * _HIDDEN:]))
            state = new + update * (state - new)
            states[t, :, 0], states[steps - 1 - t, :, 1] = state
        states = states.reshape(steps, count, 2 * _HIDDEN)
        weight = states @ w["attend"]
        weight[1:][windows.T[1:] == 0] = -1e9
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep.update(trace=trace, states=states, weight=weight, pooled=pooled)
        return pooled @ w["out"] + w["out_bias"]

    def gradients(self, codes: tuple[np.ndarray, np.ndarray, np.ndarray], windows: np.ndarray,
                  labels: np.ndarray, seen: np.ndarray | None = None) -> tuple[float, dict[str, np.ndarray]]:
        """Mean logistic loss of labelled windows and its gradients.  ``seen`` says
        which words enter with their own vectors this time."""
        w, kept, (buckets, letters, first) = self.weights, {}, codes
        gates = self.word_gates(*codes, kept, seen)
        logits = self.window_scores(gates, windows, kept)
        count, steps = windows.shape
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
        above = ((_sigmoid(logits) - labels) / count).astype(np.float32)
        states, weight, out = kept["states"], kept["weight"], {}
        out["out"], out["out_bias"] = above @ kept["pooled"], above.sum(keepdims=True)
        pooled = above[:, None] * w["out"]
        shares = np.einsum("bh,tbh->tb", pooled, states)
        shares = weight * (shares - (weight * shares).sum(axis=0))
        out["attend"] = np.einsum("tb,tbh->h", shares, states)
        down = (weight[..., None] * pooled + shares[..., None] * w["attend"]).reshape(steps, count, 2, _HIDDEN)
        given = np.empty((steps, count, 2, 3 * _HIDDEN), np.float32)
        out["state"], later = np.zeros_like(w["state"]), 0
        for t in reversed(range(steps)):
            state, update, reset, new, back = kept["trace"][t]
            grad = np.stack([down[t, :, 0], down[steps - 1 - t, :, 1]]) + later
            d_new = grad * (1 - update) * (1 - new * new)
            d_update = grad * (state - new) * update * (1 - update)
            d_reset = d_new * back * reset * (1 - reset)
            recurrent = np.concatenate([d_update, d_reset, d_new * reset], axis=2)
            out["state"] += state.transpose(0, 2, 1) @ recurrent
            later = grad * update + recurrent @ w["state"].transpose(0, 2, 1)
            direct = np.concatenate([d_update, d_reset, d_new], axis=2)
            given[t, :, 0], given[steps - 1 - t, :, 1] = direct
        by_word = _sum_by(windows.T.ravel(), given.reshape(steps * count, -1), len(buckets) + 1)
        out["input"], out["input_bias"] = kept["inputs"].T @ by_word, by_word.sum(axis=0)
        inputs = (by_word @ w["input"].T)[1:]
        out["word"] = _sum_by(buckets, inputs[:, :_WORD] * (1 if seen is None else seen[:, None]), _BUCKETS) * self.common[:, None]
        word = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(letters)]))
        counted = kept["inputs"][1:, _WORD:][word]
        chars = inputs[:, _WORD:][word] * ((counted > 0) & (counted == kept["sums"]))
        out["char_bias"] = chars.sum(axis=0)
        out["char"] = np.stack([_sum_by(letters[:, i], chars, _CODES) for i in range(LETTERS)])
        return loss, out


def _sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(index, weights=column, minlength=size) for column in values.T], axis=1) \
        .astype(np.float32)


class Adam:
    """Adam with weights that shrink by ``decay`` times the rate in each step."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float, decay: float = 0.0):
        self.weights, self.rate, self.decay, self.steps = weights, rate, decay, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9 ** self.steps), self.square[k] / (1 - 0.99 ** self.steps)
            self.weights[k] -= self.rate * (mean / (np.sqrt(square) + 1e-8) + self.decay * self.weights[k])
