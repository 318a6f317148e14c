"""Toxicity of whole texts by a gated recurrent network over overlapping windows.

The network is trained from document labels: a toxic text need not be toxic
throughout, so each pass trains on the windows that currently score highest in
each document, beside random ones of clean documents.  A document scores as
its highest window, scaled to a probability on the training documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from periodclose.llm.common import free_name, numbering, slices, text_or_empty
from periodclose.llm.gated_network import Adam, GatedNetwork, common_buckets, split_runs, word_codes

WINDOW, STRIDE = 32, 16
CLEAN_SAMPLE, TOXIC_SAMPLE = 2000, 1000
SAMPLE_CHARS = 8_000_000  # of either label; the text that passes it is the last one
PASSES = 8
LEAST_TEXTS = 20  # training texts that a word needs for a vector of its own
DECAY = 0.02
JOINED_TEXTS, JOINED_WORDS = 0.3, 0.5  # shares of training texts that return with words run together, and of such words
DROPPED_WORDS, DROPPED_VECTORS = 0.25, 0.5  # shares left out at random in training
_BATCH, _BLOCK = 256, 2048


def windows_of(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-cased words of the texts (long runs in pieces), all overlapping windows as rows of
    word numbers from 1, padded with 0, and the text number of each window.  A word
    repeated at once counts once, so that repetition does not add up.  A text without words has one empty window."""
    numbers = numbering(1)
    rows, owner = [], []
    for i, text in enumerate(texts):
        words = np.array(list(map(numbers.__getitem__, split_runs(text.lower().split()))), np.int32)
        words = words[np.r_[True, words[1:] != words[:-1]][:len(words)]]
        count = max(1, -(-(len(words) - WINDOW) // STRIDE) + 1)
        padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int32)
        padded[:len(words)] = words
        rows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
        owner.append(np.full(count, i))
    return list(numbers), np.concatenate(rows), np.concatenate(owner)


class ToxicityModel:
    def __init__(self, network: GatedNetwork, slope: float = 1.0, bias: float = 0.0):
        self.network, self.slope, self.bias = network, slope, bias

    def _logits(self, gates: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.network.window_scores(gates, windows[i:i + _BLOCK])
                               for i in range(0, len(windows), _BLOCK)])

    def _gates(self, words: list[str]) -> np.ndarray:
        """Gates of all words, worked out for some words at a time, as the letters of
        a word take far more room than its gates."""
        parts = [self.network.word_gates(*word_codes(words[i:i + _BLOCK])) for i in range(0, max(1, len(words)), _BLOCK)]
        return np.concatenate([parts[0][:1], *(part[1:] for part in parts)])

    def highest(self, texts: list[str]) -> np.ndarray:
        """Logit of each text's highest window."""
        words, windows, owner = windows_of(texts)
        logits = self._logits(self._gates(words), windows)
        return np.maximum.reduceat(logits, np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]))

    def score(self, texts: list[str]) -> np.ndarray:
        out = [1 / (1 + np.exp(-np.clip(self.slope * self.highest(texts[a:b]).astype(float) + self.bias, -30, 30)))
               for a, b in slices(texts, 500_000)]
        return np.concatenate(out) if out else np.empty(0)


def _run_together(text: str, rng: np.random.Generator) -> str:
    """The text with some words joined to the next, as in compounds and scripts without blanks."""
    words = text.split()
    return "".join(word + gap for word, gap in zip(words, np.where(rng.random(len(words)) < JOINED_WORDS, "", " "), strict=True))


def _unknown_texts(count: int, rng: np.random.Generator) -> list[str]:
    """Short texts of random letters, which say nothing and so are not toxic."""
    word = lambda: "".join(map(chr, rng.integers(97, 123, rng.integers(1, 13))))
    return [" ".join(word() for _ in range(rng.integers(1, 13))) for _ in range(count)]


def train(texts: list[str], labels: np.ndarray, passes: int = PASSES, seed: int = 7) -> ToxicityModel:
    """Fit the network to labelled texts (1: toxic).  Without texts of both labels
    the model is untrained but for its constant, and scores below 0.5."""
    labels = np.asarray(labels, dtype=np.float32)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(GatedNetwork(seed), 0.0, 30.0 if labels.any() else -30.0)
    rng = np.random.default_rng(seed)
    again = np.flatnonzero(rng.random(len(texts)) < JOINED_TEXTS)
    texts = [*texts, *(_run_together(texts[i], rng) for i in again), *_unknown_texts(len(texts) // 10, rng), *[""] * 8]
    labels = np.r_[labels, labels[again]]
    labels = np.r_[labels, np.zeros(len(texts) - len(labels), np.float32)]  # no words or unknown ones: not toxic
    words, windows, owner = windows_of(texts)
    texts_with = np.zeros(len(words) + 1, np.int64)
    for rows in np.split(windows, np.flatnonzero(np.diff(owner)) + 1):
        texts_with[np.unique(rows)] += 1
    buckets = np.concatenate([word_codes(words[i:i + _BLOCK])[0] for i in range(0, len(words), _BLOCK)])
    model = ToxicityModel(GatedNetwork(seed, common_buckets(buckets, texts_with[1:], LEAST_TEXTS)))
    adam = Adam(model.network.weights, 0.01, DECAY)
    passes = max(passes, min(60, passes * 1000 // len(texts)))  # about as many steps on few texts
    for turn in range(passes):
        rank = rng.random(len(windows))
        if turn > 1:
            rank = model._logits(model._gates(words), windows)
        order = np.lexsort((-rank, owner))
        first = np.flatnonzero(np.r_[True, owner[order][1:] != owner[order][:-1]])
        place = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)]))
        chosen = order[place < (4 if turn < 2 else 2)]
        clean = np.flatnonzero(labels[owner] == 0)
        toxic = chosen[labels[owner[chosen]] > 0]
        more = max(0, len(chosen) - 2 * len(toxic))  # both labels weigh about the same
        chosen = np.concatenate([chosen, rng.choice(clean, min(len(clean), len(texts) // 2), replace=False),
                                 rng.choice(toxic, more)])
        chosen = rng.permutation(chosen)
        size = min(_BATCH, max(32, len(chosen) // 16))
        if turn == passes * 3 // 4:
            adam.rate /= 4
        for i in range(0, len(chosen), size):
            batch = windows[chosen[i:i + size]]
            batch = batch * (rng.random(batch.shape) >= DROPPED_WORDS)
            used, rows = np.unique(batch, return_inverse=True)
            if used[0]:
                used, rows = np.r_[0, used], rows + 1
            _, gradients = model.network.gradients(word_codes([words[word - 1] for word in used[1:]]),
                                                   rows.reshape(batch.shape), labels[owner[chosen[i:i + size]]],
                                                   rng.random(len(used) - 1) >= DROPPED_VECTORS)
            adam.step(gradients)
    logits = model._logits(model._gates(words), windows)
    highest = np.maximum.reduceat(logits, np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])).astype(float)
    model.slope, model.bias = _scale(highest, labels)
    return model


def _scale(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic slope and bias of the labels over the logits, by Newton's method
    with a small penalty, both labels weighing the same."""
    weight = np.where(labels > 0, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    x, fit = np.stack([logits, np.ones_like(logits)]), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(fit @ x, -30, 30)))
        slope = x @ (weight * (p - labels)) + 0.1 * (fit - [1.0, 0.0])
        fit = fit - np.linalg.solve((x * (weight * p * (1 - p))) @ x.T + 0.1 * np.eye(2), slope)
    return float(max(fit[0], 0.1)), float(fit[1])


def train_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "toxic",
             sample: tuple[int, int] = (CLEAN_SAMPLE, TOXIC_SAMPLE)) -> ToxicityModel:
    """Train on at most ``sample`` clean and toxic documents, the first by a hash of
    their ids, and on no more of these whole texts than reach ``SAMPLE_CHARS``
    characters for a label.  Rows without id or label are not used."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col), F.col(label_col).alias("_label"))
    order = F.xxhash64(F.col(id_col).cast("string"))
    clean, toxic = (known.where(F.col("_label") == label).orderBy(order, id_col).limit(most)
                    for label, most in enumerate(sample))
    text = text_or_empty(text_col)
    rows = docs.select(id_col, text.alias("_text"), order.alias("_order"), F.length(text).cast("long").alias("_chars")) \
        .join(F.broadcast(clean.union(toxic)), id_col)
    # One window per label over the sampled rows alone.
    before = Window.partitionBy("_label").orderBy("_order", id_col, "_text").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.coalesce(F.sum("_chars").over(before), F.lit(0))).where(F.col("_before") < SAMPLE_CHARS) \
        .select(id_col, "_text", "_label").toPandas().sort_values([id_col, "_text"])
    return train(rows["_text"].tolist(), rows["_label"].to_numpy())


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from a score of 0.5), or these names with
    an underscore where ``docs`` has such columns.  Null texts count as empty; an
    empty text has a score of its own, as any other."""
    score, predicted = free_name(docs, "score"), free_name(docs, "predicted")
    scored = docs.withColumn(score, toxicity_score(text_or_empty(text_col), model))
    return scored.withColumn(predicted, (F.col(score) >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents that are not toxic, all their columns as they are."""
    return docs.where(toxicity_score(text_or_empty(text_col), model) < 0.5)
