"""Document fingerprints by consistent weighted sampling.

The terms of a text are its runs of five words, weighted by how often they
occur; the first runs begin before the text, so short texts have terms as well.
For each of a number of samples every term draws, always alike, two gamma
values and a uniform one, which together with its weight give a value that is
smallest for each term in proportion to its weight.  The share of samples in
which two texts agree estimates their generalised Jaccard similarity: the sum
of the smaller weights over the sum of the greater ones.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, functions as F

from periodclose.llm.common import numbering, slices

SAMPLES = 128
RUN_WORDS = 5
_ROWS = 1 << 12  # of drawn values; a term takes one row by each of two parts of its hash
_TERMS = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


@functools.lru_cache(maxsize=1)
def _draws(samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.Generator(np.random.PCG64(2011))
    r = rng.gamma(2.0, size=(_ROWS, samples)).astype(np.float32)
    shift = rng.random((_ROWS, samples), dtype=np.float32)
    log_c = np.log(rng.gamma(2.0, size=(_ROWS, samples))).astype(np.float32)
    return r, shift, log_c, r * (1 - shift)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def term_hashes(texts: list[str], run_words: int = RUN_WORDS) -> list[np.ndarray]:
    """Hashes of the runs of words that end at each word of each text."""
    numbers = numbering()
    rows = [np.array(list(map(numbers.__getitem__, t.lower().split())), np.int64) for t in texts]
    hashes = np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")) for w in numbers], dtype=np.uint64)
    out = []
    for row in rows:
        words = np.concatenate([np.zeros(run_words - 1, np.uint64), hashes[row] if len(row) else row.astype(np.uint64)])
        total = np.zeros(len(row), np.uint64)
        for i in range(run_words):
            total = total * _STEP + words[i:i + len(row)]
        out.append(_mixed(total))
    return out


def sample_terms(terms: np.ndarray, weights: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """For each sample a 16-bit value of the chosen term and of the step of its weight."""
    r, shift, log_c, at_one = _draws(samples)
    best, chosen = np.full(samples, np.inf, np.float32), np.zeros(samples, np.uint64)
    every = np.arange(samples)
    for start in range(0, len(terms), _TERMS):
        part, weight = terms[start:start + _TERMS], weights[start:start + _TERMS]
        first, second = (part % np.uint64(_ROWS)).astype(np.int64), (part >> np.uint64(52)).astype(np.int64)
        value = log_c[second] - at_one[first]  # for weight 1, whose step is 0
        more = np.flatnonzero(weight != 1)
        step = np.floor(np.log(weight[more, None]).astype(np.float32) / r[first[more]] + shift[first[more]])
        value[more] = log_c[second[more]] - r[first[more]] * (step + 1 - shift[first[more]])
        least = value.argmin(axis=0)
        steps = np.zeros((len(part), 1), np.float32) if not len(more) else np.zeros((len(part), samples), np.float32)
        if len(more):
            steps[more] = step
        found = value[least, every]
        better = found < best
        picked = _mixed(part[least] + steps[least, every if len(more) else 0].astype(np.int64).astype(np.uint64) * _STEP)
        best, chosen = np.where(better, found, best), np.where(better, picked, chosen)
    return (chosen & np.uint64(0xFFFF)).astype("<u2")


def fingerprints(texts: list[str], samples: int = SAMPLES) -> list[str]:
    """Hexadecimal fingerprints, four digits a sample; zeros for a text without words."""
    out = []
    for start, end in slices(texts, 500_000):
        for hashes in term_hashes(texts[start:end]):
            terms, counts = np.unique(hashes, return_counts=True)
            out.append(sample_terms(terms, counts, samples).tobytes().hex())
    return out


def fingerprint_column(text: Column, samples: int = SAMPLES) -> Column:
    """Fingerprint of a whole text; null for a null text."""
    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        made = fingerprints(texts.fillna("").tolist(), samples)
        return pd.Series(made, index=texts.index, dtype=object).where(texts.notna(), None)

    return fingerprint(text)


def likeness(a: str, b: str) -> float:
    """Share of samples in which two fingerprints agree."""
    x, y = (np.frombuffer(bytes.fromhex(v), "<u2") for v in (a, b))
    return float((x == y).mean())
