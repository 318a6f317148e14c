"""Phrases whose words occur together more often than their parts suggest.

Words, then pairs, then runs of three words are counted, each in a pass of its own:
a run can only be frequent if the shorter runs in it are.  A filter of fixed size
holds the frequent ones and keeps most others out of the next pass; what slips
through only costs time.

In a task a HAT-trie counts the runs: a shallow trie over the digits of their
word numbers, whose leaves are hash tables.  A leaf that grows large bursts into a
node of smaller ones.  When a task holds too many runs, its largest subtrees are
spilled whole, as sorted runs.  Spark deals these out by their first two words and
merges them there.  The frequent phrases are few against the text and are scored
by joins.
"""

from __future__ import annotations

from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from periodclose.llm.common import slices, text_or_empty
from periodclose.sources.storage import materialize

BREAK = b"."
_BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
_BITS, _DIGIT = 21, 7  # of a word number, so that three fit one key, and of a digit of the key
_ROOM = 400_000  # runs, and words, that a task holds at most
_BURST = 1 << 14  # runs of a leaf
_FILTER = 1 << 26  # bits
_BUCKET = 1 << 15  # bits of a row of Spark's bitmap functions
_FACTOR = 1_000_003


def split_words(texts: list[bytes]) -> list[bytes]:
    """Words of the texts in lower-case ASCII letters, with a ``BREAK`` between pieces and texts."""
    return BREAK.join(texts).lower().translate(_BREAKS).replace(BREAK, b" . ").split()


def filter_of(codes: DataFrame) -> np.ndarray:
    """Bits set at the column ``code`` of all rows, as bytes; of the same size for any number of rows."""
    bit = F.pmod("code", F.lit(_FILTER)) + 1
    rows = codes.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((_FILTER // _BUCKET, _BUCKET // 8), np.uint8)
    for row in rows.toLocalIterator():
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def passes(bits: np.ndarray, codes):
    place = codes % _FILTER
    return bits[place >> 3] >> (place & 7) & 1


class WordNumbers(dict):
    """Numbers words as they are looked up.  One that is not in the filter gets 0, as a
    break: no frequent phrase holds it."""

    def __init__(self, bits: np.ndarray | None):
        super().__init__({BREAK: 0})
        self.bits, self.codes = bits, [0]

    def __missing__(self, word: bytes) -> int:
        code = crc32(word)
        if self.bits is not None and not passes(self.bits, code):
            return 0
        self.codes.append(code)
        self[word] = number = len(self)
        return number


class PhraseTrie:
    """Counts of runs of ``size`` words, for one language at a time.

    ``words`` and ``pairs`` are filters of the frequent ones, or None."""

    def __init__(self, size: int, words: np.ndarray | None = None, pairs: np.ndarray | None = None,
                 room: int = _ROOM, burst: int = _BURST):
        self.size, self.words, self.pairs, self.room, self.burst = size, words, pairs, room, burst
        self._empty()

    def _empty(self) -> None:
        self.numbers, self.roots, self.held = WordNumbers(self.words), defaultdict(lambda: [{}]), 0

    def add(self, lang: str, words: list[bytes]):
        """Count the runs in a list of words and breaks; yields what had to be spilled."""
        for i in range(0, len(words), self.room):
            keys, counts = np.unique(self._keys(words[i:i + self.room + self.size - 1]), return_counts=True)
            root = self.roots[lang]
            root[0] = self._insert(root[0], keys, counts, 3 * _BITS - _DIGIT)
            if len(self.numbers) > self.room:
                yield from self.spill()
            elif self.held > self.room:
                yield from self.spill(self.room // 2)

    def _keys(self, words: list[bytes]) -> np.ndarray:
        """The numbers of each run as one key."""
        ids = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        places = [ids[i:len(ids) - self.size + 1 + i] for i in range(self.size)]
        whole = np.logical_and.reduce([place > 0 for place in places])
        places = [place[whole] for place in places]
        if self.pairs is not None:
            codes = np.array(self.numbers.codes)
            known = np.ones(len(places[0]), bool)
            for one, other in zip(places, places[1:]):
                known &= passes(self.pairs, codes[one] * _FACTOR + codes[other]).astype(bool)
            places = [place[known] for place in places]
        return sum(place << (2 - i) * _BITS for i, place in enumerate(places))

    def _insert(self, node: dict | list, keys: np.ndarray, counts: np.ndarray, shift: int) -> dict | list:
        """Add sorted keys to a leaf (a dict) or to the leaves below a node (a list); returns what stands there now."""
        if isinstance(node, list):
            ends = np.searchsorted(keys >> shift & (1 << _DIGIT) - 1, np.arange((1 << _DIGIT) + 1)).tolist()
            for digit, (begin, end) in enumerate(zip(ends, ends[1:])):
                if end > begin:
                    node[digit] = self._insert(node[digit], keys[begin:end], counts[begin:end], shift - _DIGIT)
            return node
        self.held -= len(node)
        for key, count in zip(keys.tolist(), counts.tolist(), strict=True):
            node[key] = node.get(key, 0) + count
        self.held += len(node)
        if len(node) <= self.burst or shift < 0:
            return node
        parts: list[dict] = [{} for _ in range(1 << _DIGIT)]
        for key, count in node.items():
            parts[key >> shift & (1 << _DIGIT) - 1][key] = count
        return parts

    def spill(self, keep: int = 0):
        """Take out the largest leaves until at most ``keep`` runs are held, as batches of
        sorted phrases with their counts.  With nothing kept, the words are forgotten too."""
        leaves = [(len(node[i]), lang, node, i) for lang, root in self.roots.items() for node, i in _leaves(root)]
        taken = defaultdict(list)
        for size, lang, node, i in sorted(leaves, key=lambda leaf: -leaf[0]):
            if self.held <= keep:
                break
            taken[lang].append(node[i])
            node[i] = {}
            self.held -= size
        names = pa.array(self.numbers, pa.binary())
        order = pc.sort_indices(names).to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        names = names.take(pa.array(order))
        for lang, found in taken.items():
            keys = np.fromiter((key for leaf in found for key in leaf), np.int64)
            counts = np.fromiter((count for leaf in found for count in leaf.values()), np.int64)
            words = [rank[keys >> (2 - i) * _BITS & (1 << _BITS) - 1] for i in range(self.size)]
            order = np.lexsort(words[::-1])
            for i in range(0, len(order), 50_000):
                part = order[i:i + 50_000]
                phrases = pc.binary_join_element_wise(*[names.take(pa.array(word[part])) for word in words], b" ")
                yield _batch(lang, phrases.cast(pa.string()), counts[part])
        if not keep:
            self._empty()


def _leaves(node: list):
    for i, child in enumerate(node):
        if isinstance(child, list):
            yield from _leaves(child)
        elif child:
            yield node, i


def _batch(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    langs = pa.array([lang]).take(pa.array(np.zeros(len(phrases), np.int64)))
    return pa.RecordBatch.from_arrays([langs, phrases, pa.array(counts)], names=["lang", "phrase", "n"])


def count_runs(texts: DataFrame, size: int, least: int, words: np.ndarray | None = None, pairs: np.ndarray | None = None) -> DataFrame:
    """Exact counts of the runs of ``size`` words that occur ``least`` times or more in a
    language.  Those of single words come with an empty phrase for all words."""
    def count(batches):
        trie, totals = PhraseTrie(size, words, pairs), defaultdict(int)
        for batch in batches:
            by_lang = defaultdict(list)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                by_lang[lang].append(text)
            for lang, found in by_lang.items():
                for begin, end in slices(found):
                    split = split_words(found[begin:end])
                    totals[lang] += len(split) - split.count(BREAK)
                    yield from trie.add(lang, split)
        yield from trie.spill()
        if size == 1:
            for lang, total in totals.items():
                yield _batch(lang, pa.array([""]), np.array([total]))

    runs = texts.mapInArrow(count, "lang string, phrase string, n long")
    beginning = F.xxhash64(F.substring_index("phrase", " ", 2))
    merged = runs.withColumn("beginning", beginning).repartition("lang", "beginning").groupBy("lang", "beginning", "phrase")
    return materialize(merged.agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))
                       .select("lang", "phrase", F.lit(size).alias("words"), "n"))


def _code(word: Column) -> Column:
    return F.crc32(word.cast("binary"))


def phrase_counts(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Exact counts of all phrases of one to three words that occur ``least`` times or
    more in a language, and of all words of a language (an empty phrase)."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        text_or_empty(text_col).cast("binary").alias("text"))
    single = count_runs(texts, 1, least)
    words = filter_of(single.select(_code(F.col("phrase")).alias("code")))
    double = count_runs(texts, 2, least, words)
    ends = [_code(F.substring_index("phrase", " ", i)) for i in (1, -1)]
    pairs = filter_of(double.select((ends[0] * _FACTOR + ends[1]).alias("code")))
    return single.union(double).union(count_runs(texts, 3, least, words, pairs))


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, covered_percent: int = 50, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``most`` best phrases of two or three words in each language, by ``rank``.

    A phrase that occurs ``a`` times is cut in two where its parts, with ``l`` and ``r``
    occurrences, explain it best; its ``score`` is a * a / (l * r) in millionths,
    rounded down.  Phrases need ``least`` occurrences, and are left out where a longer
    phrase around them has ``covered_percent`` of theirs.  ``n`` is the number of words in the
    language.  A null language is ``und``; null texts are empty; repeated rows count each.
    """
    counts = phrase_counts(docs, least, text_col, lang_col)
    known = counts.where("phrase != ''").select("lang", "phrase", F.col("n").cast("decimal(15,0)").alias("n"))
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    inner = phrases.where("words = 3").select("lang", F.explode(F.array(
        F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    free = phrases.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a")))
    cuts = free.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    part = lambda size: F.expr(f"substring_index(phrase, ' ', {size})")
    cuts = cuts.withColumns({"left": part("cut"), "right": part("cut - words")}) \
        .join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]) \
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Decimals of 38 digits hold these products exactly; div drops the fraction.
    score = F.expr("CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) * 1000000BD div (l * r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(counts.where("phrase = ''").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", *[F.col(f"best.{c}").cast("long").alias(c) for c in "lr"],
        "n", "best.score")
