"""Exact copies, clusters and phrases against plain Python, on rows made up here."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from periodclose.llm import bit_planes, exact_copies, phrases

DOCS = "doc_id long, text string, lang string, size int, digest string, n long"


def table(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", 2) for row in rows], DOCS).repartition(5)


@pytest.mark.parametrize("counters", [10_000, 30])
def test_copies_equal_brute_force(spark, counters):
    rng = random.Random(1)
    texts = ["", None, " ", "a b", "a \t\n b", "a b ", "é b", "x" * 300_000] + [f"text {rng.randrange(60)}" for _ in range(300)] + ["notice"] * 200
    rows = [(i, text, "en") for i, text in enumerate(texts)]
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_copies.copy_groups(table(spark, rows), counters=counters).collect()} == want


def test_one_of_repeated_rows_stays(spark):
    rows = [(5, "same", "en")] * 3 + [(None, "same", "en"), (None, "alone", "en"), (7, "other", "en")]
    got = exact_copies.copy_groups(table(spark, rows)).where("kept").collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in got) == [(0, 0, 1), (5, 5, 4), (7, 7, 1)]
    assert exact_copies.copy_groups(table(spark, rows).limit(0)).count() == 0


def clusters_by_hand(vectors, count, rounds):
    whole = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in vectors.items()}
    start = sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:count]
    centroids = [whole[i] for i in start]
    near = lambda v: min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = defaultdict(list)
        for v in whole.values():
            members[near(v)[1]].append(v)
        centroids = [np.sum(members[k], axis=0) // len(members[k]) if k in members else c for k, c in enumerate(centroids)]
    found = {i: near(v) for i, v in whole.items()}
    sums = Counter()
    for distance, k in found.values():
        sums[k] += distance
    return {(i, k, d, sums[k], sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
            for i, (d, k) in found.items()}


@pytest.mark.parametrize("scale, kind", [(0.1, "float"), (900.0, "double")])
def test_clusters_equal_brute_force(spark, scale, kind):
    rng = np.random.default_rng(3)
    vectors = {i: (scale * rng.normal(size=64)).astype(np.float32).tolist() for i in range(300)}
    vectors |= {400 + i: vectors[i] for i in range(20)}  # ties
    odd = [(900, None), (901, [1.0] * 63), (902, [None] + [1.0] * 63), (903, [float("nan")] * 64), (904, [float("inf")] * 64), (905, [])]
    rows = spark.createDataFrame([(i, v, 1, "x") for i, v in [*vectors.items(), *odd]],
                                 f"vec_id long, embedding array<{kind}>, cluster int, planes string").repartition(7)
    got = {tuple(r) for r in bit_planes.cluster_vectors(rows, clusters=12, rounds=3).collect()}
    assert got == clusters_by_hand(vectors, 12, 3)


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.0] * 64), (1, [0.0] * 64), (None, [1.0] * 64)], "vec_id long, embedding array<float>")
    got = bit_planes.cluster_vectors(rows).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0)]
    assert bit_planes.cluster_vectors(rows.limit(0)).count() == 0


def phrases_by_hand(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        found = [p for p in f if len(p) > 1 and f[p] >= least]
        covered = {p[i:i + 2] for p in found if len(p) == 3 for i in (0, 1) if 100 * f[p] >= 50 * f[p[i:i + 2]]}
        scored = []
        for p in set(found) - covered:
            score, _, left, right = min((1000000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def test_phrases_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = ["the", "The", "of", "new", "york", "city", "é", "ÉL", "a b", "river", "bank", "x-y", "日本"]
    word = lambda: rng.choice(vocabulary[:rng.randrange(1, 14)])
    text = lambda: "".join(word() + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\r\n", "!"]) for _ in range(rng.randrange(120)))
    rows = [(i, text(), rng.choice(["en", "de", None, "und"])) for i in range(200)]
    rows += [(900, None, "en"), (901, "", "fr"), (902, "a " * 30_000, "en"), (903, "... !", "en")]
    got = {tuple(r) for r in phrases.collocations(table(spark, rows), most=150).collect()}
    assert got == phrases_by_hand(rows, 10, 150) and len(got) > 150
    assert phrases.collocations(table(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3])
@pytest.mark.parametrize("room, burst", [(50, 5), (400, 20), (10 ** 6, 10)])
def test_counts_survive_bursts_and_spills(size, room, burst):
    rng = random.Random(5)
    trie, want, batches = phrases.PhraseTrie(size, room=room, burst=burst), Counter(), []
    for lang in ("en", "de") * 20:
        words = [rng.choice([b"a", b"b", b"c", b"%d" % rng.randrange(90), phrases.BREAK]) for _ in range(200)]
        runs = (words[i:i + size] for i in range(len(words) - size + 1))
        want.update((lang, b" ".join(run).decode()) for run in runs if phrases.BREAK not in run)
        batches += trie.add(lang, words)
    batches += trie.spill()
    got = Counter()
    for batch in batches:
        found = [row["phrase"].split() for row in batch.to_pylist()]
        assert found == sorted(found)
        got.update({(row["lang"], row["phrase"]): row["n"] for row in batch.to_pylist()})
    assert got == want


def test_filter_holds_what_it_was_given(spark):
    codes = [0, 1, 7, 8, 32767, 32768, phrases._FILTER - 1, phrases._FILTER + 5, 2 ** 40 + 3]
    bits = phrases.filter_of(spark.createDataFrame([(c,) for c in codes], "code long"))
    assert all(phrases.passes(bits, np.array(codes))) and np.unpackbits(bits).sum() == len({c % phrases._FILTER for c in codes})
    assert not phrases.filter_of(spark.createDataFrame([], "code long")).any()
