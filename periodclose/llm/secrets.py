"""Credentials in texts, told from copied examples by who else has them.

Three kinds of credentials always count: values assigned to a secret's name,
access key ids and long hexadecimal strings.  Other random-looking tokens are
candidates only.  Their hashes are counted over the whole corpus by distinct
repositories and owners, copies of one text once: a token that several owners have,
or two owners in many repositories, is a copied example, while one that stays with
its owner looks live and counts too.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from periodclose.llm.common import text_or_empty
from periodclose.sources.storage import materialize

_QUOTE = "[\"']?"
_NAMES = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in name)
                  for name in ("password", "passwd", "secret", "token", "api_?key"))
# Kinds in the order in which spans with the same start are listed.
ASSIGN, ACCESS, HEX, OTHER = KINDS = ("assign", "access", "hex", "token")
_ASSIGN = re.compile(rf"({_NAMES}){_QUOTE}\x20*[:=]\x20*{_QUOTE}([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_OTHER = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}")
LEAST_ENTROPY = 3.5  # bits a sign, of other tokens
EXAMPLE_OWNERS = 3  # owners from which on a token is a copied example
EXAMPLE_REPOSITORIES = 5  # repositories from which on it is one with two owners
REDACTED = "[SECRET]"
_FOUND = "array<struct<start:int,kind_no:int,end:int,value_hash:string>>"


def _random_looking(value: str) -> bool:
    if not (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)):
        return False
    counts, size = Counter(value).values(), len(value)
    return -sum(n / size * math.log2(n / size) for n in counts) >= LEAST_ENTROPY


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind number, end and value of every candidate, by start and kind."""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    covered = bytearray(len(text))
    for start, _, end, _ in found:
        covered[start:end] = b"\1" * (end - start)
    for m in _OTHER.finditer(text):
        if 1 not in covered[m.start():m.end()] and _random_looking(m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def candidate_column(text: Column) -> Column:
    @F.pandas_udf(_FOUND)
    def candidates(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "kind_no": k, "end": e, "value_hash": hashlib.sha256(v.encode()).hexdigest()}
                           for s, k, e, v in find_candidates(t)] for t in texts], dtype=object)

    return candidates(text)


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each ``value_hash``.  A text counts once, for the
    first of those that have copies of it.  Distinct triples come before the counts, so
    that a value copied everywhere is counted in small steps."""
    texts = candidates.groupBy("value_hash", "text_hash").agg(F.min("repository").alias("repository"), F.min("owner").alias("owner"))
    triples = texts.select("value_hash", "repository", "owner").distinct()
    return triples.groupBy("value_hash").agg(F.countDistinct("repository").alias("repositories"),
                                             F.countDistinct("owner").alias("owners"))


def scan_secrets(docs: DataFrame, owner: Column | str, repository: Column | str, id_col: str = "doc_id",
                 text_col: str = "text", example_owners: int = EXAMPLE_OWNERS,
                 example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """One row per row of ``docs``: id, ``text_hash`` and ``secrets``, an array by start and
    kind of structs of start, kind_no, end (code points, end exclusive), value_hash,
    repositories, owners and ``live``: the value is no copied example.  Candidates of no
    certain kind are there only if they look live; the others are in ``copied``, an
    array of the same form.

    Null and empty texts have no secrets; a null owner or repository is not
    counted as one.  Repeated rows each get their row.
    """
    text = text_or_empty(text_col)
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    scanned = materialize(docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.md5(text).alias("text_hash"),
        as_column(owner).cast("string").alias("owner"), as_column(repository).cast("string").alias("repository"),
        candidate_column(text).alias("found")))
    single = scanned.where(F.size("found") > 0).select("row", "text_hash", "owner", "repository", F.inline("found"))
    example = (F.col("owners") >= example_owners) | ((F.col("owners") > 1) & (F.col("repositories") >= example_repositories))
    judged = single.join(ownership(single), "value_hash").withColumn("live", ~example)
    spans = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", "kind_no", "end", "value_hash", "repositories", "owners", "live"))).alias("all"))
    found = F.coalesce("all", F.array().cast(spans.schema["all"].dataType))
    counts = lambda s: (s["kind_no"] < 3) | s["live"]
    return scanned.join(spans, "row", "left").select(
        F.col("id").alias(id_col), "text_hash", F.filter(found, counts).alias("secrets"), F.filter(found, lambda s: ~counts(s)).alias("copied"))


def span_list(secrets: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind_no"] + 1), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, owner: Column | str, repository: Column | str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document the counts of the certain kinds, a digest of their spans, all
    spans, how many of them look live or copied, and the copied examples among the
    other tokens, with the repositories and owners that have them."""
    found = scan_secrets(docs, owner, repository, id_col, text_col)
    certain = F.filter("secrets", lambda s: s["kind_no"] < 3)
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind_no"] == k)).cast("long")
    live = F.size(F.filter("secrets", lambda s: s["live"])).cast("long")
    return found.select(id_col, count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(span_list(certain), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"),
                        live.alias("n_live"), (F.size("secrets").cast("long") - live).alias("n_copied"),
                        F.transform("copied", lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "repositories", "owners")]))
                        .alias("copied_examples"))


def redact_secrets(docs: DataFrame, owner: Column | str, repository: Column | str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by a fixed mark; all rows stay.  Spans are
    joined by the text's hash, as equal texts have equal secrets."""
    spans = scan_secrets(docs, owner, repository, id_col, text_col).where(F.size("secrets") > 0) \
        .groupBy("text_hash").agg(F.first("secrets").alias("_secrets")).withColumnRenamed("text_hash", "_text_hash")

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, secrets: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, secrets, strict=True):
            parts, at = [], 0
            for span in [] if spans is None else spans:
                if span["end"] > at:
                    parts += [text[at:max(at, span["start"])], REDACTED if span["start"] >= at else ""]
                    at = span["end"]
            out.append(text if not parts else "".join(parts) + text[at:])
        return pd.Series(out, dtype=object)

    joined = docs.withColumn("_text_hash", F.md5(text_or_empty(text_col))).join(spans, "_text_hash", "left")
    places = F.transform("_secrets", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return joined.withColumn(text_col, F.when(F.col("_secrets").isNull(), F.col(text_col)).otherwise(
        redacted(text_or_empty(text_col), places))).select(*docs.columns)
