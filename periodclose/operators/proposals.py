"""Proposal extracts: folded labels, channel categories and arrival scopes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from periodclose.config import CONTRACT_EXTRACT_START, SNAPSHOT_LOOKBACK_MONTHS
from periodclose.functions.text import ascii_fold, channel_category
from periodclose.functions.time import as_timestamp
from periodclose.operators.common import empty_like
from periodclose.operators.periods import cur_literal, lookback_start

FOLDED_LABELS = ("product_group", "status_group", "status")


def fold_labels(df: DataFrame, columns=FOLDED_LABELS) -> DataFrame:
    """Fold the accented label columns to ASCII, keeping the column order."""
    return df.withColumns({c: ascii_fold(c) for c in columns})


def normalize_proposals(proposals: DataFrame) -> DataFrame:
    """Distinct proposal rows with product group, status group and status folded."""
    return fold_labels(proposals.distinct())


def ascii_fold_values(proposals: DataFrame) -> DataFrame:
    """Each distinct non-null label of any folded column, with its folded form."""
    raw = None
    for c in FOLDED_LABELS:
        part = proposals.select(F.col(c).alias("raw")).where(F.col("raw").isNotNull())
        raw = part if raw is None else raw.unionByName(part)
    return raw.distinct().withColumn("folded", ascii_fold("raw"))


def channel_categories(proposals: DataFrame) -> DataFrame:
    """Each distinct (proposal_id, channel_code) with its channel category."""
    pairs = proposals.select("proposal_id", "channel_code").distinct()
    return pairs.withColumn("channel", channel_category("channel_code"))


def arrived_since(proposals: DataFrame, start) -> DataFrame:
    """Distinct proposal rows that arrived on or after ``start``."""
    return proposals.where(F.col("arrived_at") >= as_timestamp(start)).distinct()


def proposals_since(proposals: DataFrame, start=CONTRACT_EXTRACT_START) -> DataFrame:
    return arrived_since(proposals, start)


def snapshot_lookback(proposals: DataFrame, cur: dt.date | None,
                      months: int = SNAPSHOT_LOOKBACK_MONTHS) -> DataFrame:
    """Distinct proposal rows arrived on or after ``cur`` minus ``months`` months.

    ``cur`` is a resolved date so the bound is a literal the Parquet scan can
    use.  Empty when there is no current period.
    """
    if cur is None:
        return empty_like(proposals)
    return arrived_since(proposals, lookback_start(cur, months))


def in_closing_scope(df: DataFrame, cur: dt.date) -> DataFrame:
    """Rows that belong to the closing of ``cur``: still open or closed in it,
    and arrived no later than its arrival cutoff."""
    c = cur_literal(cur)
    return df.where((F.col("close_period").isNull() | (F.col("close_period") == c))
                    & (F.col("arrival_period") <= c))
