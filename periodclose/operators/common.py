"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest lookup table that is broadcast to every task.  Calendar-derived day
# tables hold one row per calendar day (about 365 a year), far below it; their
# size follows from the first and last cutoff before they are built.
BROADCAST_MAX_ROWS = 200_000


def empty_like(df: DataFrame) -> DataFrame:
    """No rows, same schema; keeps the plan lazy."""
    return df.where(F.lit(False))


def unbroadcast(df: DataFrame) -> DataFrame:
    """``df`` to be joined by sorting, never copied whole to every task.

    For tables that grow with the business.  Spark guesses sizes from compressed files, so
    it would broadcast millions of rows, and every task of the join would hold them all.
    """
    return df.hint("merge")
