"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """The whole text; a null text counts as an empty one."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def free_name(docs: DataFrame, name: str) -> str:
    """``name`` for a new column of ``docs``; a name that is taken gets underscores at
    its end, so that the column there keeps its values."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(texts, max_chars: int = 2_000_000):
    """Ranges of consecutive texts with about ``max_chars`` characters each, so
    that what a task derives from them (words, windows) stays small."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= max_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def numbering(first: int = 0) -> defaultdict[str, int]:
    """Numbers the words looked up in it from ``first``, in order of appearance."""
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__ if not first else lambda: len(numbers) + first
    return numbers
