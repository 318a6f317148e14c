"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("proposals", "cutoff_calendar", "proposal_contracts", "nonlife_ledger", "life_receipts",
          "life_allocations", "closing_log", "proposal_snapshots")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def _key(row):
    return tuple(_norm(v) for v in row)


def rows_of_spark(df):
    return [_key(tuple(r)) for r in df.collect()]


def rows_of_duck(con, sql):
    return [_key(r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, duck_rows, limit=5):
    """Empty string when the multisets agree, else a short description."""
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows; "
            f"only in spark: {only_a}; only in duckdb: {only_b}")
