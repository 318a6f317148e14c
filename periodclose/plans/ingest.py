"""Ingest the operational sources into typed tables for the closing jobs.

Each source may sit in its own database (read over JDBC, in parallel range
reads when a partition column is given) or in Parquet; all are conformed to
their declared schemas and stored as new versions of typed Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from periodclose import schemas
from periodclose.sources import storage
from periodclose.sources.tables import SOURCE_TABLES, read_location


def ingest_sources(spark: SparkSession, locations, target_root: str) -> DataFrame:
    """Copy every source into ``<target_root>/<table>`` and return, per table, its
    stored row and column counts."""
    if isinstance(locations, str):
        base = locations.rstrip("/")
        locations = {name: f"{base}/{name}.parquet" for name in SOURCE_TABLES}
    summary = None
    for name in SOURCE_TABLES:
        df = read_location(spark, locations[name], schemas.SOURCES[name])
        storage.write_version(df, f"{target_root}/{name}")
        stored = storage.read_current(spark, f"{target_root}/{name}", schemas.SOURCES[name])
        part = stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(stored.columns)).alias("columns"))
        summary = part if summary is None else summary.unionByName(part)
    return summary
