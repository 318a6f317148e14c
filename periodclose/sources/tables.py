"""Typed readers of the source tables.

Every source is read with its declared schema, never inferred.  Tables may
live in Parquet folders or in operational databases reached over JDBC; the
closing jobs only see DataFrames and join them in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from periodclose import schemas


@dataclass(frozen=True)
class JdbcLocation:
    """A table or query in a database reached over JDBC.

    ``partition_column`` with bounds and ``num_partitions`` splits the scan into
    parallel range queries; without them the table is read by one task.
    """

    url: str
    table: str | None = None
    query: str | None = None
    properties: dict = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | str | None = None
    upper_bound: int | str | None = None
    num_partitions: int | None = None


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """Load the result of a database query; the query runs in the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int | None = None) -> DataFrame:
    """Scan a whole database table, split into parallel range reads when a
    numeric or date partition column and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def _conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns, cast to the declared types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_location(spark: SparkSession, location, schema) -> DataFrame:
    """Read one source from a Parquet path or a JdbcLocation, conformed to ``schema``."""
    if isinstance(location, JdbcLocation):
        if location.query is not None:
            df = read_query(spark, location.url, location.query, location.properties)
        else:
            df = read_table(spark, location.url, location.table, location.properties,
                            location.partition_column, location.lower_bound,
                            location.upper_bound, location.num_partitions)
        return _conform(df, schema)
    return read_parquet(spark, location, schema)


def fill_columns(df: DataFrame, schema) -> DataFrame:
    """The columns of ``schema`` by name, in its order and types; those that ``df`` lacks are
    null, to be filled later."""
    return df.select([(df[f.name] if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def insert_into_table(df: DataFrame, table: str, empty_first: bool = False) -> None:
    """Insert rows into an existing table of the session's catalog, after those already there
    or, with ``empty_first``, in place of them.

    Columns are matched by name, whatever their order.  A column that the table lacks
    is an error, not a loss.
    """
    schema = df.sparkSession.table(table).schema
    if unknown := set(df.columns) - set(schema.names):
        raise ValueError(f"{table} has no columns {sorted(unknown)}")
    fill_columns(df, schema).write.insertInto(table, overwrite=empty_first)


@dataclass(frozen=True)
class Sources:
    """The six operational source tables of the closing jobs."""

    proposals: DataFrame
    calendar: DataFrame
    proposal_contracts: DataFrame
    nonlife_ledger: DataFrame
    life_receipts: DataFrame
    life_allocations: DataFrame


SOURCE_TABLES = ("proposals", "cutoff_calendar", "proposal_contracts", "nonlife_ledger",
                 "life_receipts", "life_allocations")


def read_sources(spark: SparkSession, locations) -> Sources:
    """Read the six sources.

    ``locations`` is either a folder holding ``<name>.parquet`` for every table,
    or a mapping from table name to a Parquet path or JdbcLocation, so tables
    from separate databases are combined in one Spark plan.
    """
    if isinstance(locations, str):
        base = locations.rstrip("/")
        locations = {name: f"{base}/{name}.parquet" for name in SOURCE_TABLES}
    frames = {name: read_location(spark, locations[name], schemas.SOURCES[name])
              for name in SOURCE_TABLES}
    return Sources(
        proposals=frames["proposals"],
        calendar=frames["cutoff_calendar"],
        proposal_contracts=frames["proposal_contracts"],
        nonlife_ledger=frames["nonlife_ledger"],
        life_receipts=frames["life_receipts"],
        life_allocations=frames["life_allocations"],
    )


def read_one(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table ``<base_dir>/<name>.parquet`` with its declared schema."""
    return read_parquet(spark, f"{base_dir.rstrip('/')}/{name}.parquet", schemas.SOURCES[name])
