"""Jobs over the history log: compaction into the typed history and the CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from periodclose import config, schemas
from periodclose.operators.history import history_compaction
from periodclose.sources import storage

HEADER_FILE = "header.csv"


def compact_history(log: DataFrame, history_root: str, quarantine_root: str) -> str:
    """Write the clean history as a new version partitioned by snapshot, and the
    unreadable log rows to a quarantine table.  Returns the history version."""
    clean, quarantine = history_compaction(log)
    rows = clean.select(*schemas.HISTORY_COLUMNS).hint("rebalance", F.col("snapshot_ts"))
    path = storage.write_version(rows, history_root,
                                 partition_by=("snapshot_ts",))
    storage.write_version(quarantine, quarantine_root)
    return path


def _quoted(c):
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))


def csv_fields(history: DataFrame) -> DataFrame:
    """History rows as the dashboard file's text fields: text quoted, null as a
    bare NA, times 'YYYY-MM-DD HH:MM:SS', dates 'YYYY-MM-DD', n plain digits.
    In a log whose times are text, damaged ones too, they stay as they are."""
    text = {f.name for f in history.schema.fields if isinstance(f.dataType, T.StringType)}
    out = []
    for header, col in config.HISTORY_CSV_HEADERS:
        c = F.col(col)
        if col in text:
            v = _quoted(c)
        elif col == "snapshot_ts":
            v = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif col in ("arrival_period", "close_period"):
            v = F.date_format(c, "yyyy-MM-dd")
        else:
            v = c.cast("string")
        out.append(F.coalesce(v, F.lit("NA")).alias(header))
    return history.select(*out)


def export_history_csv(history: DataFrame, export_root: str) -> str:
    """Write the history as comma-separated text with one header line.

    The data lines are written by many tasks; the header is its own file,
    named to sort before the data parts, so concatenating the version folder
    in name order gives the single file the dashboard reads.  Every export is
    a new version, replacing the previous one for readers.
    """
    fields = csv_fields(history)
    line = F.concat_ws(",", *[F.col(h) for h, _ in config.HISTORY_CSV_HEADERS])
    spark = history.sparkSession
    path = f"{export_root.rstrip('/')}/v={storage.new_version_id()}"
    header = ",".join(h for h, _ in config.HISTORY_CSV_HEADERS)
    tmp = f"{path}/_header_tmp"
    spark.createDataFrame([(header,)], "value string").coalesce(1).write.text(tmp)
    _promote_header(spark, tmp, f"{path}/{HEADER_FILE}")
    # The data write commits last: its _SUCCESS marker publishes the version.
    fields.select(line.alias("value")).write.mode("append").text(path)
    return path


def _promote_header(spark, tmp_dir: str, target: str) -> None:
    """Move the single header part into place as ``header.csv``."""
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(tmp_dir)
    fs = tmp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    part = [s.getPath() for s in fs.listStatus(tmp) if s.getPath().getName().startswith("part-")][0]
    fs.rename(part, jvm.org.apache.hadoop.fs.Path(target))
    fs.delete(tmp, True)  # the temporary folder was made by this run


def read_export_lines(spark, version_path: str) -> DataFrame:
    """The export's data lines read back as text fields, quotes removed."""
    reader = spark.read.schema(", ".join(f"{h} string" for h, _ in config.HISTORY_CSV_HEADERS))
    # A text that no field can be, so that empty texts stay apart from nulls.
    return reader.option("quote", '"').option("escape", '"').option("multiLine", True) \
        .option("nullValue", "\0").option("emptyValue", "").option("lineSep", "\n") \
        .csv(f"{version_path.rstrip('/')}/part-*")


def import_history_csv(spark, csv_path: str, history_root: str, quarantine_root: str) -> str:
    """Bring a history file with the dashboard's headers into the typed history.

    ``csv_path`` is one file with a header line, or a folder of an export.
    Columns are found by header; the field NA is null, and every other text
    stays as it is.  Lines with an unreadable time go to the quarantine, and
    equal rows are kept once.  Returns the new history version.
    """
    reader = spark.read.option("quote", '"').option("escape", '"').option("multiLine", True) \
        .option("nullValue", "\0").option("emptyValue", "").option("lineSep", "\n")
    header_path = f"{csv_path.rstrip('/')}/{HEADER_FILE}"
    is_export = storage.path_exists(spark, header_path)
    headers = reader.option("header", True).csv(header_path if is_export else csv_path).columns
    fields = T.StructType([T.StructField(h, T.StringType()) for h in headers])
    lines = reader.schema(fields).option("header", not is_export).csv(
        f"{csv_path.rstrip('/')}/part-*" if is_export else csv_path)
    field = lambda h: F.when(F.col(h) != "NA", F.col(h))
    return compact_history(lines.select(*[field(h).alias(c) for h, c in config.HISTORY_CSV_HEADERS]),
                           history_root, quarantine_root)
