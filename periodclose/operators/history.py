"""The closing history: hourly rollups of the period snapshot.

The hourly job appended its rollups to a comma-separated log, so the stored
log is text with occasional damage.  ``history_compaction`` turns it into the
clean typed history every dashboard figure is computed from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from periodclose import config, schemas
from periodclose.functions.time import (
    as_timestamp, in_run_window, iso_weekday, parse_date, parse_timestamp,
)
from periodclose.operators.periods import assign_current_period, current_period


def load_history_log(log: DataFrame) -> DataFrame:
    """Type the text log: one row per log row; unreadable times become null."""
    return log.select(
        parse_timestamp("snapshot_ts").alias("snapshot_ts"),
        "product_group", "channel", "status", "status_group", "premium_flag",
        parse_date("arrival_period").alias("arrival_period"), "arrival_age",
        parse_date("close_period").alias("close_period"),
        F.col("n").cast("bigint").alias("n"), F.col("avg_turnaround").cast("double").alias("avg_turnaround"))


def history_compaction(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean history, quarantine of log rows whose snapshot time is unreadable).

    Rows equal in all eleven parsed columns are kept once, so a snapshot
    appended twice, or once in each timestamp spelling, keeps one copy.
    """
    parsed = log.withColumn("_ts", parse_timestamp("snapshot_ts"))
    quarantine = parsed.where(F.col("_ts").isNull()).drop("_ts")
    typed = load_history_log(log)
    clean = typed.where(F.col("snapshot_ts").isNotNull()).distinct()
    return clean, quarantine


def slice_history(history: DataFrame, products=None, channels=None) -> DataFrame:
    """Rows with a status group whose product group and channel are selected.

    ``None`` selects every value present in the history, which is the same as
    requiring a non-null value, so no value list has to be collected.  An empty
    list selects nothing; matching is exact.
    """
    cond = F.col("status_group").isNotNull()
    for col, chosen in (("product_group", products), ("channel", channels)):
        if chosen is None:
            cond = cond & F.col(col).isNotNull()
        elif len(chosen) == 0:
            cond = F.lit(False)
        else:
            cond = cond & F.col(col).isin(list(chosen))
    return history.where(cond)


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Rows at the greatest snapshot time of the whole history, found before any
    selection.  The greatest time is a scalar subquery evaluated once."""
    newest = history.agg(F.max("snapshot_ts")).scalar()
    return history.where(F.col("snapshot_ts") == newest)


def dimension_values(history: DataFrame) -> DataFrame:
    """Distinct non-null product groups and channels: the selectable values."""
    parts = [history.where(F.col(c).isNotNull())
             .select(F.lit(c).alias("dimension"), F.col(c).alias("value"))
             for c in ("product_group", "channel")]
    return parts[0].unionByName(parts[1]).distinct()


def history_write_mode(history: DataFrame, cal: DataFrame, as_of, rule: str = "literal") -> DataFrame:
    """Whether the hourly job appends to the history or starts it afresh: one row.

    ``literal`` appends while the newest snapshot is before the day after the
    next close cutoff (strictly after ``as_of``), when there is no such cutoff
    or no history; else it overwrites.  ``period`` overwrites exactly when the
    current period at the newest snapshot and at ``as_of`` are known and differ.
    """
    if rule not in ("literal", "period"):
        raise ValueError(f"unknown rule {rule!r}")
    at = as_timestamp(as_of)
    nxt = (cal.where(F.col("close_cutoff").cast("timestamp_ntz") > at)
           .agg(F.date_add(F.min("close_cutoff"), 1).cast("timestamp_ntz")).scalar())
    one = history.agg(F.max("snapshot_ts").alias("newest_snapshot")).withColumn("next_rollover", nxt)
    if rule == "literal":
        append = (F.col("newest_snapshot").isNull() | F.col("next_rollover").isNull()
                  | (F.col("newest_snapshot") < F.col("next_rollover")))
        return one.select("newest_snapshot", "next_rollover",
                          F.when(append, "append").otherwise("overwrite").alias("mode"))
    then = assign_current_period(one, cal, "newest_snapshot", "_p_then")
    now = current_period(cal, as_of).select("current_period").scalar()
    both = then.withColumn("_p_now", now)
    over = (F.col("_p_then").isNotNull() & F.col("_p_now").isNotNull()
            & (F.col("_p_then") != F.col("_p_now")))
    return both.select("newest_snapshot", "next_rollover",
                       F.when(over, "overwrite").otherwise("append").alias("mode"))


def duplicated_snapshots(typed_log: DataFrame) -> DataFrame:
    """Snapshots holding a row that occurs more than once: their row counts."""
    rows = typed_log.where(F.col("snapshot_ts").isNotNull())
    per_row = rows.groupBy(*schemas.HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_k"))
    per_ts = per_row.groupBy("snapshot_ts").agg(
        F.sum("_k").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.max("_k").alias("_most"))
    return per_ts.where(F.col("_most") > 1).select("snapshot_ts", "rows", "distinct_rows")


def missing_snapshots(typed_log: DataFrame, first_hour: int = config.RUN_FIRST_HOUR,
                      last_hour: int = config.RUN_LAST_HOUR) -> DataFrame:
    """Expected full hours of logged working days that have no snapshot."""
    stamps = typed_log.where(F.col("snapshot_ts").isNotNull()).select("snapshot_ts").distinct()
    days = (stamps.select(F.to_date("snapshot_ts").alias("day"))
            .where(iso_weekday("day").isin(list(config.RUN_DAYS))).distinct())
    hours = F.sequence(F.lit(first_hour), F.lit(last_hour))
    expected = days.select(
        F.explode(F.transform(hours, lambda h: F.col("day").cast("timestamp_ntz")
                              + F.make_dt_interval(F.lit(0), h))).alias("snapshot_ts"))
    return expected.join(stamps, "snapshot_ts", "left_anti")


def off_hours_snapshots(typed_log: DataFrame) -> DataFrame:
    """Snapshots outside the Monday-Friday 07:00-17:59 window, with their rows and volume."""
    rows = typed_log.where(F.col("snapshot_ts").isNotNull() & ~in_run_window("snapshot_ts"))
    return rows.groupBy("snapshot_ts").agg(
        iso_weekday(F.first("snapshot_ts")).cast("int").alias("iso_weekday"),
        F.hour(F.first("snapshot_ts")).cast("int").alias("hour"),
        F.count(F.lit(1)).alias("rows"), F.sum("n").cast("bigint").alias("volume"))


def snapshot_periods(history: DataFrame, cal: DataFrame) -> DataFrame:
    """Each distinct snapshot time with its closing period (current_period then)."""
    stamps = history.select("snapshot_ts").distinct()
    return assign_current_period(stamps, cal, "snapshot_ts", "period")
