"""Rounding, time zones, recorded snapshots, ordered exports and history files, on rows made up here."""

import datetime as dt
import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from periodclose import schemas
from periodclose.config import DEFAULT_AS_OF
from periodclose.functions.numbers import percent
from periodclose.functions.time import parse_timestamp
from periodclose.operators.premiums import attach_contract
from periodclose.plans import history_jobs, snapshot_job
from periodclose.sources import storage
from periodclose.sources.tables import read_sources

HOUR = dt.datetime(2025, 11, 21, 12)


def fresh(name):
    return tempfile.mkdtemp(prefix=f"periodclose-{name}-")


def history_row(ts=HOUR, group="VAGYON", status="Kesz", n=1):
    return (ts, group, "Halozat", status, "Fuggo", "I", dt.date(2025, 11, 1), "Aktualis", None, n, 1.5)


def test_percent_keeps_ties(spark):
    rows = spark.createDataFrame([(23, 160), (49, 160), (1, 0)], "part long, whole long")
    assert [r[0] for r in rows.select(percent("part", "whole")).collect()] == [14.38, 30.62, None]


def test_time_text_ends_with_its_last_digit(spark):
    rows = spark.createDataFrame([("2025-11-17 09:00:00",), ("2025-11-17 09:00:00\n",)], "t string")
    assert [r[0] for r in rows.select(parse_timestamp("t")).collect()] == [dt.datetime(2025, 11, 17, 9), None]


def test_period_does_not_depend_on_the_machines_time_zone(data_dir):
    code = f"""
import datetime as dt
from pyspark.sql import SparkSession
from periodclose.operators.periods import current_period_value
from periodclose.sources.tables import read_one
s = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
     .config("spark.sql.session.timeZone", "UTC").getOrCreate())
print("period", current_period_value(read_one(s, {data_dir + '/sf0.001'!r}, "cutoff_calendar"), dt.datetime(2025, 11, 26, 0, 30)))
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": "Europe/Budapest", "PYTHONPATH": root},
                         capture_output=True, text=True, timeout=120)
    assert "period 2025-12-01" in out.stdout, out.stderr[-500:]


def test_an_empty_snapshot_replaces_old_rows_and_a_stopped_write_changes_nothing(spark):
    root = fresh("recorded")
    times = spark.createDataFrame([(HOUR,)], "snapshot_ts timestamp_ntz")
    snapshot_job.start_history(spark.createDataFrame([history_row(), history_row(dt.datetime(2025, 11, 21, 11))],
                                                     schemas.HISTORY), root)
    newer = spark.createDataFrame([history_row(n=5), history_row(status="Uj", n=6)], schemas.HISTORY)
    path = snapshot_job.replace_snapshots(newer, times, root)
    assert sorted(r.n for r in snapshot_job.read_history(spark, root).collect()) == [1, 5, 6]
    os.remove(f"{storage.local_path(path)}/_SUCCESS")  # as if stopped before the write committed
    assert sorted(r.n for r in snapshot_job.read_history(spark, root).collect()) == [1, 1]
    snapshot_job.replace_snapshots(newer.limit(0), times, root)
    assert [r.snapshot_ts.hour for r in snapshot_job.read_history(spark, root).collect()] == [11]


def test_backfill_commits_each_period(spark, data_dir):
    src, root = read_sources(spark, f"{data_dir}/sf0.001"), fresh("backfill")
    start, end = dt.datetime(2025, 10, 20, 16), dt.datetime(2025, 11, 21, 8)
    parts = snapshot_job.history_backfill(src, start, end)
    path = snapshot_job.replace_snapshots(*next(parts), root)  # the run stops after the first period
    first = {r[0] for r in snapshot_job.read_history(spark, root).select("snapshot_ts").distinct().collect()}
    assert len([name for name in os.listdir(storage.local_path(path)) if name.startswith("snapshot_ts=")]) == len(first) > 1
    rest = [{r.snapshot_ts for r in times.collect()} for _, times in snapshot_job.history_backfill(
        src, start, end, snapshot_job.read_history(spark, root).select("snapshot_ts").distinct())]
    assert first and rest and not first & set().union(*rest)


def test_an_hourly_run_writes_its_own_month_only(spark, data_dir):
    src, root, columns = read_sources(spark, f"{data_dir}/sf0.001"), fresh("months"), schemas.PROPOSAL_SNAPSHOTS
    old = [(dt.datetime(2025, month, 3, 9), month, None, "Halozat", None, "x") for month in (9, 10, 11)]
    snapshot_job.start_proposal_snapshots(spark.createDataFrame(old * 2, columns), root)
    for _ in range(2):
        stored = snapshot_job.record_proposal_snapshot(src, root, HOUR)
    versions = {path[-2:]: len(storage.committed_versions(spark, path)) for path in storage.subfolders(spark, root)}
    assert versions == {"09": 1, "10": 1, "11": 3}
    assert stored.where("status = 'x'").count() == 6
    now = stored.where("status != 'x' OR status IS NULL")
    assert now.count() == now.distinct().count() > 0


def test_ambiguous_proposal_gives_its_map_rows_once(spark):
    rows = spark.createDataFrame([(1, "A"), (1, "B"), (1, "C")], "proposal_id long, product_group string")
    contracts = spark.createDataFrame([(1, "x"), (1, "y"), (1, "z"), (1, "z")], "proposal_id long, contract_id string")
    good, ambiguous = attach_contract(rows, contracts)
    assert good.count() == 0
    assert sorted(map(tuple, ambiguous.collect())) == [(1, "x"), (1, "y"), (1, "z")]


def test_snapshot_export_is_ordered_by_arrival(spark, data_dir):
    snapshot = snapshot_job.snapshot_at(read_sources(spark, f"{data_dir}/sf0.001"), DEFAULT_AS_OF)
    stored = snapshot_job.export_snapshot(snapshot, fresh("export"))
    parts = stored.select(F.input_file_name().alias("file"), "arrived_at").toPandas()
    arrivals = parts.sort_values("file", kind="stable")["arrived_at"]
    assert len(arrivals) == snapshot.count() and arrivals.is_monotonic_increasing


def test_history_file_round_trip_keeps_odd_texts(spark):
    odd = ['a,b', 'say "x"', "two\nlines", "", " blanks ", "ékezet", None]
    history = spark.createDataFrame([history_row(status=s, n=i) for i, s in enumerate(odd)], schemas.HISTORY)
    path = history_jobs.export_history_csv(history, fresh("csv"))
    lines = history_jobs.read_export_lines(spark, path).collect()
    assert {int(r.DARAB): r.F_KECS for r in lines} == {i: "NA" if s is None else s for i, s in enumerate(odd)}
    root = fresh("import")
    history_jobs.import_history_csv(spark, path, f"{root}/history", f"{root}/bad")
    back = storage.read_current(spark, f"{root}/history", schemas.HISTORY).select(*schemas.HISTORY_COLUMNS)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, history.collect()))


def test_single_history_file_with_columns_in_another_order(spark):
    # Made up: a file as the dashboard keeps it, with one unreadable time.
    text = ('"DARAB","IDOPONT","F_TERMCSOP","F_CSATORNA_KAT","F_KECS","F_KECS_PG","DIJ_ERKEZETT","JUTZAR_ERK_IDOSZAK",'
            '"JUTZAR_ERK_IDOSZAK_KAT","JUTZAR_MEN_IDOSZAK","AFC_NAP_ATL"\n'
            '3,2025-11-21 12:00:00,"VAGYON","Halozat","NA","Fuggo","I",2025-11-01,"Aktualis",NA,1.5\n'
            '4,2025-11-21 12,"VAGYON","Halozat","x","Fuggo","I",2025-11-01,"Aktualis",NA,NA\n')
    root = fresh("file")
    with open(f"{root}/t_history.csv", "w", encoding="utf-8") as f:
        f.write(text)
    history_jobs.import_history_csv(spark, f"{root}/t_history.csv", f"{root}/history", f"{root}/bad")
    row, = storage.read_current(spark, f"{root}/history", schemas.HISTORY).collect()
    assert (row.n, row.status, row.snapshot_ts, row.close_period) == (3, None, HOUR, None)
    assert storage.read_current(spark, f"{root}/bad").count() == 1


def test_history_file_with_a_damaged_time(spark):
    # Made up: the text log as stored, with a truncated time and one spelled with a T.
    row = ("VAGYON", "Halozat", "Kesz, \"A\"", None, "I", "2025-11-01", "Aktualis", None, 2, None)
    log = spark.createDataFrame([(ts, *row) for ts in ("2023-01-02 10:", "2023-01-02T10:00:00", "2023-01-02 11:00:00")], schemas.CLOSING_LOG)
    root = fresh("damaged")
    path = history_jobs.export_history_csv(log, f"{root}/file")
    history_jobs.import_history_csv(spark, path, f"{root}/history", f"{root}/bad")
    stored = snapshot_job.read_history(spark, f"{root}/history").collect()
    assert sorted(r.snapshot_ts.hour for r in stored) == [10, 11] and {r.status for r in stored} == {row[2]}
    assert [r.snapshot_ts for r in storage.read_current(spark, f"{root}/bad").collect()] == ["2023-01-02 10:"]
