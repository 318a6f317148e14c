"""Stored-table jobs: reruns, replacement, resume and the CSV export."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from periodclose.config import DEFAULT_AS_OF, HISTORY_CSV_HEADERS
from periodclose.operators.history import history_compaction
from periodclose.plans import first_premium as fp_job
from periodclose.plans import history_jobs, snapshot_job
from periodclose.sources import storage
from periodclose.sources.tables import read_one, read_sources


def fresh(name):
    return tempfile.mkdtemp(prefix=f"periodclose-{name}-")


def test_record_snapshot_twice_keeps_one_copy(spark, data_dir):
    src = read_sources(spark, f"{data_dir}/sf0.001")
    root = fresh("history")
    first = snapshot_job.record_snapshot(src, root, DEFAULT_AS_OF)
    n = first.count()
    assert n > 0
    snapshot_job.record_snapshot(src, root, DEFAULT_AS_OF)
    stored = snapshot_job.read_history(spark, root)
    assert stored.count() == n
    assert stored.agg(F.sum("n")).first()[0] == snapshot_job.snapshot_at(src, DEFAULT_AS_OF).count()


def rounded(df):
    """Rows as comparable text, means to 9 decimals (their summation order varies)."""
    return sorted(repr(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
                  for r in df.collect())


def test_record_snapshot_from_published_first_premium(spark, data_dir):
    """The hourly run joining the daily table gives the rows of the inline computation."""
    src = read_sources(spark, f"{data_dir}/sf0.01")
    fp_root = fresh("first-premium")
    inline = snapshot_job.record_snapshot(src, fresh("history"), DEFAULT_AS_OF)
    # Before the first publication the job falls back to the inline computation.
    before = snapshot_job.rollup_at(src, DEFAULT_AS_OF, fp_root)
    assert rounded(before) == rounded(inline)
    fp_job.refresh_first_premium(src, DEFAULT_AS_OF, fp_root)
    stored = snapshot_job.record_snapshot(src, fresh("history"), DEFAULT_AS_OF,
                                          first_premium_root=fp_root)
    assert rounded(stored) == rounded(inline)


def test_record_snapshot_outside_business_hours_stores_nothing(spark, data_dir):
    src = read_sources(spark, f"{data_dir}/sf0.001")
    root = fresh("history")
    saturday = dt.datetime(2025, 11, 22, 10, 0)
    assert snapshot_job.record_snapshot(src, root, saturday).count() == 0
    assert snapshot_job.read_history(spark, root) is None


def test_backfill_resumes_from_missing_snapshots(spark, data_dir):
    src = read_sources(spark, f"{data_dir}/sf0.001")
    root = fresh("backfill")
    start, end = dt.datetime(2025, 11, 20, 16, 0), dt.datetime(2025, 11, 21, 8, 0)
    first_part = snapshot_job.write_backfill(src, root, start, dt.datetime(2025, 11, 20, 17, 0))
    assert first_part.select("snapshot_ts").distinct().count() == 2
    out = snapshot_job.write_backfill(src, root, start, end)
    stamps = sorted(r[0] for r in out.select("snapshot_ts").distinct().collect())
    assert stamps == [dt.datetime(2025, 11, 20, 16), dt.datetime(2025, 11, 20, 17),
                      dt.datetime(2025, 11, 21, 7), dt.datetime(2025, 11, 21, 8)]
    direct = snapshot_job.rollup_at(src, dt.datetime(2025, 11, 21, 8))
    at8 = out.where(F.col("snapshot_ts") == dt.datetime(2025, 11, 21, 8))
    assert sorted(map(tuple, at8.collect())) == sorted(map(tuple, direct.collect()))


def test_refresh_publishes_a_new_version_and_rerun_is_stable(spark, data_dir):
    src = read_sources(spark, f"{data_dir}/sf0.001")
    root = fresh("first-premium")
    fp_job.refresh_first_premium(src, DEFAULT_AS_OF, root)
    a = sorted(map(tuple, fp_job.published(storage.read_current(spark, root)).collect()))
    fp_job.refresh_first_premium(src, DEFAULT_AS_OF, root)
    b = sorted(map(tuple, fp_job.published(storage.read_current(spark, root)).collect()))
    assert a == b and len(storage.committed_versions(spark, root)) == 2


def test_upsert_twice_equals_full_refresh(spark, data_dir):
    src = read_sources(spark, f"{data_dir}/sf0.001")
    # A made-up receipt without a payment date but with an early receipt
    # date, applied to the life cohort proposal of the latest eligible booking.
    alloc = (src.life_allocations.where("entity_type = 'Premium' AND allocation_status = 'normal' "
                                        "AND country = 'HU' AND currency = 'HUF'")
             .orderBy(F.col("booked_at").desc_nulls_last(), "allocation_id").first())
    rid = src.life_receipts.agg(F.max("receipt_id")).first()[0] + 1
    aid = src.life_allocations.agg(F.max("allocation_id")).first()[0] + 1
    receipts = src.life_receipts.unionByName(spark.createDataFrame(
        [(rid, "x", "propprem", "x", None, dt.datetime(2024, 1, 2), None)], src.life_receipts.schema))
    allocations = src.life_allocations.unionByName(spark.createDataFrame(
        [(aid, alloc.proposal_id, rid, None, "Premium", "normal", "HU", "HUF")],
        src.life_allocations.schema))
    src = src.__class__(src.proposals, src.calendar, src.proposal_contracts, src.nonlife_ledger,
                        receipts, allocations)
    cut = F.lit(dt.datetime(2025, 9, 1)).cast("timestamp_ntz")
    is_new = F.col("booked_at").isNull() | (F.col("booked_at") >= cut)
    rec_new = F.col("paid_at").isNull() | (F.col("paid_at") >= cut)
    earlier = src.__class__(src.proposals, src.calendar, src.proposal_contracts,
                            src.nonlife_ledger.where(~is_new), src.life_receipts.where(~rec_new),
                            src.life_allocations.where(~is_new))
    root, full = fresh("upsert"), fresh("full")
    fp_job.refresh_first_premium(earlier, DEFAULT_AS_OF, root)
    for _ in range(2):  # the same batch applied twice
        fp_job.upsert_first_premium(src, DEFAULT_AS_OF, root, src.nonlife_ledger.where(is_new),
                                    src.life_allocations.where(is_new), src.life_receipts.where(rec_new))
    fp_job.refresh_first_premium(src, DEFAULT_AS_OF, full)
    got = sorted(map(tuple, fp_job.published(storage.read_current(spark, root)).collect()), key=repr)
    want = sorted(map(tuple, fp_job.published(storage.read_current(spark, full)).collect()), key=repr)
    assert got == want
    assert dt.datetime(2024, 1, 2) in [r[3] for r in want if r[0] == alloc.proposal_id]


def test_csv_export_has_one_header_and_round_trips(spark, data_dir):
    clean, _ = history_compaction(read_one(spark, f"{data_dir}/sf0.001", "closing_log"))
    root = fresh("csv")
    path = history_jobs.export_history_csv(clean, root)
    local = storage.local_path(path)
    files = sorted(f for f in os.listdir(local) if not f.startswith((".", "_")))
    assert files[0] == history_jobs.HEADER_FILE
    text = "".join(open(os.path.join(local, f), encoding="utf-8").read() for f in files)
    lines = text.splitlines()
    assert lines[0] == ",".join(h for h, _ in HISTORY_CSV_HEADERS)
    assert sum(1 for line in lines if line.startswith("IDOPONT")) == 1
    assert len(lines) - 1 == clean.count()
    back = history_jobs.read_export_lines(spark, path)
    assert back.count() == clean.count()
    assert back.where(F.col("JUTZAR_MEN_IDOSZAK") == "NA").count() == clean.where(
        F.col("close_period").isNull()).count()
