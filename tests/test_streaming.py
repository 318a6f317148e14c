"""Streaming jobs: after all input is consumed they equal the batch jobs, and a
restart from the checkpoint neither loses nor repeats rows."""

import os
import tempfile

from periodclose.config import DEFAULT_AS_OF
from periodclose.operators.history import history_compaction
from periodclose.plans import first_premium as fp_job
from periodclose.sources import storage
from periodclose.sources.tables import read_one, read_sources
from periodclose.streaming import history_stream, premium_stream


def split_into_files(spark, df, folder, prefix, parts):
    """Write ``df`` as ``parts`` files in stored order, returning their paths."""
    n = df.count()
    rows = df.collect()
    paths = []
    step = max(n // parts, 1)
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step] if i < parts - 1 else rows[i * step:]
        path = os.path.join(folder, f"{prefix}-{i:03d}.parquet")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_history_ingest_resumes_and_dedupes(spark, data_dir):
    log = read_one(spark, f"{data_dir}/odd", "closing_log")
    stage, out = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="ingest-")
    split_into_files(spark, log.limit(300), stage, "closing_log", 2)
    args = (spark, f"{stage}/closing_log*", f"{out}/h", f"{out}/q", f"{out}/ck")
    for q in history_stream.start_history_ingest(*args):
        q.awaitTermination()
    split_into_files(spark, log.subtract(log.limit(300)).unionByName(log.limit(20)), stage, "closing_log-b", 2)
    for q in history_stream.start_history_ingest(*args):  # restart from the checkpoint
        q.awaitTermination()
    got = sorted(map(tuple, history_stream.read_ingested_history(spark, f"{out}/h").collect()),
                 key=repr)
    want = sorted(map(tuple, history_compaction(log)[0].collect()), key=repr)
    assert got == want


def test_a_batch_writes_one_file_per_snapshot(spark, data_dir):
    log = read_one(spark, f"{data_dir}/sf0.001", "closing_log")
    stage, out = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="ingest-")
    split_into_files(spark, log, stage, "closing_log", 2)
    for q in history_stream.start_history_ingest(spark, f"{stage}/closing_log*", f"{out}/h", f"{out}/q", f"{out}/ck"):
        q.awaitTermination()
    history = history_stream.read_ingested_history(spark, f"{out}/h")
    assert len(history.inputFiles()) == history.select("snapshot_ts").distinct().count()


def test_first_premium_stream_equals_refresh(spark, data_dir):
    """Several micro-batches, a restart with more files,
    repeated rows: the maintained table equals a full rebuild."""
    src = read_sources(spark, f"{data_dir}/sf0.001")
    stage, root = tempfile.mkdtemp(prefix="pay-"), tempfile.mkdtemp(prefix="fps-")
    split_into_files(spark, src.nonlife_ledger, stage, "ledger", 3)
    split_into_files(spark, src.life_receipts, stage, "receipts", 2)
    split_into_files(spark, src.life_allocations, stage, "allocations", 2)
    paths = (f"{stage}/ledger*", f"{stage}/receipts*", f"{stage}/allocations*")
    q = premium_stream.start_first_premium_stream(src, DEFAULT_AS_OF, *paths, root,
                                                  max_files_per_trigger=1)
    q.awaitTermination()
    assert len(q.recentProgress) > 1
    split_into_files(spark, src.nonlife_ledger.limit(50), stage, "ledger-again", 1)  # repeated rows
    split_into_files(spark, src.life_receipts.limit(30), stage, "receipts-again", 1)
    q = premium_stream.start_first_premium_stream(src, DEFAULT_AS_OF, *paths, root,
                                                  max_files_per_trigger=1)
    q.awaitTermination()
    got = sorted(map(tuple, premium_stream.read_first_premium(spark, root).collect()), key=repr)
    full = tempfile.mkdtemp(prefix="fp-")
    fp_job.refresh_first_premium(src, DEFAULT_AS_OF, full)
    want = sorted(map(tuple, fp_job.published(storage.read_current(spark, full)).collect()), key=repr)
    assert got == want
