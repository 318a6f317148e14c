"""Turnaround, overlaps, timelines, payments, stalls and table updates against plain Python
and against full runs, on rows made up here."""

import dataclasses
import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from periodclose import schemas
from periodclose.config import DEFAULT_AS_OF
from periodclose.operators import analytics, checks, proposal_history, turnaround, workload
from periodclose.operators.snapshot import snapshot_rollup
from periodclose.plans import rollup_update, snapshot_job
from periodclose.sources import storage
from periodclose.sources.tables import insert_into_table, read_one, read_sources
from periodclose.streaming import history_stream, stall_stream

from test_streaming import split_into_files

START = dt.datetime(2025, 3, 3, 8)  # a Monday
CALENDAR = [(dt.date(2025, m, 1), dt.date(2025, m, 20), dt.date(2025, m, 25)) for m in (3, 4, 5)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def proposal(number, arrived, closed=None, group="LAKÁS", status="Függő", days=None):
    return (number, group, "U1", status, "x", arrived, closed, days)


def test_working_days_equal_a_count_day_by_day(spark):
    rng = random.Random(1)
    holidays = [dt.date(2025, 4, 21), dt.date(2025, 5, 1), dt.date(2025, 5, 3), dt.date(2025, 5, 1)]
    at = lambda: dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rng.randrange(300 * 1440))
    cases = [proposal(i, at(), at() if i % 9 else None) for i in range(400)] + [proposal(900, None, at()), proposal(901, dt.datetime(1900, 1, 1), START)]
    table = spark.createDataFrame(cases, schemas.PROPOSALS)

    def count(start, end):
        days = [min(start, end) + dt.timedelta(n + 1) for n in range(abs((end - start).days))]
        return (1 if end >= start else -1) * sum(d.isoweekday() < 6 and d not in holidays for d in days)

    for row in turnaround.working_day_turnaround(table, DEFAULT_AS_OF, holidays=holidays).collect():
        end = row.closed_at or DEFAULT_AS_OF
        assert row.working_days == (None if row.arrived_at is None else count(row.arrived_at.date(), end.date()))


def test_a_caller_can_bring_another_turnaround(spark):
    table = spark.createDataFrame([proposal(1, START, START + dt.timedelta(hours=36), days=9.0)], schemas.PROPOSALS)
    hours = lambda start, end: F.timestamp_diff("HOUR", start, end)
    assert turnaround.attach_turnaround(table, DEFAULT_AS_OF, formula=hours).first().turnaround_days == 36.0
    with_days = turnaround.attach_turnaround(table, DEFAULT_AS_OF)
    assert with_days.schema == table.schema and with_days.first().turnaround_days == 1.0


def test_inserts_match_columns_by_name_and_can_empty_first(spark):
    root = tempfile.mkdtemp(prefix="named-")
    spark.createDataFrame([("c1", "A", 1)], "contract_id string, product_group string, proposal_id long") \
        .write.option("path", f"{root}/t").saveAsTable("inserts_by_name")
    new = spark.createDataFrame([(2, "B"), (3, None)], "proposal_id int, product_group string")
    insert_into_table(new, "inserts_by_name")
    assert rows(spark.table("inserts_by_name")) == sorted([("c1", "A", 1), (None, "B", 2), (None, None, 3)], key=repr)
    insert_into_table(new, "inserts_by_name", empty_first=True)
    assert rows(spark.table("inserts_by_name")) == sorted([(None, "B", 2), (None, None, 3)], key=repr)
    with pytest.raises(ValueError, match="extra"):
        insert_into_table(new.withColumn("extra", F.lit(1)), "inserts_by_name")
    spark.sql("DROP TABLE inserts_by_name")


def test_overlaps_of_a_large_contract_equal_brute_force(spark):
    rng = random.Random(2)
    at = lambda: START + dt.timedelta(hours=rng.randrange(0, 5000, 10))
    spans = [(i % 90, at(), at() if i % 5 else None) for i in range(150)]
    contracts = [(i, "fleet" if i % 3 else "other") for i in range(90)] + [(1, "other"), (2, None), (3, "alone")]
    got = workload.concurrent_proposals(spark.createDataFrame([proposal(*s) for s in spans * 2], schemas.PROPOSALS),
                                        spark.createDataFrame(contracts * 2, schemas.PROPOSAL_CONTRACTS))
    late, want = dt.datetime.max, set()
    for a, start, end in spans:
        for b, other_start, other_end in spans:
            begin, finish = max(start, other_start), min(end or late, other_end or late)
            if a < b and begin < finish:
                want |= {(c, a, b, begin, None if finish == late else finish)
                         for i, c in contracts if i == a and c and (b, c) in contracts}
    assert rows(got) == sorted(want, key=repr) and len(want) > 500


def test_timeline_never_falls_below_zero_and_ends_with_the_open_ones(spark):
    rng = random.Random(3)
    at = lambda: START + dt.timedelta(hours=rng.randrange(500))
    table = spark.createDataFrame([proposal(i, at(), at() if i % 4 else None) for i in range(300)], schemas.PROPOSALS)
    got = workload.open_proposals_timeline(table).orderBy("at").collect()
    total = 0
    for row in got:
        total += row.arrived - row.closed
        assert row.open == total >= 0
    assert total == table.where("closed_at IS NULL").count()
    assert workload.open_proposals_timeline(table.limit(0)).count() == 0


def test_status_at_ties_and_before_the_first_snapshot(spark):
    hour = lambda n: START + dt.timedelta(hours=n)
    stays = spark.createDataFrame([(1, "A", "x", hour(2)), (1, None, None, hour(5))],
                                  "proposal_id long, status_group string, status string, valid_from timestamp_ntz")
    events = spark.createDataFrame([(1, hour(n)) for n in (1, 2, 4, 5, 99)] + [(2, hour(3))], "proposal_id long, booked_at timestamp_ntz")
    got = {(r.proposal_id, r.booked_at): (r.status_since, r.status_group) for r in proposal_history.status_at(events, stays).collect()}
    assert got == {(1, hour(1)): (None, None), (1, hour(2)): (hour(2), "A"), (1, hour(4)): (hour(2), "A"),
                   (1, hour(5)): (hour(5), None), (1, hour(99)): (hour(5), None), (2, hour(3)): (None, None)}


def test_candidates_are_all_ids_one_edit_apart(spark):
    rng = random.Random(4)
    make = lambda: "".join(rng.choice("01é ") for _ in range(rng.randrange(6)))
    orphans, known = {make() for _ in range(200)}, {make() for _ in range(200)}

    def edits(text):
        signs = set("01é ")
        cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in signs}
                | {a + c + b for a, b in cuts for c in signs}) - {text}

    want = {(o, k, len(edits(o) & known)) for o in orphans for k in edits(o) & known}
    got = checks.orphan_payment_candidates(spark.createDataFrame([(o,) for o in orphans], "contract_id string"),
                                           spark.createDataFrame([(1, k) for k in [*known, None]], schemas.PROPOSAL_CONTRACTS))
    assert rows(got) == sorted(want, key=repr) and len(want) > 300


def test_stalls_as_a_stream_survive_restarts_and_late_snapshots(spark):
    day = lambda n: START + dt.timedelta(days=n)
    row = lambda n, number, group="Folyamatban": (day(n), number, "A", "Direkt", group, "x")
    files = [[row(n, 1) for n in (0, 3, 8)] + [row(n, 2, "Feldolgozott") for n in (0, 9)] + [row(0, 3, None), row(7, 3, None)],
             [row(5, 1, "Feldolgozott"), row(9, 1), row(20, 1), row(20, 1)],  # the late one splits the first stall
             [row(8, 3, None), row(3, 4), row(3, 4, "Fuggo"), row(30, 4)]]
    stage, out = tempfile.mkdtemp(prefix="stalls-"), tempfile.mkdtemp(prefix="stall-table-")
    for i, content in enumerate(files):
        spark.createDataFrame(content, schemas.PROPOSAL_SNAPSHOTS).coalesce(1).write.parquet(f"{stage}/s-{i}.parquet")
        stall_stream.start_stall_stream(spark, f"{stage}/s-*", f"{out}/t", f"{out}/c").awaitTermination()
        if i == 0:
            assert (1, "Folyamatban", "x", day(0), day(8)) in rows(storage.read_current(spark, f"{out}/t"))
    got = rows(storage.read_current(spark, f"{out}/t"))
    assert got == sorted([(1, "Folyamatban", "x", day(8), day(20)), (3, None, "x", day(0), day(7))], key=repr)


def test_updated_rollup_equals_a_full_one_after_random_changes(spark, data_dir):
    src, root = read_sources(spark, os.path.join(data_dir, "sf0.001")), tempfile.mkdtemp(prefix="rollup-")
    before, rng = src.proposals, random.Random(5)
    rollup_update.store_rollup(src, DEFAULT_AS_OF, f"{root}/0")
    members = before.where("arrived_at > TIMESTAMP_NTZ '2025-09-01'")
    for turn in (1, 2):
        chance = F.pmod(F.xxhash64("proposal_id", F.lit(rng.random())), F.lit(6))
        after = before.where(chance != 0).withColumns({
            "turnaround_days": F.when(chance == 1, F.lit(None)).otherwise(F.coalesce("turnaround_days", F.lit(0.1))),
            "closed_at": F.when(chance != 2, F.col("closed_at")), "status_group": F.when(chance != 3, F.col("status_group"))}) \
            .unionByName(members.where(chance == 4).withColumn("proposal_id", F.col("proposal_id") + 10 ** 9 * turn))
        after = storage.materialize(after)
        changed, now = rollup_update.changed_proposals(before, after), dataclasses.replace(src, proposals=after)
        for _ in range(2):  # the same changes twice
            rollup_update.update_rollup(now, before, changed, DEFAULT_AS_OF, f"{root}/{turn - 1}", f"{root}/{turn}")
        near = lambda df: rows(df.withColumn("avg_turnaround", F.round("avg_turnaround", 6)))
        got = near(rollup_update.read_rollup(spark, f"{root}/{turn}"))
        assert got == near(snapshot_rollup(snapshot_job.snapshot_at(now, DEFAULT_AS_OF))) and got
        before = after


def test_volume_stream_goes_on_after_a_stop(spark, data_dir):
    log = read_one(spark, f"{data_dir}/odd", "closing_log")
    stage, out = tempfile.mkdtemp(prefix="volume-"), tempfile.mkdtemp(prefix="series-")
    first = log.limit(200)
    for part in (first, log.subtract(first).unionByName(log.limit(20))):  # some lines come again
        split_into_files(spark, part, stage, f"closing_log-{len(os.listdir(stage))}", 2)
        history_stream.start_volume_series(spark, f"{stage}/closing_log*", f"{out}/s", f"{out}/c").awaitTermination()
    whole = tempfile.mkdtemp(prefix="series-")
    history_stream.start_volume_series(spark, f"{data_dir}/odd/closing_log*.parquet", f"{whole}/s", f"{whole}/c").awaitTermination()
    assert rows(storage.read_current(spark, f"{out}/s")) == rows(storage.read_current(spark, f"{whole}/s"))


def test_arrivals_backlog_and_premiums_of_a_few_proposals(spark):
    day = lambda month, n: dt.datetime(2025, month, n, 9)
    table = spark.createDataFrame([
        proposal(1, day(3, 20), day(3, 25), status="Feldolgozott"), proposal(1, day(3, 20), day(3, 25), status="Feldolgozott"),
        proposal(2, day(3, 1), day(3, 26), status="Feldolgozott"), proposal(3, day(3, 21)), proposal(4, day(5, 21))], schemas.PROPOSALS)
    calendar = spark.createDataFrame(CALENDAR, schemas.CALENDAR)
    assert rows(analytics.period_arrivals(table, calendar)) == [
        (dt.date(2025, 3, 1), "LAKAS", 2, 2, 0, 1), (dt.date(2025, 4, 1), "LAKAS", 1, 0, 1, 0)]

    none = (None,) * 2
    member = lambda number, status, arrived, booked=None: (
        START, number, "LAKAS", "Halozat", status, "x", None, arrived, None, *none, None, None, booked)
    snapshot = spark.createDataFrame([
        member(1, "Feldolgozott", day(3, 1)), member(2, "Feldolgozott", day(3, 1), day(3, 2)), member(3, None, day(3, 1)),
        member(4, "Fuggo", day(3, 3)), member(5, "Fuggo", day(3, 2)), member(6, "Fuggo", day(2, 1))], schemas.SNAPSHOT)
    assert [r.proposal_id for r in analytics.closed_without_premium(snapshot).collect()] == [1]
    assert rows(analytics.backlog_aging(snapshot, day(3, 10))) == sorted([
        (None, "8-30", 1, day(3, 1)), ("Fuggo", "0-7", 1, day(3, 3)), ("Fuggo", "8-30", 1, day(3, 2)), ("Fuggo", "31-60", 1, day(2, 1))], key=repr)

    paid = spark.createDataFrame([(1, "life", day(3, 22)), (2, "life", day(2, 28)), (3, "nonlife", None)],
                                 "proposal_id long, route string, booked_at timestamp_ntz")
    cohort = spark.createDataFrame([(n, "LAKAS") for n in (1, 2, 3)], "proposal_id long, product_group string")
    assert rows(analytics.premium_coverage(cohort, paid, table, calendar)) == [
        (*key, 2, 2, 1.0) if key[1].month == 3 else (*key, 1, 0, 0.0) for key in (("LAKAS", dt.date(2025, 3, 1)), ("LAKAS", dt.date(2025, 4, 1)))]
    assert rows(analytics.premium_lag_by_route(analytics.premium_lags(paid, table))) == [("life", 2, 0.5, -1.0, 2.0, 1)]
