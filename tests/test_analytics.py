"""Queries without a SQL statement of their result: approximate figures
against exact ones computed here, the report's long form against its parts,
and the source ingest as a round trip."""

import datetime as dt
import math
import random
import tempfile

from periodclose import schemas
from periodclose.operators.analytics import (
    paying_contracts_approx, premium_lag_quantiles, turnaround_quantiles,
)
from periodclose.operators.history import history_compaction
from periodclose.operators.metrics import closing_report
from periodclose.plans.ingest import ingest_sources
from periodclose.sources import storage
from periodclose.sources.tables import SOURCE_TABLES, read_one


def within_rank(value, values, p, accuracy=10_000):
    """``value`` is a sample whose rank is within the approximation's bound of
    the exact p-quantile rank (the smallest value with at least p of the data
    at or below it)."""
    xs = sorted(values)
    n = len(xs)
    target = max(math.ceil(p * n) - 1, 0)
    slack = n // accuracy + 1
    lo, hi = max(target - slack, 0), min(target + slack, n - 1)
    return value in xs[lo:hi + 1]


def test_quantiles_match_exact_ranks(spark):
    rnd = random.Random(3)
    rows = []
    for g in ("A", "B", "C"):
        for _ in range(rnd.randint(1, 400)):
            v = None if rnd.random() < 0.1 else float(rnd.choice([rnd.randint(0, 60), 5]))  # ties
            rows.append((g, "Direkt", v))
    rows.append(("D", "Direkt", None))  # a group with no values
    snap = spark.createDataFrame(rows, "product_group string, channel string, turnaround_days double")
    got = {r.product_group: r for r in turnaround_quantiles(snap).collect()}
    for g in ("A", "B", "C"):
        vals = [v for pg, _, v in rows if pg == g and v is not None]
        assert got[g].n_values == len(vals)
        assert within_rank(got[g].p50, vals, 0.5) and within_rank(got[g].p90, vals, 0.9)
    assert got["D"].n_values == 0 and got["D"].p50 is None

    lags = [("life" if i % 3 else "nonlife", float(rnd.randint(-5, 90))) for i in range(500)]
    lq = {r.route: r for r in premium_lag_quantiles(
        spark.createDataFrame(lags, "route string, lag_days double")).collect()}
    for route in ("life", "nonlife"):
        vals = [v for r, v in lags if r == route]
        assert lq[route].n == len(vals)
        assert within_rank(lq[route].p50, vals, 0.5) and within_rank(lq[route].p90, vals, 0.9)


def test_paying_contracts_against_exact_counts(spark, data_dir):
    ledger = read_one(spark, f"{data_dir}/odd", "nonlife_ledger")
    got = {r.month: r for r in paying_contracts_approx(ledger).collect()}
    exact = {}
    for r in ledger.select("paid_at", "ledger_id", "contract_id").collect():
        m = None if r.paid_at is None else dt.date(r.paid_at.year, r.paid_at.month, 1)
        ids, contracts = exact.setdefault(m, (set(), set()))
        ids.add(r.ledger_id)
        if r.contract_id is not None:
            contracts.add(r.contract_id)
    assert set(got) == set(exact)
    for m, (ids, contracts) in exact.items():
        assert got[m].entries == len(ids)
        assert abs(got[m].contracts - len(contracts)) <= max(0.05 * len(contracts), 1)


def test_report_long_form_holds_every_figure(spark, data_dir):
    history = history_compaction(read_one(spark, f"{data_dir}/sf0.01", "closing_log"))[0]
    report = closing_report(history)
    rows = report.as_rows().collect()
    by_metric = {}
    for r in rows:
        by_metric.setdefault(r.metric, []).append(r)
    assert by_metric["total_volume"][0].value == report.total_volume.first().volume
    assert by_metric["finished_rate"][0].value == report.finished_rate.first().rate
    assert by_metric["last_refresh"][0].snapshot_ts == report.last_refresh.first().refreshed_at
    for name, df in (("status_breakdown", report.status_breakdown),
                     ("pending_breakdown", report.pending_breakdown),
                     ("volume_series", report.volume_series), ("burn_rate", report.burn_rate)):
        assert len(by_metric.get(name, [])) == df.count()
    total = sum(r.value for r in by_metric["status_breakdown"])
    assert total == by_metric["total_volume"][0].value


def test_ingest_round_trips_every_source(spark, data_dir):
    target = tempfile.mkdtemp(prefix="periodclose-ingest-")
    summary = {r.table: r for r in ingest_sources(spark, f"{data_dir}/odd", target).collect()}
    assert sorted(summary) == sorted(SOURCE_TABLES)
    for name in SOURCE_TABLES:
        source = read_one(spark, f"{data_dir}/odd", name)
        stored = storage.read_current(spark, f"{target}/{name}", schemas.SOURCES[name])
        assert summary[name].rows == source.count()
        assert source.exceptAll(stored).count() == 0 and stored.exceptAll(source).count() == 0
