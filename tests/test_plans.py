"""Plan checks: the end-to-end jobs stay inside the JVM, never build a Cartesian
product, and push the lookback bound into the Parquet scan."""

import contextlib
import io

import pytest

from periodclose.config import DEFAULT_AS_OF
from periodclose.plans import catalog
from periodclose.plans.contract_extract import contract_status
from periodclose.plans.rollup_update import changed_proposals
from periodclose.sources.tables import read_sources

JOBS = ["first_premium_refresh", "period_snapshot", "snapshot_rollup", "closing_report",
        "contract_status", "first_premium_by_contract"]
BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
          "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian_operators(spark, data_dir, name):
    text = plan_text(getattr(catalog, name)(spark, f"{data_dir}/sf0.001"))
    for op in BANNED:
        assert op not in text, op


def test_lookback_bound_reaches_the_scan(spark, data_dir):
    df = catalog.snapshot_lookback(spark, f"{data_dir}/sf0.001")
    scans = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]
    assert any("GreaterThanOrEqual(arrived_at," in s for s in scans), scans


def test_period_lookup_is_a_broadcast_join(spark, data_dir):
    text = plan_text(catalog.proposal_periods(spark, f"{data_dir}/sf0.001"))
    assert text.count("BroadcastHashJoin") >= 2


def scans_of(df, table):
    """Parquet scans of ``table`` in the formatted plan, subqueries included."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return sum(1 for line in buf.getvalue().splitlines()
               if line.startswith("Location:") and f"/{table}.parquet" in line)


def test_rollup_scans_no_more_than_its_snapshot(spark, data_dir):
    """Arrival age is added after grouping: no subquery scans the proposals again."""
    tables = f"{data_dir}/sf0.001"
    snapshot = catalog.period_snapshot(spark, tables)
    rollup = catalog.snapshot_rollup(spark, tables)
    assert scans_of(rollup, "proposals") == scans_of(snapshot, "proposals")


def test_contract_extract_aggregates_the_ledger_once(spark, data_dir):
    extract, _ = contract_status(read_sources(spark, f"{data_dir}/sf0.001"), DEFAULT_AS_OF)
    assert scans_of(extract, "nonlife_ledger") == 1


def test_sql_period_functions_plan_as_hash_joins(spark, data_dir):
    text = plan_text(catalog.proposal_periods_sql(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert text.count("BroadcastHashJoin") >= 2


@pytest.mark.parametrize("name, calendar_joins", [
    ("premium_lag_by_route", 0), ("premium_lag_quantiles", 0), ("premium_coverage", 1), ("commission_basis", 2)])
def test_only_the_calendar_is_broadcast(spark, data_dir, name, calendar_joins):
    """Proposals, contracts and payments grow: no task may hold one of them whole."""
    text = plan_text(getattr(catalog, name)(spark, f"{data_dir}/sf0.001"))
    assert text.count("BroadcastHashJoin") == calendar_joins


def test_changed_rows_are_grouped_once(spark, data_dir):
    proposals = read_sources(spark, f"{data_dir}/sf0.001").proposals
    text = plan_text(changed_proposals(proposals, proposals))
    assert text.count("HashAggregate") == 4  # rows, then ids, each in two steps
