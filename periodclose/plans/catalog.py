"""Every closing query as a function of a session and the folder of source tables.

Each function reads ``<tables_dir>/<table>.parquet`` with declared schemas and
returns the query's DataFrame at the default parameters.  Jobs that store
tables write them under a fresh folder of the session's checkpoint folder
and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from periodclose import config
from periodclose.operators import (
    analytics, checks, closing, history, metrics, premiums, proposal_history, proposals, turnaround, workload,
)
from periodclose.operators.periods import current_period_value, proposal_periods as _periods
from periodclose.operators import periods as _p
from periodclose.operators.snapshot import add_arrival_age, snapshot_members, snapshot_rollup as _rollup
from periodclose.plans import contract_extract, first_premium as fp_job, history_jobs, snapshot_job
from periodclose.sources import storage
from periodclose.sources.tables import read_one, read_sources

AS_OF = config.DEFAULT_AS_OF
BACKFILL_START = dt.datetime(2025, 11, 17, 7, 0, 0)
BACKFILL_END = dt.datetime(2025, 11, 21, 17, 0, 0)
CHANGES_START = dt.datetime(2025, 11, 14, 17, 0, 0)
CHANGES_END = dt.datetime(2025, 11, 21, 17, 0, 0)
PACE_START, PACE_END = dt.date(2025, 1, 1), dt.date(2025, 11, 21)


def _clean_history(spark, tables_dir) -> DataFrame:
    return history.history_compaction(read_one(spark, tables_dir, "closing_log"))[0]


def _typed_log(spark, tables_dir) -> DataFrame:
    return history.load_history_log(read_one(spark, tables_dir, "closing_log"))


def _cur(spark, tables_dir, as_of=AS_OF):
    return current_period_value(read_one(spark, tables_dir, "cutoff_calendar"), as_of)


def _routing(spark, tables_dir, as_of=AS_OF):
    src = read_sources(spark, tables_dir)
    return src, fp_job.cohort_routing(src, current_period_value(src.calendar, as_of))


def _first_premium(spark, tables_dir, as_of=AS_OF, with_route=False):
    src = read_sources(spark, tables_dir)
    cur = current_period_value(src.calendar, as_of)
    fp, _ = premiums.first_premium(src.proposals, src.proposal_contracts, src.nonlife_ledger,
                                   src.life_allocations, src.life_receipts, cur,
                                   with_route=with_route)
    return src, fp


# --- periods and proposals -------------------------------------------------

def current_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _p.current_period(read_one(spark, tables_dir, "cutoff_calendar"), AS_OF)


def proposal_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _periods(read_one(spark, tables_dir, "proposals"),
                    read_one(spark, tables_dir, "cutoff_calendar"))


def proposal_periods_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """proposal_periods written in SQL with the registered period functions."""
    _p.register_period_functions(spark, read_one(spark, tables_dir, "cutoff_calendar"))
    return spark.sql("""SELECT proposal_id, arrived_at, closed_at,
        arrival_period_of(arrived_at) AS arrival_period, close_period_of(closed_at) AS close_period
        FROM (SELECT DISTINCT proposal_id, arrived_at, closed_at FROM {proposals})""",
                     proposals=read_one(spark, tables_dir, "proposals"))


def ascii_fold_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proposals.ascii_fold_values(read_one(spark, tables_dir, "proposals"))


def normalize_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proposals.normalize_proposals(read_one(spark, tables_dir, "proposals"))


def channel_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proposals.channel_categories(read_one(spark, tables_dir, "proposals"))


def snapshot_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proposals.snapshot_lookback(read_one(spark, tables_dir, "proposals"),
                                       _cur(spark, tables_dir))


def proposals_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proposals.proposals_since(read_one(spark, tables_dir, "proposals"))


def period_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.period_arrivals(read_one(spark, tables_dir, "proposals"),
                                     read_one(spark, tables_dir, "cutoff_calendar"))


def working_day_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnaround.working_day_turnaround(read_one(spark, tables_dir, "proposals"), AS_OF)


def open_proposals_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.open_proposals_timeline(read_one(spark, tables_dir, "proposals"))


def concurrent_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.concurrent_proposals(read_one(spark, tables_dir, "proposals"),
                                         read_one(spark, tables_dir, "proposal_contracts"))


# --- first premium ---------------------------------------------------------

def premium_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return premiums.premium_cohort(read_one(spark, tables_dir, "proposals"), _cur(spark, tables_dir))


def cohort_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cohort = premium_cohort(spark, tables_dir)
    good, ambiguous = premiums.cohort_contracts(cohort, read_one(spark, tables_dir, "proposal_contracts"))
    storage.write_version(ambiguous, f"{storage.run_folder(spark, 'cohort_contracts')}/quarantine")
    return good.select("proposal_id", "product_group", "contract_id")


def product_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, routing = _routing(spark, tables_dir)
    return routing.select("proposal_id", "product_group", "contract_id", "route")


def eligible_life_allocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return premiums.eligible_life_allocations(read_one(spark, tables_dir, "life_allocations"),
                                              read_one(spark, tables_dir, "life_receipts"))


def distinct_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return premiums.distinct_receipts(read_one(spark, tables_dir, "life_receipts"))


def first_nonlife_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, routing = _routing(spark, tables_dir)
    return premiums.first_nonlife_premium(routing, src.nonlife_ledger)


def first_life_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, routing = _routing(spark, tables_dir)
    return premiums.first_life_premium(routing, src.life_allocations, src.life_receipts)


def first_premium_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = read_sources(spark, tables_dir)
    root = storage.run_folder(spark, "first_premium")
    fp_job.refresh_first_premium(src, AS_OF, f"{root}/table", f"{root}/quarantine")
    return fp_job.published(storage.read_current(spark, f"{root}/table"))


def first_premium_by_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = read_sources(spark, tables_dir)
    scope, _ = contract_extract.contract_scope(src, AS_OF)
    return contract_extract.first_premium_by_contract(scope, src)


def contract_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = read_sources(spark, tables_dir)
    root = storage.run_folder(spark, "contract_status")
    contract_extract.write_contract_status(src, AS_OF, f"{root}/table", f"{root}/quarantine")
    return storage.read_current(spark, f"{root}/table")


def premium_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, fp = _first_premium(spark, tables_dir)
    cohort = premiums.premium_cohort(src.proposals, current_period_value(src.calendar, AS_OF))
    return analytics.premium_coverage(cohort, fp, src.proposals, src.calendar)


def _lags(spark, tables_dir):
    src, routing = _routing(spark, tables_dir)
    nonlife = premiums.first_nonlife_premium(routing, src.nonlife_ledger).withColumn("route", F.lit("nonlife"))
    life = premiums.first_life_premium(routing, src.life_allocations, src.life_receipts) \
        .withColumn("route", F.lit("life"))
    return analytics.premium_lags(nonlife.unionByName(life), src.proposals)


def premium_lag_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.premium_lag_by_route(_lags(spark, tables_dir))


def premium_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.premium_lag_quantiles(_lags(spark, tables_dir))


# --- snapshot --------------------------------------------------------------

def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_job.snapshot_at(read_sources(spark, tables_dir), AS_OF)


def period_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail snapshot as exported, ordered by arrival."""
    return snapshot_job.export_snapshot(_snapshot(spark, tables_dir), storage.run_folder(spark, "period_snapshot"))


def arrival_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = read_sources(spark, tables_dir)
    members = snapshot_members(src.proposals, src.calendar, current_period_value(src.calendar, AS_OF))
    latest_close = members.agg(F.max("close_period")).scalar()
    return add_arrival_age(snapshot_job.snapshot_at(src, AS_OF), latest_close).select(
        "proposal_id", "arrival_period", "arrival_age")


def snapshot_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rollup(_snapshot(spark, tables_dir))


def record_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = read_sources(spark, tables_dir)
    root = storage.run_folder(spark, "history")
    # The stored history starts as the appended log, typed.
    snapshot_job.start_history(_typed_log(spark, tables_dir), root)
    return snapshot_job.record_snapshot(src, root, AS_OF)


def history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = read_sources(spark, tables_dir)
    root = storage.run_folder(spark, "backfill")
    return snapshot_job.write_backfill(src, root, BACKFILL_START, BACKFILL_END)


def closed_without_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.closed_without_premium(_snapshot(spark, tables_dir))


def backlog_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.backlog_aging(_snapshot(spark, tables_dir), AS_OF)


def turnaround_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.turnaround_quantiles(_snapshot(spark, tables_dir))


def closing_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closing.closing_forecast(read_one(spark, tables_dir, "proposals"),
                                    read_one(spark, tables_dir, "cutoff_calendar"), AS_OF)


def closing_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closing.closing_pace(read_one(spark, tables_dir, "proposals"),
                                read_one(spark, tables_dir, "cutoff_calendar"), PACE_START, PACE_END)


def commission_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = read_sources(spark, tables_dir)
    cur = current_period_value(src.calendar, AS_OF)
    return closing.commission_basis(snapshot_members(src.proposals, src.calendar, cur),
                                    snapshot_job.premiums_at(src, cur))


# --- proposal snapshots ----------------------------------------------------

def record_proposal_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = storage.run_folder(spark, "proposal_snapshots")
    snapshot_job.start_proposal_snapshots(read_one(spark, tables_dir, "proposal_snapshots"), root)
    return snapshot_job.record_proposal_snapshot(read_sources(spark, tables_dir), root, AS_OF)


def proposal_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshots = read_one(spark, tables_dir, "proposal_snapshots")
    root = storage.run_folder(spark, "status_history")
    storage.write_version(proposal_history.unclear_proposals(snapshots), f"{root}/quarantine")
    storage.write_version(proposal_history.proposal_status_history(snapshots), f"{root}/table")
    return storage.read_current(spark, f"{root}/table")


def proposal_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes, unclear = proposal_history.proposal_status_changes(
        read_one(spark, tables_dir, "proposal_snapshots"), CHANGES_START, CHANGES_END)
    storage.write_version(unclear, f"{storage.run_folder(spark, 'status_changes')}/quarantine")
    return changes


def status_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proposal_history.status_flow(
        proposal_history.status_stays(read_one(spark, tables_dir, "proposal_snapshots")))


def backlog_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return proposal_history.backlog_bridge(read_one(spark, tables_dir, "proposal_snapshots"), CHANGES_START, CHANGES_END)


def status_at_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each proposal when its premiums were booked, from the first snapshot on."""
    src, routing = _routing(spark, tables_dir)
    snapshots = read_one(spark, tables_dir, "proposal_snapshots")
    since = snapshots.agg(F.min("snapshot_ts")).first()[0] or dt.datetime.max
    payments = premiums.booked_payments(storage.materialize(routing), src.nonlife_ledger, src.life_allocations,
                                        src.life_receipts, since)
    return proposal_history.status_at(payments, proposal_history.proposal_status_history(snapshots))


# --- history and dashboard -------------------------------------------------

def load_history_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed_log(spark, tables_dir)


def history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = storage.run_folder(spark, "clean_history")
    history_jobs.compact_history(read_one(spark, tables_dir, "closing_log"),
                                 f"{root}/table", f"{root}/quarantine")
    return snapshot_job.read_history(spark, f"{root}/table")


def export_history_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = storage.run_folder(spark, "history_csv")
    path = history_jobs.export_history_csv(_clean_history(spark, tables_dir), root)
    return history_jobs.read_export_lines(spark, path)


def history_write_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_write_mode(_typed_log(spark, tables_dir),
                                      read_one(spark, tables_dir, "cutoff_calendar"), AS_OF)


def duplicated_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.duplicated_snapshots(_typed_log(spark, tables_dir))


def missing_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.missing_snapshots(_typed_log(spark, tables_dir))


def off_hours_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.off_hours_snapshots(_typed_log(spark, tables_dir))


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.dimension_values(_clean_history(spark, tables_dir))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_snapshot(_clean_history(spark, tables_dir))


def slice_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.slice_history(_clean_history(spark, tables_dir))


def _current(spark, tables_dir):
    return metrics.current_slice(_clean_history(spark, tables_dir))


def total_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.total_volume(_current(spark, tables_dir))


def finished_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.finished_rate(_current(spark, tables_dir))


def last_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.last_refresh(_current(spark, tables_dir))


def status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.status_breakdown(_current(spark, tables_dir))


def pending_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.pending_breakdown(_current(spark, tables_dir))


def volume_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.volume_series(history.slice_history(_clean_history(spark, tables_dir)))


def burn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.burn_rate(history.slice_history(_clean_history(spark, tables_dir)))


def closing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.closing_report(_clean_history(spark, tables_dir)).as_rows()


def status_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.status_shift(_clean_history(spark, tables_dir))


def slice_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.slice_kpis(_clean_history(spark, tables_dir))


def burn_down_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.burn_down_velocity(history.slice_history(_clean_history(spark, tables_dir)))


def daily_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_progress(history.slice_history(_clean_history(spark, tables_dir)))


def backlog_burn_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.backlog_burn_forecast(_clean_history(spark, tables_dir),
                                         read_one(spark, tables_dir, "cutoff_calendar"))


def period_close_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.period_close_summary(_clean_history(spark, tables_dir),
                                        read_one(spark, tables_dir, "cutoff_calendar"))


# --- validation ------------------------------------------------------------

def contract_mapping_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.contract_mapping_conflicts(read_one(spark, tables_dir, "proposal_contracts"),
                                             read_one(spark, tables_dir, "proposals"))


def orphan_ledger_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.orphan_ledger_payments(read_one(spark, tables_dir, "nonlife_ledger"),
                                         read_one(spark, tables_dir, "proposal_contracts"))


def orphan_payment_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.orphan_payment_candidates(orphan_ledger_payments(spark, tables_dir),
                                            read_one(spark, tables_dir, "proposal_contracts"))


def payment_before_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, fp = _first_premium(spark, tables_dir)
    return checks.payment_before_arrival(fp, src.proposals)


def duplicate_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_ledger_rows(read_one(spark, tables_dir, "nonlife_ledger"))


def receipt_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.receipt_id_conflicts(distinct_receipts(spark, tables_dir))


def proposal_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.proposal_duplicates(read_one(spark, tables_dir, "proposals"))


def calendar_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.calendar_anomalies(read_one(spark, tables_dir, "cutoff_calendar"))


def late_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.late_bookings(read_one(spark, tables_dir, "nonlife_ledger"))


def unmatched_allocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.unmatched_allocations(read_one(spark, tables_dir, "life_allocations"),
                                        read_one(spark, tables_dir, "life_receipts"))


def status_close_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.status_close_mismatch(read_one(spark, tables_dir, "proposals"))


def paying_contracts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.paying_contracts_approx(read_one(spark, tables_dir, "nonlife_ledger"))



# --- streaming ---------------------------------------------------------------

def streaming_history_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from periodclose.streaming import history_stream
    root = storage.run_folder(spark, "history_stream")
    queries = history_stream.start_history_ingest(
        spark, f"{tables_dir.rstrip('/')}/closing_log*.parquet", f"{root}/history",
        f"{root}/quarantine", f"{root}/checkpoints")
    for q in queries:
        q.awaitTermination()
    return history_stream.read_ingested_history(spark, f"{root}/history")


def streaming_volume_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    from periodclose.streaming import history_stream
    root = storage.run_folder(spark, "volume_stream")
    q = history_stream.start_volume_series(
        spark, f"{tables_dir.rstrip('/')}/closing_log*.parquet", f"{root}/series", f"{root}/checkpoint")
    q.awaitTermination()
    return storage.read_current(spark, f"{root}/series")


def streaming_first_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    from periodclose.streaming import premium_stream
    base = tables_dir.rstrip("/")
    root = storage.run_folder(spark, "premium_stream")
    q = premium_stream.start_first_premium_stream(
        read_sources(spark, tables_dir), AS_OF, f"{base}/nonlife_ledger*.parquet",
        f"{base}/life_receipts*.parquet", f"{base}/life_allocations*.parquet", root)
    q.awaitTermination()
    return premium_stream.read_first_premium(spark, root)


def streaming_stalled_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    from periodclose.streaming import stall_stream
    root = storage.run_folder(spark, "stall_stream")
    stall_stream.start_stall_stream(spark, f"{tables_dir.rstrip('/')}/proposal_snapshots*.parquet",
                                    f"{root}/stalls", f"{root}/checkpoint").awaitTermination()
    return storage.read_current(spark, f"{root}/stalls")


def source_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from periodclose.plans.ingest import ingest_sources
    return ingest_sources(spark, tables_dir, storage.run_folder(spark, "sources"))
