"""Validation queries on small hand-written tables with their expected rows."""

import datetime as dt
from decimal import Decimal

from periodclose import schemas
from periodclose.operators import checks
from periodclose.operators.premiums import distinct_receipts

D, T = dt.date, dt.datetime
NOON, LATER = T(2025, 11, 3, 12), T(2025, 11, 9, 12)
MAP = "proposal_id long, contract_id string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def proposal(proposal_id, status_group="Feldolgozott", arrived_at=NOON, closed_at=LATER, status="Kész"):
    return (proposal_id, "LAKÁS", "WEB", status_group, status, arrived_at, closed_at, 1.0)


def test_contract_map_conflicts(spark):
    links = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "a"), (3, None), (4, "a"), (4, "a ")], MAP)
    known = spark.createDataFrame([(1,), (2,), (3,), (3,)], "proposal_id long")
    assert rows(checks.contract_mapping_conflicts(links, known)) == [(2, 2, 2, True), (3, 2, 1, True), (4, 2, 2, False)]


def test_orphan_and_repeated_ledger_entries(spark):
    ledger = spark.createDataFrame([(1, "a", NOON), (1, "a", NOON), (2, "b", NOON), (2, "b", LATER), (3, "b", NOON),
                                    (4, "c ", NOON)], "ledger_id long, contract_id string, paid_at timestamp_ntz")
    links = spark.createDataFrame([(1, "a"), (2, "c"), (3, None)], MAP)
    assert rows(checks.orphan_ledger_payments(ledger, links)) == [("b", 2, NOON, LATER), ("c ", 1, NOON, NOON)]
    assert rows(checks.duplicate_ledger_rows(ledger)) == [(1, 2, 1), (2, 2, 2)]


def test_receipt_ids_with_several_records(spark):
    receipt = lambda i, code, amount=1: (i, "m", "propprem", code, NOON, NOON, Decimal(amount))
    receipts = spark.createDataFrame([receipt(1, "A"), receipt(1, "A", 2), receipt(2, "A"), receipt(2, "B"), receipt(3, "A"),
                                      receipt(3, None)], schemas.LIFE_RECEIPTS)
    assert rows(checks.receipt_id_conflicts(distinct_receipts(receipts))) == [(2, 2, 2), (3, 2, 1)]


def test_proposals_on_several_rows(spark):
    table = spark.createDataFrame([proposal(1), proposal(1), proposal(2), proposal(2, status="Vár"), proposal(3)], schemas.PROPOSALS)
    assert rows(checks.proposal_duplicates(table)) == [(1, 2, 1), (2, 2, 2)]


def test_late_bookings_begin_after_thirty_whole_days(spark):
    on_time, late = NOON + dt.timedelta(30), NOON + dt.timedelta(30.5)
    ledger = spark.createDataFrame([(1, "a", NOON, on_time), (2, "a", NOON, late), (2, "a", NOON, late), (3, "a", NOON, None)],
                                   "ledger_id long, contract_id string, paid_at timestamp_ntz, booked_at timestamp_ntz")
    assert rows(checks.late_bookings(ledger)) == [(2, "a", NOON, late, 30.5)]


def test_allocations_without_a_receipt(spark):
    made = spark.createDataFrame([(1, 10, 100, NOON), (1, 10, 100, NOON), (2, 10, 200, NOON)],
                                 "allocation_id long, proposal_id long, receipt_id long, booked_at timestamp_ntz")
    assert rows(checks.unmatched_allocations(made, spark.createDataFrame([(200,)], "receipt_id long"))) == [(1, 10, 100, NOON)]


def test_status_against_closing_time(spark):
    table = spark.createDataFrame([proposal(1, closed_at=None), proposal(2, "Függő"), proposal(2, "Függő"), proposal(3, None, LATER, NOON),
                                   proposal(4), proposal(5, "Függő", closed_at=None)], schemas.PROPOSALS)
    assert rows(checks.status_close_mismatch(table)) == [
        (1, "Feldolgozott", NOON, None, "processed_open"), (2, "Fuggo", NOON, LATER, "closed_unprocessed"),
        (3, None, LATER, NOON, "closed_before_arrival"), (3, None, LATER, NOON, "closed_unprocessed")]


def test_payments_before_arrival(spark):
    paid = spark.createDataFrame([(1, "a", T(2025, 11, 1)), (2, "b", T(2025, 11, 3)), (3, None, None)],
                                 "proposal_id long, contract_id string, paid_at timestamp_ntz")
    table = spark.createDataFrame([proposal(1), proposal(1, arrived_at=LATER), proposal(2), proposal(3)], schemas.PROPOSALS)
    assert rows(checks.payment_before_arrival(paid, table)) == [(1, "a", NOON, T(2025, 11, 1), 2)]


def test_calendar_anomalies(spark):
    day = lambda month, d: D(2025, month, d)
    calendar = spark.createDataFrame([
        (day(1, 1), day(1, 20), day(1, 25)), (day(1, 1), day(1, 20), day(1, 25)), (day(2, 1), day(2, 20), None),
        (day(3, 2), day(3, 20), day(3, 18)), (day(4, 1), day(3, 19), day(4, 25)),
        (day(5, 1), day(5, 20), day(5, 25)), (day(5, 1), day(5, 21), day(5, 25))], schemas.CALENDAR)
    assert {tuple(r) for r in checks.calendar_anomalies(calendar).collect()} == {
        (day(1, 1), "repeated"), (day(2, 1), "null_cutoff"), (day(3, 2), "not_month_start"), (day(3, 2), "close_before_arrival"),
        (day(4, 1), "other_month"), (day(4, 1), "out_of_order"), (day(5, 1), "period_repeated")}
