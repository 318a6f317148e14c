"""The contract-level extract on hand-built tables: shared contracts, a
contract with conflicting life and non-life dates, ambiguous maps, proposals
without a contract and proposals outside the closing."""

import datetime as dt
from decimal import Decimal

from periodclose import schemas
from periodclose.config import BOOKED_LABEL, NOT_BOOKED_LABEL
from periodclose.plans.contract_extract import contract_status
from periodclose.sources.tables import Sources

T = dt.datetime
D = dt.date
AS_OF = T(2025, 11, 21, 12)  # closing of the November period


def sources(spark):
    cal = [(D(2025, 10, 1), D(2025, 10, 20), D(2025, 10, 25)),
           (D(2025, 11, 1), D(2025, 11, 20), D(2025, 11, 25))]

    def prop(pid, pg, closed=None):
        return (pid, pg, "U1", "Fuggo", "Vizsgalat", T(2025, 11, 3, 9), closed, 2.0)

    proposals = [prop(1, "KGFB"), prop(2, "KGFB"), prop(3, "LAKAS"), prop(4, "ÉLET"),
                 prop(5, "KGFB"), prop(6, "KGFB"), prop(8, "CASCO"),
                 (7, "KGFB", "U1", "Feldolgozott", "Kesz", T(2025, 10, 2, 9), T(2025, 10, 10, 9), 8.0)]
    contracts = [(1, "C1"), (2, "C1"), (3, "C2"), (4, "C2"), (6, "C3"), (6, "C4"), (7, "C1"),
                 (8, "C5"), (8, "C5")]  # a repeated map row is one row
    ledger = [(1, "C1", T(2025, 10, 5), T(2025, 10, 6), T(2025, 10, 7), Decimal("10.00"), "x"),
              (2, "C1", T(2025, 10, 9), T(2025, 10, 4), None, Decimal("10.00"), "x"),
              (3, "C2", T(2025, 10, 1), T(2025, 10, 1), T(2025, 10, 1), Decimal("5.00"), "x"),
              (4, "C5", T(2025, 10, 8), None, None, Decimal("5.00"), "x")]
    receipts = [(10, "m", "propprem", "k", T(2025, 9, 1), T(2025, 9, 2), Decimal("7.00"))]
    allocations = [(100, 4, 10, T(2025, 9, 3), "Premium", "normal", "HU", "HUF")]
    make = spark.createDataFrame
    return Sources(make(proposals, schemas.PROPOSALS), make(cal, schemas.CALENDAR),
                   make(contracts, schemas.PROPOSAL_CONTRACTS), make(ledger, schemas.NONLIFE_LEDGER),
                   make(receipts, schemas.LIFE_RECEIPTS), make(allocations, schemas.LIFE_ALLOCATIONS))


def test_contract_extract_rows_and_quarantine(spark):
    extract, quarantine = contract_status(sources(spark), AS_OF)
    got = {r.proposal_id: r for r in extract.collect()}
    assert sorted(got) == [1, 2, 5, 8]  # 3, 4 conflict, 6 is ambiguous, 7 closed earlier
    for pid in (1, 2):  # shared contract: independent minimums over both ledger rows
        r = got[pid]
        assert (r.contract_id, r.paid_at, r.received_at, r.booked_at) == \
            ("C1", T(2025, 10, 5), T(2025, 10, 4), T(2025, 10, 7))
        assert r.premium_label == BOOKED_LABEL
        assert (r.arrival_period, r.close_period) == (D(2025, 11, 1), None)
    assert got[5].contract_id is None and got[5].paid_at is None
    assert got[5].premium_label == NOT_BOOKED_LABEL
    assert got[8].paid_at == T(2025, 10, 8) and got[8].premium_label == NOT_BOOKED_LABEL
    q = sorted((r.proposal_id, r.contract_id, r.reason) for r in quarantine.collect())
    assert q == [(3, "C2", "conflicting_contract"), (4, "C2", "conflicting_contract"),
                 (6, "C3", "ambiguous_map"), (6, "C4", "ambiguous_map")]


def test_materialized_scope_gives_the_same_extract(spark):
    src = sources(spark)
    plain = contract_status(src, AS_OF)
    kept = contract_status(src, AS_OF, materialized=True)
    for a, b in zip(plain, kept):
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
