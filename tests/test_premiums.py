import datetime as dt

import pytest
from pyspark.sql import functions as F

from periodclose.operators.premiums import (
    attach_contract, first_life_premium, first_nonlife_premium, first_premium, product_routing,
)

T = dt.datetime
D = dt.date
PROPOSAL_SCHEMA = ("proposal_id bigint, product_group string, channel_code string, status_group string, "
                   "status string, arrived_at timestamp_ntz, closed_at timestamp_ntz, turnaround_days double")
LEDGER = ("ledger_id bigint, contract_id string, paid_at timestamp_ntz, received_at timestamp_ntz, "
          "booked_at timestamp_ntz, amount decimal(14,2), payment_method string")
RECEIPTS = ("receipt_id bigint, payment_mode string, receipt_type string, movement_code string, "
            "paid_at timestamp_ntz, received_at timestamp_ntz, amount decimal(14,2)")
ALLOCS = ("allocation_id bigint, proposal_id bigint, receipt_id bigint, booked_at timestamp_ntz, "
          "entity_type string, allocation_status string, country string, currency string")
CUR = D(2025, 11, 1)


def day(n):
    return T(2025, 10, n)


def routing_of(spark, rows):
    df = spark.createDataFrame(rows, "proposal_id bigint, product_group string, contract_id string")
    return product_routing(df)


def test_three_independent_minimums(spark):
    routing = routing_of(spark, [(1, "VAGYON", "C1")])
    ledger = spark.createDataFrame([(1, "C1", day(1), day(9), None, None, None),
                                    (2, "C1", day(5), day(6), day(7), None, None),
                                    (2, "C1", day(5), day(6), day(7), None, None)], LEDGER)
    r = first_nonlife_premium(routing, ledger).collect()
    assert [(x.paid_at, x.received_at, x.booked_at) for x in r] == [(day(1), day(6), day(7))]


def test_contract_match_is_exact(spark):
    routing = routing_of(spark, [(1, "VAGYON", "C1"), (2, "VAGYON", "C1 ")])
    ledger = spark.createDataFrame([(1, "C1", day(1), None, None, None, None)], LEDGER)
    assert [r.proposal_id for r in first_nonlife_premium(routing, ledger).collect()] == [1]


def test_life_without_contract_and_eligibility(spark):
    routing = routing_of(spark, [(1, "ELET", None)])
    receipts = spark.createDataFrame([
        (10, "m", "propprem", "A", day(3), day(4), None),
        (11, "m", "reguprem", "A", day(1), None, None),
        (12, "m", "Propprem", "A", day(0 + 1), day(1), None),  # wrong case
    ], RECEIPTS)
    good = ("Premium", "normal", "HU", "HUF")
    allocs = spark.createDataFrame([
        (100, 1, 10, day(8), *good), (101, 1, 11, day(9), *good), (102, 1, 12, day(2), *good),
        (103, 1, 10, day(1), "premium", "normal", "HU", "HUF"),
        (104, 1, 10, day(1), "Premium", "reversed", "HU", "HUF"),
        (105, 1, 10, day(1), "Premium", "normal", "HU ", "HUF"),
        (106, 1, 10, day(1), "Premium", "normal", "HU", "EUR"),
    ], ALLOCS)
    rows = first_life_premium(routing, allocs, receipts).collect()
    assert len(rows) == 1 and rows[0].contract_id is None
    assert (rows[0].paid_at, rows[0].received_at, rows[0].booked_at) == (day(1), day(4), day(8))


def test_five_ineligible_payments_give_nothing(spark):
    routing = routing_of(spark, [(1, "ELET", "C")])
    receipts = spark.createDataFrame([(10, "m", "propprem", "A", day(3), day(4), None),
                                      (11, "m", "topup", "A", day(3), day(4), None)], RECEIPTS)
    allocs = spark.createDataFrame([
        (1, 1, 10, day(5), "Fee", "normal", "HU", "HUF"),
        (2, 1, 10, day(5), "Premium", "pending", "HU", "HUF"),
        (3, 1, 10, day(5), "Premium", "normal", "SK", "HUF"),
        (4, 1, 10, day(5), "Premium", "normal", "HU", "EUR"),
        (5, 1, 11, day(5), "Premium", "normal", "HU", "HUF"),
    ], ALLOCS)
    assert first_life_premium(routing, allocs, receipts).count() == 0


def test_ambiguous_map_is_quarantined_only_inside_the_cohort(spark):
    cohort = spark.createDataFrame([(1, "VAGYON"), (2, "VAGYON"), (3, "VAGYON")],
                                   "proposal_id bigint, product_group string")
    pc = spark.createDataFrame([(1, "A"), (1, "B"), (2, None), (2, "C"), (3, "D"), (3, "D"),
                                (9, "X"), (9, "Y")], "proposal_id bigint, contract_id string")
    good, quarantine = attach_contract(cohort, pc)
    assert {(r.proposal_id, r.contract_id) for r in good.collect()} == {(3, "D")}
    assert {(r.proposal_id, r.contract_id) for r in quarantine.collect()} == {
        (1, "A"), (1, "B"), (2, None), (2, "C")}


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    from periodclose.sources.tables import read_sources
    return read_sources(spark, f"{data_dir}/sf0.001")


def run_first_premium(src, ledger=None):
    fp, _ = first_premium(src.proposals, src.proposal_contracts, ledger or src.nonlife_ledger,
                          src.life_allocations, src.life_receipts, CUR)
    return sorted(tuple(r) for r in fp.collect())


def test_repeated_ledger_rows_change_nothing(sources):
    doubled = sources.nonlife_ledger.unionByName(sources.nonlife_ledger)
    assert run_first_premium(sources) == run_first_premium(sources, doubled)


def test_null_product_group_gets_no_premium(spark, sources):
    ids = [r.proposal_id for r in sources.proposals.where(F.col("product_group").isNull())
           .select("proposal_id").collect()]
    fp_ids = {r[0] for r in run_first_premium(sources)}
    nulls_elsewhere = {r.proposal_id for r in sources.proposals.where(F.col("product_group").isNotNull())
                       .select("proposal_id").collect()}
    assert not ({i for i in ids if i not in nulls_elsewhere} & fp_ids)


def test_contract_lookup_matches_brute_force_on_random_maps(spark):
    import random
    rnd = random.Random(5)
    for _ in range(3):
        mapping = [(rnd.randint(1, 12), rnd.choice([None, "A", "B", "C"])) for _ in range(rnd.randint(0, 25))]
        mapping += mapping[:3]  # repeated map rows
        rows = [(p, "KGFB") for p in range(1, 11)]
        good, quarantine = attach_contract(
            spark.createDataFrame(rows, "proposal_id bigint, product_group string"),
            spark.createDataFrame(mapping, "proposal_id bigint, contract_id string"))
        got_good = sorted((r.proposal_id, r.contract_id) for r in good.collect())
        got_q = sorted(((r.proposal_id, r.contract_id) for r in quarantine.collect()), key=repr)
        want_good, want_q = [], []
        for p, _ in rows:
            distinct = set(c for q, c in mapping if q == p)
            if len(distinct) <= 1:
                want_good.append((p, next(iter(distinct)) if distinct else None))
            else:
                want_q += [(p, c) for c in distinct]
        assert got_good == want_good  # built in proposal order, one row per proposal
        assert got_q == sorted(want_q, key=repr)
