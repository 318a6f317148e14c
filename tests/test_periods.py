import datetime as dt
import random

from periodclose.operators.periods import (
    assign_arrival_period, assign_close_period, assign_current_period, current_period,
    register_period_functions,
)
from periodclose.operators.snapshot import snapshot_members

D = dt.date
T = dt.datetime
CAL_SCHEMA = "period date, arrival_cutoff date, close_cutoff date"
PROPOSAL_SCHEMA = ("proposal_id bigint, product_group string, channel_code string, status_group string, "
                   "status string, arrived_at timestamp_ntz, closed_at timestamp_ntz, turnaround_days double")


def three_months(spark):
    rows = [(D(2018, m, 1), D(2018, m, 20), D(2018, m, 25)) for m in (5, 6, 7)]
    return spark.createDataFrame(rows, CAL_SCHEMA)


def test_snapshot_membership_edge_cases(spark):
    cal = three_months(spark)
    cases = [  # arrived, closed, arrival period, close period, in snapshot
        (T(2018, 6, 20, 23, 59), None, D(2018, 6, 1), None, True),
        (T(2018, 6, 21), None, D(2018, 7, 1), None, False),
        (T(2018, 5, 10), T(2018, 5, 25, 18), D(2018, 5, 1), D(2018, 5, 1), False),
        (T(2018, 5, 10), T(2018, 5, 26), D(2018, 5, 1), D(2018, 6, 1), True),
        (T(2018, 2, 1), None, D(2018, 5, 1), None, True),
        (T(2018, 1, 31, 23, 59), None, D(2018, 5, 1), None, False),
        (T(2018, 6, 1), T(2018, 8, 1), D(2018, 6, 1), None, True),
        (None, None, None, None, False),
    ]
    props = spark.createDataFrame(
        [(i, "VAGYON", "U1", "Folyamatban", "x", a, c, 1.0) for i, (a, c, *_rest) in enumerate(cases)],
        PROPOSAL_SCHEMA)
    periods = {r.proposal_id: (r.arrival_period, r.close_period)
               for r in assign_close_period(assign_arrival_period(props, cal), cal).collect()}
    for i, (_, _, ap, cp, _) in enumerate(cases):
        assert periods[i] == (ap, cp), i
    cur = current_period(cal, T(2018, 6, 22, 10, 30)).first().current_period
    assert cur == D(2018, 6, 1)
    members = {r.proposal_id for r in snapshot_members(props, cal, cur).collect()}
    assert members == {i for i, case in enumerate(cases) if case[4]}


def test_smallest_label_wins(spark):
    cal = spark.createDataFrame([(D(2018, 7, 1), D(2018, 5, 20), D(2018, 5, 25)),
                                 (D(2018, 6, 1), D(2018, 6, 20), D(2018, 6, 25))], CAL_SCHEMA)
    df = spark.createDataFrame([(T(2018, 5, 1),)], "arrived_at timestamp_ntz")
    assert assign_arrival_period(df, cal).first().arrival_period == D(2018, 6, 1)


def test_current_period_cases(spark):
    cal = three_months(spark)
    got = [current_period(cal, t).first().current_period
           for t in (T(2018, 6, 25, 23), T(2018, 6, 26), T(2018, 7, 26))]
    assert got == [D(2018, 6, 1), D(2018, 7, 1), None]


def brute(cal_rows, cutoff_index, ts):
    if ts is None:
        return None
    labels = [r[0] for r in cal_rows if r[cutoff_index] is not None and r[cutoff_index] >= ts.date()]
    return min(labels) if labels else None


def test_lookup_matches_brute_force_on_random_calendars(spark):
    rnd = random.Random(7)
    for _ in range(5):
        rows = []
        for _ in range(rnd.randint(1, 8)):
            p = D(2020, rnd.randint(1, 12), 1)
            a = D(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 400))
            c = None if rnd.random() < 0.2 else a + dt.timedelta(days=rnd.randint(-3, 10))
            rows.append((p, a, c))
        rows += rows[:1]  # a repeated row
        cal = spark.createDataFrame(rows, CAL_SCHEMA)
        stamps = [None] + [T(2019, 12, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 500)) for _ in range(60)]
        df = spark.createDataFrame([(i, s, s) for i, s in enumerate(stamps)],
                                   "i int, arrived_at timestamp_ntz, closed_at timestamp_ntz")
        out = assign_close_period(assign_arrival_period(df, cal), cal)
        for r in out.collect():
            assert r.arrival_period == brute(rows, 1, r.arrived_at)
            assert r.close_period == brute(rows, 2, r.closed_at)


def test_sql_period_functions_match_brute_force(spark):
    rnd = random.Random(11)
    for k in range(4):
        rows = []
        for _ in range(rnd.randint(1, 6)):
            p = D(2021, rnd.randint(1, 12), 1)
            a = D(2021, 1, 1) + dt.timedelta(days=rnd.randint(0, 300))
            c = None if rnd.random() < 0.2 else a + dt.timedelta(days=rnd.randint(-3, 10))
            rows.append((p, a, c))
        if k == 0:
            rows = [(p, a, None) for p, a, _ in rows]  # no close cutoff at all
        cal = spark.createDataFrame(rows, CAL_SCHEMA)
        register_period_functions(spark, cal)
        stamps = [None] + [T(2020, 12, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 400)) for _ in range(40)]
        df = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "i int, ts timestamp_ntz")
        out = spark.sql("SELECT ts, arrival_period_of(ts) AS a, close_period_of(ts) AS c FROM {df}", df=df)
        for r in out.collect():
            assert r.a == brute(rows, 1, r.ts)
            assert r.c == brute(rows, 2, r.ts)


def test_current_period_per_row_matches_scalar(spark):
    cal = three_months(spark)
    stamps = [T(2018, 4, 3), T(2018, 5, 25, 23), T(2018, 5, 26), T(2018, 6, 30), T(2018, 7, 25), T(2018, 7, 26)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    got = {r.ts: r.current_period for r in assign_current_period(df, cal, "ts").collect()}
    for s in stamps:
        assert got[s] == current_period(cal, s).first().current_period
