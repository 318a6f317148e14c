import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from periodclose.functions import (
    ascii_fold, channel_category, in_run_window, parse_date, parse_timestamp, percent, strict_mean,
)


def test_ascii_fold_examples(spark):
    rows = [("ÉLET",), ("Élet",), ("ÉLET ",), ("Függő",), ("€",), ("x–y",), ("",), (None,),
            ("GÉPJÁRMŰ",), ("a\U0001F600b",)]
    df = spark.createDataFrame(rows, "s string").select("s", ascii_fold("s").alias("f"))
    got = {r.s: r.f for r in df.collect()}
    assert got["ÉLET"] == "ELET" and got["Élet"] == "Elet" and got["ÉLET "] == "ELET "
    assert got["Függő"] == "Fuggo" and got["€"] == "?" and got["x–y"] == "x?y"
    assert got[""] is None and got[None] is None
    assert got["GÉPJÁRMŰ"] == "GEPJARMU"
    assert got["a\U0001F600b"] == "a?b"  # one code point, one '?'


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(min_size=1, max_size=12), min_size=1, max_size=20))
def test_ascii_fold_laws(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = df.select("s", ascii_fold("s").alias("f"), ascii_fold(ascii_fold("s")).alias("ff"),
                    F.length("s").alias("ls"), F.length(ascii_fold("s")).alias("lf")).collect()
    for r in out:
        assert r.f == r.ff  # idempotent
        assert r.ls == r.lf  # keeps length
        assert all(ord(c) < 128 for c in r.f)
        if all(ord(c) < 128 for c in r.s):
            assert r.f == r.s


def test_channel_category_rules(spark):
    cases = {"PRF": "Alternativ", "WF": "Alternativ", "PRFX": "Direkt", " PRF": "Direkt",
             "PSF": "Premium", "u101": "Direkt", "U01": "Halozat", "O12": "Halozat",
             "DUF": "Alfa", "DUFX": "Direkt", "B07": "Alkusz", "I03": "Alkusz", "S44": "Alkusz",
             "TEL": "Direkt", "": "Direkt", None: "Direkt"}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r.c: r.k for r in df.select("c", channel_category("c").alias("k")).collect()}
    assert got == cases


def test_parse_timestamp_and_date(spark):
    rows = [("2025-11-17 09:00:00", "2025-11-01"), ("2025-11-17T09:00:00", "2025-11"),
            ("2025-11-17 09:0", "2025-02-30"), ("2025-02-30 09:00:00", None), (None, "x")]
    df = spark.createDataFrame(rows, "t string, d string")
    out = df.select(parse_timestamp("t").alias("t"), parse_date("d").alias("d")).collect()
    assert out[0].t == dt.datetime(2025, 11, 17, 9) and out[1].t == dt.datetime(2025, 11, 17, 9)
    assert out[2].t is None and out[3].t is None and out[4].t is None
    assert out[0].d == dt.date(2025, 11, 1)
    assert [r.d for r in out[1:]] == [None, None, None, None]


def test_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 32), (0, 5), (1, 0), (None, 3)], "a int, b int")
    assert [r.p for r in df.select(percent("a", "b").alias("p")).collect()] == [3.12, 0.0, None, None]


def test_strict_mean_is_null_with_any_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0), ("b", 2.0), ("b", 4.0)], "k string, v double")
    got = {r.k: r.m for r in df.groupBy("k").agg(strict_mean("v").alias("m")).collect()}
    assert got == {"a": None, "b": 3.0}


def test_run_window(spark):
    stamps = [dt.datetime(2025, 11, 21, 6, 59), dt.datetime(2025, 11, 21, 7, 0),
              dt.datetime(2025, 11, 21, 17, 59, 59), dt.datetime(2025, 11, 21, 18, 0),
              dt.datetime(2025, 11, 22, 10, 0)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    kept = [r.ts for r in df.where(in_run_window("ts")).collect()]
    assert kept == [stamps[1], stamps[2]]
