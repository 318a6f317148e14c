import datetime as dt

from pyspark.sql import functions as F

from periodclose import schemas
from periodclose.operators.history import (
    duplicated_snapshots, history_compaction, history_write_mode, latest_snapshot, load_history_log,
    missing_snapshots, off_hours_snapshots, slice_history,
)
from periodclose.operators.metrics import (
    backlog_burn_forecast, burn_down_velocity, burn_rate, current_slice, daily_progress, finished_rate,
    last_refresh, pending_breakdown, period_close_summary, slice_kpis, status_breakdown, status_shift, total_volume,
)

T = dt.datetime
D = dt.date
CAL_SCHEMA = "period date, arrival_cutoff date, close_cutoff date"


def log_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.CLOSING_LOG)


def row(ts, pg="VAGYON", ch="Halozat", sg="Feldolgozott", n=1, st="Kesz"):
    return (ts, pg, ch, st, sg, "I", "2025-11-01", "Aktualis", None, n, 1.5)


def test_log_parsing_keeps_every_row(spark):
    log = log_rows(spark, [row("2025-11-17 09:00:00"), row("2025-11-17T09:00:00"),
                           row("2025-11-17 09:0"), row("2025-11-17 09:00:00")])
    typed = load_history_log(log).collect()
    assert len(typed) == 4
    assert [r.snapshot_ts for r in typed] == [T(2025, 11, 17, 9)] * 2 + [None, T(2025, 11, 17, 9)]
    assert typed[0].arrival_period == D(2025, 11, 1)


def test_compaction_dedupes_spellings_and_is_idempotent(spark):
    log = log_rows(spark, [row("2025-11-17 09:00:00"), row("2025-11-17T09:00:00"),
                           row("2025-11-17 09:0"), row("2025-11-17 10:00:00", n=2)])
    clean, quarantine = history_compaction(log)
    assert clean.count() == 2 and quarantine.count() == 1
    again = clean.select(F.date_format("snapshot_ts", "yyyy-MM-dd HH:mm:ss").alias("snapshot_ts"),
                         "product_group", "channel", "status", "status_group", "premium_flag",
                         F.col("arrival_period").cast("string").alias("arrival_period"), "arrival_age",
                         F.col("close_period").cast("string").alias("close_period"), "n", "avg_turnaround")
    twice, _ = history_compaction(again)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, clean.collect()))


def typed(spark, rows):
    return history_compaction(log_rows(spark, rows))[0]


def test_latest_snapshot_is_taken_before_selection(spark):
    h = typed(spark, [row("2025-11-17 09:00:00", pg="UTAS"), row("2025-11-17 10:00:00", pg="VAGYON")])
    assert latest_snapshot(h).count() == 1
    cur = current_slice(h, ["UTAS"], None)
    assert cur.count() == 0
    assert slice_history(h, ["UTAS"], None).count() == 1
    assert total_volume(cur).first().volume == 0
    assert finished_rate(cur).first().rate is None
    assert last_refresh(cur).first().refreshed_at is None


def test_empty_selection_selects_nothing(spark):
    h = typed(spark, [row("2025-11-17 09:00:00")])
    assert slice_history(h, [], None).count() == 0
    assert slice_history(h, None, []).count() == 0


def test_rates_breakdowns_and_burn(spark):
    rows = [row("2025-11-17 09:00:00", sg="Feldolgozott", n=1)] + \
           [row("2025-11-17 09:00:00", sg="Fuggo", n=31, st="Vár")] + \
           [row("2025-11-17 08:00:00", sg="Feldolgozott", n=4)] + \
           [row("2025-11-17 09:00:00", pg=None, sg="Fuggo", n=100)]
    h = typed(spark, rows)
    cur = current_slice(h)
    assert finished_rate(cur).first().rate == 3.12
    assert total_volume(cur).first().volume == 32
    assert sum(r.n for r in status_breakdown(cur).collect()) == 32
    assert sum(r.n for r in pending_breakdown(cur).collect()) + 1 == 32
    burn = {r.snapshot_ts: r.to_burn_rate for r in burn_rate(slice_history(h)).collect()}
    assert burn == {T(2025, 11, 17, 9): 31 / 32}  # the fully processed 08:00 snapshot has no row


def test_write_mode_rules(spark):
    cal = spark.createDataFrame([(D(2025, 6, 1), D(2025, 6, 20), D(2025, 6, 25)),
                                 (D(2025, 7, 1), D(2025, 7, 20), D(2025, 7, 25))], CAL_SCHEMA)
    h = typed(spark, [row("2025-06-25 17:00:00")])
    as_of = T(2025, 6, 26, 7, 30)
    lit = history_write_mode(h, cal, as_of, "literal").first()
    per = history_write_mode(h, cal, as_of, "period").first()
    assert lit.mode == "append" and lit.next_rollover == T(2025, 7, 26)
    assert per.mode == "overwrite"
    empty = h.where(F.lit(False))
    assert history_write_mode(empty, cal, as_of, "literal").first().mode == "append"


def test_status_shift_between_the_two_latest_snapshots(spark):
    rows = [row("2025-11-17 08:00:00", sg="Fuggo", n=10, st="Vár"),
            row("2025-11-17 08:00:00", sg="Feldolgozott", n=5),
            row("2025-11-17 09:00:00", sg="Fuggo", n=7, st="Vár"),
            row("2025-11-17 09:00:00", sg="Feldolgozott", n=6),
            row("2025-11-17 09:00:00", sg="Feldolgozott", n=2),
            row("2025-11-17 09:00:00", sg="Uj", n=1, st="Beerkezett"),
            row("2025-11-17 07:00:00", sg="Fuggo", n=99, st="Vár")]
    got = {(r.status_group, r.status): (r.n_previous, r.n_latest, r.change)
           for r in status_shift(typed(spark, rows)).collect()}
    assert got[("Fuggo", "Vár")] == (10, 7, -3)
    assert got[("Feldolgozott", "Kesz")] == (5, 8, 3)
    assert got[("Uj", "Beerkezett")] == (0, 1, 1)
    assert len(got) == 3
    assert status_shift(typed(spark, rows[:2])).count() == 0  # one snapshot only


def test_status_shift_follows_the_selection(spark):
    rows = [row("2025-11-17 08:00:00", pg="UTAS", sg="Fuggo", n=4, st="Vár"),
            row("2025-11-17 08:00:00", pg="VAGYON", sg="Fuggo", n=9, st="Vár"),
            row("2025-11-17 09:00:00", pg="UTAS", sg="Fuggo", n=1, st="Vár"),
            row("2025-11-17 09:00:00", pg="UTAS", sg=None, n=50, st="Vár"),
            row("2025-11-17 10:00:00", pg="VAGYON", sg="Fuggo", n=2, st="Vár")]
    h = typed(spark, rows)
    # The two latest times come from the whole history: 10:00 and 09:00, even
    # though the UTAS selection has no row at 10:00.
    got = [(r.previous_ts, r.snapshot_ts, r.n_previous, r.n_latest, r.change)
           for r in status_shift(h, products=["UTAS"]).collect()]
    assert got == [(T(2025, 11, 17, 9), T(2025, 11, 17, 10), 1, 0, -1)]
    assert status_shift(h, products=[]).count() == 0


def test_snapshots_missing_off_hours_and_appended_twice(spark):
    log = load_history_log(log_rows(spark, [
        row("2025-11-17 09:00:00"), row("2025-11-17 09:00:00"), row("2025-11-17 09:00:00", n=2), row("2025-11-17 10:30:00"),
        row("2025-11-17 06:00:00", n=2), row("2025-11-17 06:00:00", n=5), row("2025-11-22 10:00:00", n=3), row("2025-11-1")]))
    missing = {r.snapshot_ts for r in missing_snapshots(log).collect()}
    assert missing == {T(2025, 11, 17, h) for h in range(7, 18) if h != 9}  # Saturday expects none
    assert {tuple(r) for r in off_hours_snapshots(log).collect()} == {
        (T(2025, 11, 17, 6), 1, 6, 2, 7), (T(2025, 11, 22, 10), 6, 10, 1, 3)}
    assert [tuple(r) for r in duplicated_snapshots(log).collect()] == [(T(2025, 11, 17, 9), 3, 2)]


def test_figures_of_every_slice(spark):
    h = typed(spark, [row("2025-11-17 09:00:00", n=23), row("2025-11-17 09:00:00", sg="Fuggo", n=137),
                      row("2025-11-17 09:00:00", pg="UTAS", ch="Alkusz", sg="Fuggo"), row("2025-11-17 09:00:00", sg=None, n=50),
                      row("2025-11-17 08:00:00", pg="LAKAS", n=9)])
    assert {tuple(r) for r in slice_kpis(h).collect()} == {("VAGYON", "Halozat", 160, 23, 14.38), ("UTAS", "Alkusz", 1, 0, 0.0)}


def test_backlog_over_time(spark):
    cal = spark.createDataFrame([(D(2025, m, 1), D(2025, m, 20), D(2025, m, 25)) for m in (10, 11, 12)], CAL_SCHEMA)
    h = typed(spark, [row("2025-10-20 09:00:00", sg="Fuggo", n=3), row("2025-10-20 09:00:00", n=1),
                      row("2025-11-17 08:00:00", sg="Fuggo", n=10), row("2025-11-17 09:00:00", sg="Fuggo", n=8),
                      row("2025-11-17 10:00:00", sg="Fuggo", n=6), row("2025-11-17 10:00:00", n=2)])
    october, first, second, third = T(2025, 10, 20, 9), T(2025, 11, 17, 8), T(2025, 11, 17, 9), T(2025, 11, 17, 10)
    assert {tuple(r) for r in burn_down_velocity(slice_history(h)).collect()} == {
        (october, 3, 4, None, None, None), (first, 10, 10, october, 7, 671.0), (second, 8, 8, first, -2, 1.0),
        (third, 6, 8, second, -2, 1.0)}
    assert {tuple(r) for r in daily_progress(slice_history(h)).collect()} == {
        (D(2025, 10, 20), 1, 3, 3, 0), (D(2025, 11, 17), 3, 10, 6, 4)}
    line = backlog_burn_forecast(h, cal).first()
    assert (line.period, line.points) == (D(2025, 11, 1), 3)
    assert [round(v, 9) for v in line[2:]] == [10, -2, 5]
    assert {tuple(r) for r in period_close_summary(h, cal).collect()} == {
        (D(2025, 10, 1), 1, october, october, 4, 1, 25.0), (D(2025, 11, 1), 3, first, third, 8, 2, 25.0)}
