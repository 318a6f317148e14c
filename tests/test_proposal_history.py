"""Proposal snapshots, status history, forecast and commission basis on small made-up rows."""

import datetime as dt
import tempfile

import pytest

from periodclose import schemas
from periodclose.operators import closing, proposal_history
from periodclose.plans import snapshot_job
from periodclose.sources.tables import read_sources

H = [dt.datetime(2025, 11, 20, h) for h in range(7, 12)]


def snapshots(spark, *rows):
    """Rows of (hour index, proposal, status group, status)."""
    return spark.createDataFrame([(H[h], p, "CASCO", "Direkt", g, s) for h, p, g, s in rows],
                                 schemas.PROPOSAL_SNAPSHOTS)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stays_gaps_returns_and_nulls(spark):
    data = snapshots(spark,
                     (3, 1, "A", "x"), (0, 1, "A", "x"), (0, 1, "A", "x"),  # a gap, stored late, repeated
                     (4, 1, "A", None),
                     (0, 2, None, None), (1, 2, "A", "x"), (2, 2, None, None),  # returns to no status
                     (0, 3, "A", "x"), (1, 3, "A", "x"), (1, 3, "A", "y"))  # two statuses in one snapshot
    assert rows(proposal_history.proposal_status_history(data)) == sorted([
        (1, "A", "x", H[0], H[3], H[4]), (1, "A", None, H[4], H[4], None),
        (2, None, None, H[0], H[0], H[1]), (2, "A", "x", H[1], H[1], H[2]), (2, None, None, H[2], H[2], None)],
        key=repr)
    assert [r.proposal_id for r in proposal_history.unclear_proposals(data).collect()] == [3, 3, 3]
    flow = rows(proposal_history.status_flow(proposal_history.status_stays(data)))
    assert flow == sorted([("A", "x", "A", None, 1, 1, 4 / 24), (None, None, "A", "x", 1, 1, 1 / 24),
                           ("A", "x", None, None, 1, 1, 1 / 24)], key=repr)


def test_status_changes_between_two_snapshots(spark):
    data = snapshots(spark,
                     (0, 1, "A", "x"), (2, 1, "B", "x"),
                     (0, 2, None, "x"), (2, 2, "A", "x"), (2, 2, "A", "x"),
                     (0, 3, "A", "x"), (1, 3, "B", "x"), (2, 3, "A", "y"),  # undone in between
                     (0, 4, "A", "x"), (2, 5, "A", "x"),  # left, entered
                     (0, 6, "A", "x"), (2, 6, "B", "x"), (2, 6, None, "x"))  # two groups in one snapshot
    late = H[2] + dt.timedelta(minutes=59)
    changes, unclear = proposal_history.proposal_status_changes(data, H[0], late)
    assert rows(changes) == [(1, H[0], H[2], "A", "B"), (2, H[0], H[2], None, "A")]
    assert [r.proposal_id for r in unclear.collect()] == [6, 6, 6]
    changes, unclear = proposal_history.proposal_status_changes(data, H[0] - dt.timedelta(hours=1), late)
    assert (changes.count(), unclear.count()) == (0, 0)


def test_proposal_snapshot_replaces_its_hour_only(spark, data_dir):
    src = read_sources(spark, f"{data_dir}/sf0.001")
    root = tempfile.mkdtemp(prefix="periodclose-proposals-")
    as_of = dt.datetime(2025, 11, 20, 9, 30)
    saturday = dt.datetime(2025, 11, 22, 9)
    assert snapshot_job.record_proposal_snapshot(src, root, saturday).count() == 0
    kept = [(0, 1, "A", "x")] * 2
    snapshot_job.start_proposal_snapshots(snapshots(spark, *kept, (2, -1, "A", "x")), root)
    first = rows(snapshot_job.record_proposal_snapshot(src, root, as_of))
    assert sum(r[0] == H[0] for r in first) == 2
    assert len(first) > 3 and all(r[1] != -1 for r in first)
    assert rows(snapshot_job.record_proposal_snapshot(src, root, as_of)) == first
    assert rows(snapshot_job.record_proposal_snapshot(src, root, saturday)) == first


def proposals(spark, *items):
    """Rows of (proposal, channel code, status group, arrived, closed)."""
    return spark.createDataFrame([(p, "CASCO", code, group, "x", arrived, closed, None)
                                  for p, code, group, arrived, closed in items], schemas.PROPOSALS)


@pytest.mark.parametrize("day, expected", [(18, 1 - 2 / 3), (20, 0.0)])
def test_forecast_by_hand(spark, day, expected):
    """Of three proposals that reach age 2, one closes at that age."""
    cal = spark.createDataFrame([(dt.date(2025, 11, 1), dt.date(2025, 11, 20), dt.date(2025, 11, 20))],
                                schemas.CALENDAR)
    as_of = dt.datetime(2025, 11, day, 12)

    def ago(days):
        return as_of - dt.timedelta(days=days)

    data = proposals(spark, (1, "U1", "A", ago(1), None), (2, "U1", "A", ago(9), ago(7)),
                     (3, "U1", "A", ago(200), None), (4, "U1", "A", ago(300), ago(290)),
                     (5, "U1", "A", ago(3), ago(5)))  # closed before it arrived: left out
    got = closing.closing_forecast(data, cal, as_of).collect()
    assert [(r.product_group, r.backlog) for r in got] == [("CASCO", 1)]
    assert got[0].expected_closed == pytest.approx(expected)
    assert closing.closing_forecast(data, cal, dt.datetime(2025, 12, 1)).count() == 0


def test_commission_counts_proposals_once_per_code(spark):
    done, day = "Feldolgozott", dt.datetime(2025, 11, 3)
    members = proposals(spark, (1, "U1", done, day, day), (1, "U1", "A", day, None), (1, "u1", done, day, day),
                        (2, "U1", done, day, day), (3, None, None, day, None), (4, "", "A", day, None))
    premiums = spark.createDataFrame([(1, "c", day, day, day), (1, "d", day, day, day), (2, "c", day, day, None),
                                      (4, "c", day, day, day)], schemas.FIRST_PREMIUM)
    assert rows(closing.commission_basis(members, premiums)) == sorted([
        ("U1", "Halozat", 2, 2, 1, 1), ("u1", "Direkt", 1, 1, 1, 0),
        (None, "Direkt", 1, 0, 0, 1), ("", "Direkt", 1, 0, 0, 1)], key=repr)
