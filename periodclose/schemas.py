"""Declared schemas of the source tables and of the tables the jobs store."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _DBL, _TS, _DATE = (T.StringType(), T.LongType(), T.DoubleType(),
                            T.TimestampNTZType(), T.DateType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROPOSALS = _schema(
    ("proposal_id", _L), ("product_group", _S), ("channel_code", _S),
    ("status_group", _S), ("status", _S), ("arrived_at", _TS),
    ("closed_at", _TS), ("turnaround_days", _DBL))

CALENDAR = _schema(("period", _DATE), ("arrival_cutoff", _DATE), ("close_cutoff", _DATE))

PROPOSAL_CONTRACTS = _schema(("proposal_id", _L), ("contract_id", _S))

NONLIFE_LEDGER = _schema(
    ("ledger_id", _L), ("contract_id", _S), ("paid_at", _TS),
    ("received_at", _TS), ("booked_at", _TS), ("amount", T.DecimalType(14, 2)),
    ("payment_method", _S))

LIFE_RECEIPTS = _schema(
    ("receipt_id", _L), ("payment_mode", _S), ("receipt_type", _S),
    ("movement_code", _S), ("paid_at", _TS), ("received_at", _TS),
    ("amount", T.DecimalType(14, 2)))

LIFE_ALLOCATIONS = _schema(
    ("allocation_id", _L), ("proposal_id", _L), ("receipt_id", _L),
    ("booked_at", _TS), ("entity_type", _S), ("allocation_status", _S),
    ("country", _S), ("currency", _S))

# The history log as the hourly job appended it: every value is text except n
# and the mean.
CLOSING_LOG = _schema(
    ("snapshot_ts", _S), ("product_group", _S), ("channel", _S), ("status", _S),
    ("status_group", _S), ("premium_flag", _S), ("arrival_period", _S),
    ("arrival_age", _S), ("close_period", _S), ("n", _L), ("avg_turnaround", _DBL))

# The detailed hourly snapshots, stored per proposal.
PROPOSAL_SNAPSHOTS = _schema(
    ("snapshot_ts", _TS), ("proposal_id", _L), ("product_group", _S), ("channel", _S),
    ("status_group", _S), ("status", _S))

# Source tables by their stored names.
SOURCES = {
    "proposals": PROPOSALS,
    "cutoff_calendar": CALENDAR,
    "proposal_contracts": PROPOSAL_CONTRACTS,
    "nonlife_ledger": NONLIFE_LEDGER,
    "life_receipts": LIFE_RECEIPTS,
    "life_allocations": LIFE_ALLOCATIONS,
    "closing_log": CLOSING_LOG,
    "proposal_snapshots": PROPOSAL_SNAPSHOTS,
}

FIRST_PREMIUM = _schema(
    ("proposal_id", _L), ("contract_id", _S), ("paid_at", _TS),
    ("received_at", _TS), ("booked_at", _TS))

# The stored first-premium table also keeps the ledger of each row.
FIRST_PREMIUM_STORED = T.StructType(FIRST_PREMIUM.fields + [T.StructField("route", _S)])

HISTORY_KEYS = ("snapshot_ts", "product_group", "channel", "status", "status_group",
                "premium_flag", "arrival_period", "arrival_age", "close_period")

HISTORY = _schema(
    ("snapshot_ts", _TS), ("product_group", _S), ("channel", _S), ("status", _S),
    ("status_group", _S), ("premium_flag", _S), ("arrival_period", _DATE),
    ("arrival_age", _S), ("close_period", _DATE), ("n", _L), ("avg_turnaround", _DBL))

SNAPSHOT = _schema(
    ("snapshot_ts", _TS), ("proposal_id", _L), ("product_group", _S), ("channel", _S),
    ("status_group", _S), ("status", _S), ("turnaround_days", _DBL), ("arrived_at", _TS),
    ("closed_at", _TS), ("arrival_period", _DATE), ("close_period", _DATE), ("paid_at", _TS),
    ("received_at", _TS), ("booked_at", _TS))

HISTORY_COLUMNS = tuple(f.name for f in HISTORY.fields)
PROPOSAL_COLUMNS = tuple(f.name for f in PROPOSALS.fields)
FIRST_PREMIUM_COLUMNS = tuple(f.name for f in FIRST_PREMIUM.fields)
SNAPSHOT_COLUMNS = tuple(f.name for f in SNAPSHOT.fields)
