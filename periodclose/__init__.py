"""Spark jobs for the period-end closing of insurance proposals.

Proposals arrive, are processed and fall into monthly commission periods
defined by a cutoff calendar.  The package assigns periods, finds each
proposal's first premium in two payment ledgers, takes hourly snapshots of
the period being closed, keeps their rollups as a history and derives the
closing dashboard's figures from it.  Every operator is a function from
DataFrames (and Columns) to a DataFrame, so Catalyst plans each job as a
whole.
"""

from periodclose.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
