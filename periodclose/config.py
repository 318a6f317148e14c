"""Defaults of the closing jobs.  Every operator takes these as parameters."""

from __future__ import annotations

import datetime as dt

# Instant the jobs run "as of" unless told otherwise; the clock is never read.
DEFAULT_AS_OF = dt.datetime(2025, 11, 21, 12, 0, 0)

# Months before the current period start that a snapshot, and the premium
# cohort, look back to.
SNAPSHOT_LOOKBACK_MONTHS = 4
PREMIUM_LOOKBACK_MONTHS = 9

# Fixed lower bound of arrivals for the ad hoc contract extract.
CONTRACT_EXTRACT_START = dt.datetime(2018, 1, 1)

# Folded product group that is paid through the life receipt system.
LIFE_PRODUCT = "ELET"

# Status group of proposals whose processing is finished.
PROCESSED = "Feldolgozott"
# Burn-down class of everything else.

# Premium flag values: a booked premium exists (I) or not (N).
PREMIUM_YES = "I"
PREMIUM_NO = "N"

# Arrival age: arrived in an earlier period, or in the current one.
EARLIER = "Korabbi"
CURRENT = "Aktualis"

# Labels of the contract-level extract: booked premium or none.
BOOKED_LABEL = "Van konyvelt dij"
NOT_BOOKED_LABEL = "Nincs konyvelt dij"

# Sales-channel rules, tested in order on the raw code; first match wins.
# Each rule is (category, prefixes, exact codes).  Anything else is DEFAULT_CHANNEL.
CHANNEL_RULES = (
    ("Halozat", ("U", "O"), ()),
    ("Alfa", (), ("DUF",)),
    ("Alkusz", ("B", "I", "S"), ()),
    ("Alternativ", (), ("PRF", "WF")),
    ("Premium", (), ("PSF",)),
)
DEFAULT_CHANNEL = "Direkt"

# Conditions a life allocation and its receipt must meet to count as premium.
LIFE_ENTITY_TYPE = "Premium"
LIFE_ALLOCATION_STATUS = "normal"
LIFE_COUNTRY = "HU"
LIFE_CURRENCY = "HUF"
LIFE_RECEIPT_TYPES = ("propprem", "reguprem")

# The snapshot job's run window: Monday to Friday, 07:00:00 to 17:59:59.
RUN_DAYS = (1, 2, 3, 4, 5)  # ISO weekdays
RUN_FIRST_HOUR = 7
RUN_LAST_HOUR = 17

# Column headers of the history file the dashboard reads, in file order,
# next to the history column each one holds.
HISTORY_CSV_HEADERS = (
    ("IDOPONT", "snapshot_ts"),
    ("F_TERMCSOP", "product_group"),
    ("F_CSATORNA_KAT", "channel"),
    ("F_KECS", "status"),
    ("F_KECS_PG", "status_group"),
    ("DIJ_ERKEZETT", "premium_flag"),
    ("JUTZAR_ERK_IDOSZAK", "arrival_period"),
    ("JUTZAR_ERK_IDOSZAK_KAT", "arrival_age"),
    ("JUTZAR_MEN_IDOSZAK", "close_period"),
    ("DARAB", "n"),
    ("AFC_NAP_ATL", "avg_turnaround"),
)
