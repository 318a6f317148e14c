"""Reference SQL of the catalog queries, for DuckDB over the same Parquet tables.

Each statement states in plain SQL what the query of the same name returns at
its default parameters, with the tables registered as views under their
names.  Period lookups are written as correlated minimums, the rule itself,
so they share nothing with the day tables the Spark jobs use.  Tests run
both and compare.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2025-11-21 12:00:00'"


def fold(x: str) -> str:
    """ASCII folding: accents dropped, other non-ASCII code points become '?', '' is null."""
    return (f"regexp_replace(translate(nullif({x}, ''), 'áéíóöőúüűÁÉÍÓÖŐÚÜŰ', "
            f"'aeiooouuuAEIOOOUUU'), '[^\\x00-\\x7F]', '?', 'g')")


def channel(x: str) -> str:
    return (f"CASE WHEN {x} LIKE 'U%' OR {x} LIKE 'O%' THEN 'Halozat' WHEN {x} = 'DUF' THEN 'Alfa' "
            f"WHEN {x} LIKE 'B%' OR {x} LIKE 'I%' OR {x} LIKE 'S%' THEN 'Alkusz' "
            f"WHEN {x} IN ('PRF', 'WF') THEN 'Alternativ' WHEN {x} = 'PSF' THEN 'Premium' "
            f"ELSE 'Direkt' END")


def arrival_period(ts: str) -> str:
    return (f"(SELECT min(c.period) FROM cutoff_calendar c "
            f"WHERE c.arrival_cutoff >= CAST({ts} AS DATE))")


def close_period(ts: str) -> str:
    return (f"(SELECT min(c.period) FROM cutoff_calendar c "
            f"WHERE c.close_cutoff >= CAST({ts} AS DATE))")


def cur_of(ts: str) -> str:
    """current_period at an instant: month of the first close cutoff on or after its date."""
    return (f"(SELECT CAST(date_trunc('month', min(c.close_cutoff)) AS DATE) FROM cutoff_calendar c "
            f"WHERE c.close_cutoff >= CAST({ts} AS DATE))")


CUR = cur_of(AS_OF)


def months_before(months: int) -> str:
    return f"CAST({CUR} - INTERVAL {months} MONTH AS TIMESTAMP)"


def parse_ts(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime(replace({x}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END")


def parse_d(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({x} AS DATE) END"


def rate(part: str, whole: str) -> str:
    return f"round_even(100.0 * ({part}) / nullif({whole}, 0), 2)"


# --- building blocks (CTE bodies) --------------------------------------------

TYPED_LOG = f"""SELECT {parse_ts('snapshot_ts')} AS snapshot_ts, product_group, channel, status,
    status_group, premium_flag, {parse_d('arrival_period')} AS arrival_period, arrival_age,
    {parse_d('close_period')} AS close_period, n, avg_turnaround FROM closing_log"""

CLEAN = f"SELECT DISTINCT * FROM ({TYPED_LOG}) WHERE snapshot_ts IS NOT NULL"

SLICED = f"""SELECT * FROM ({CLEAN}) WHERE status_group IS NOT NULL
    AND product_group IS NOT NULL AND channel IS NOT NULL"""

LATEST = f"""SELECT * FROM ({CLEAN}) WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM ({CLEAN}))"""

CURRENT_SLICE = f"""SELECT * FROM ({LATEST}) WHERE status_group IS NOT NULL
    AND product_group IS NOT NULL AND channel IS NOT NULL"""

COHORT = f"""SELECT DISTINCT proposal_id, {fold('product_group')} AS product_group FROM proposals
    WHERE arrived_at >= {months_before(9)}"""

MAP_COUNTS = """SELECT proposal_id, count(*) AS k, min(contract_id) AS c
    FROM (SELECT DISTINCT proposal_id, contract_id FROM proposal_contracts) GROUP BY proposal_id"""

COHORT_CONTRACTS = f"""SELECT co.proposal_id, co.product_group,
    CASE WHEN m.k = 1 THEN m.c END AS contract_id
    FROM ({COHORT}) co LEFT JOIN ({MAP_COUNTS}) m ON m.proposal_id = co.proposal_id
    WHERE coalesce(m.k, 0) <= 1"""

ROUTING = f"""SELECT proposal_id, product_group, contract_id,
    CASE WHEN product_group = 'ELET' THEN 'life' WHEN product_group IS NOT NULL THEN 'nonlife' END AS route
    FROM ({COHORT_CONTRACTS})"""

ELIGIBLE = """SELECT a.allocation_id, a.proposal_id, a.receipt_id, a.booked_at, r.payment_mode,
    r.receipt_type, r.movement_code, r.paid_at, r.received_at
    FROM (SELECT DISTINCT allocation_id, proposal_id, receipt_id, booked_at FROM life_allocations
          WHERE entity_type = 'Premium' AND allocation_status = 'normal' AND country = 'HU'
            AND currency = 'HUF') a
    JOIN (SELECT DISTINCT receipt_id, payment_mode, receipt_type, movement_code, paid_at, received_at
          FROM life_receipts WHERE receipt_type IN ('propprem', 'reguprem')) r
      ON a.receipt_id = r.receipt_id"""

NONLIFE = f"""SELECT k.proposal_id, k.contract_id, min(l.paid_at) AS paid_at,
    min(l.received_at) AS received_at, min(l.booked_at) AS booked_at
    FROM (SELECT DISTINCT proposal_id, contract_id FROM ({ROUTING})
          WHERE route = 'nonlife' AND contract_id IS NOT NULL) k
    JOIN nonlife_ledger l ON l.contract_id = k.contract_id
    GROUP BY k.proposal_id, k.contract_id"""

LIFE = f"""SELECT k.proposal_id, k.contract_id, min(e.paid_at) AS paid_at,
    min(e.received_at) AS received_at, min(e.booked_at) AS booked_at
    FROM (SELECT DISTINCT proposal_id, contract_id FROM ({ROUTING}) WHERE route = 'life') k
    JOIN ({ELIGIBLE}) e ON e.proposal_id = k.proposal_id
    GROUP BY k.proposal_id, k.contract_id"""

FIRST_PREMIUM = f"SELECT * FROM ({NONLIFE}) UNION SELECT * FROM ({LIFE})"

SCOPE_SNAPSHOT = f"""SELECT * FROM (
      SELECT p.*, {arrival_period('p.arrived_at')} AS arrival_period,
             {close_period('p.closed_at')} AS close_period
      FROM (SELECT DISTINCT * FROM proposals WHERE arrived_at >= {months_before(4)}) p)
    WHERE (close_period IS NULL OR close_period = {CUR}) AND arrival_period <= {CUR}"""

SNAPSHOT = f"""SELECT date_trunc('hour', {AS_OF}) AS snapshot_ts, s.proposal_id,
    {fold('s.product_group')} AS product_group, {channel('s.channel_code')} AS channel,
    {fold('s.status_group')} AS status_group, {fold('s.status')} AS status, s.turnaround_days,
    s.arrived_at, s.closed_at, s.arrival_period, s.close_period, f.paid_at, f.received_at, f.booked_at
    FROM ({SCOPE_SNAPSHOT}) s LEFT JOIN ({FIRST_PREMIUM}) f ON f.proposal_id = s.proposal_id"""

AGED = f"""SELECT s.*, CASE WHEN s.arrival_period < (SELECT max(close_period) FROM ({SNAPSHOT}))
    THEN 'Korabbi' ELSE 'Aktualis' END AS arrival_age FROM ({SNAPSHOT}) s"""

ROLLUP = f"""SELECT snapshot_ts, product_group, channel, status, status_group,
    CASE WHEN booked_at IS NOT NULL THEN 'I' ELSE 'N' END AS premium_flag, arrival_period,
    arrival_age, close_period, count(*) AS n,
    CASE WHEN count(turnaround_days) = count(*) THEN avg(turnaround_days) END AS avg_turnaround
    FROM ({AGED}) GROUP BY ALL"""

SCOPE_CONTRACT = f"""SELECT * FROM (
      SELECT p.*, {arrival_period('p.arrived_at')} AS arrival_period,
             {close_period('p.closed_at')} AS close_period
      FROM (SELECT DISTINCT * FROM proposals WHERE arrived_at >= TIMESTAMP '2018-01-01') p)
    WHERE (close_period IS NULL OR close_period = {CUR}) AND arrival_period <= {CUR}"""

SCOPE_WITH_CONTRACT = f"""SELECT s.*, CASE WHEN m.k = 1 THEN m.c END AS contract_id
    FROM ({SCOPE_CONTRACT}) s LEFT JOIN ({MAP_COUNTS}) m ON m.proposal_id = s.proposal_id
    WHERE coalesce(m.k, 0) <= 1"""

BY_CONTRACT = f"""SELECT l.contract_id, min(l.paid_at) AS paid_at, min(l.received_at) AS received_at,
      min(l.booked_at) AS booked_at
    FROM (SELECT DISTINCT contract_id FROM ({SCOPE_WITH_CONTRACT})
          WHERE {fold('product_group')} IS NOT NULL AND {fold('product_group')} <> 'ELET'
            AND contract_id IS NOT NULL) k
    JOIN nonlife_ledger l ON l.contract_id = k.contract_id GROUP BY l.contract_id
    UNION
    SELECT k.contract_id, min(e.paid_at), min(e.received_at), min(e.booked_at)
    FROM (SELECT DISTINCT proposal_id, contract_id FROM ({SCOPE_WITH_CONTRACT})
          WHERE {fold('product_group')} = 'ELET') k
    JOIN ({ELIGIBLE}) e ON e.proposal_id = k.proposal_id GROUP BY k.contract_id"""

BACKLOG = f"""SELECT snapshot_ts, CAST(sum(CASE WHEN status_group <> 'Feldolgozott' THEN n ELSE 0 END) AS BIGINT) AS backlog,
    CAST(sum(n) AS BIGINT) AS volume FROM ({SLICED}) GROUP BY snapshot_ts"""

EARLIEST_ARRIVAL = """SELECT proposal_id, min(arrived_at) AS arrived_at FROM proposals
    WHERE arrived_at IS NOT NULL GROUP BY proposal_id"""

LAGS = f"""SELECT r.route, (epoch_us(r.booked_at) - epoch_us(a.arrived_at)) / 86400000000.0 AS lag_days
    FROM (SELECT *, 'nonlife' AS route FROM ({NONLIFE}) UNION ALL SELECT *, 'life' FROM ({LIFE})) r
    JOIN ({EARLIEST_ARRIVAL}) a ON a.proposal_id = r.proposal_id WHERE r.booked_at IS NOT NULL"""

# Stays by grouping a proposal's snapshots on the number of status changes so far.
STAYS = """WITH seen AS (SELECT DISTINCT proposal_id, snapshot_ts, status_group, status FROM proposal_snapshots),
    clear AS (SELECT * FROM seen WHERE proposal_id NOT IN (
      SELECT proposal_id FROM seen GROUP BY proposal_id, snapshot_ts HAVING count(*) > 1)),
    marked AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR status_group IS DISTINCT FROM lag(status_group) OVER w
      OR status IS DISTINCT FROM lag(status) OVER w THEN 1 ELSE 0 END AS starts
      FROM clear WINDOW w AS (PARTITION BY proposal_id ORDER BY snapshot_ts)),
    numbered AS (SELECT *, sum(starts) OVER (PARTITION BY proposal_id ORDER BY snapshot_ts) AS stay FROM marked),
    stays AS (SELECT proposal_id, stay, any_value(status_group) AS status_group, any_value(status) AS status,
      min(snapshot_ts) AS valid_from, max(snapshot_ts) AS last_seen FROM numbered GROUP BY proposal_id, stay)
    SELECT s.*, n.valid_from AS valid_to, n.status_group AS next_status_group, n.status AS next_status
    FROM stays s LEFT JOIN stays n ON n.proposal_id = s.proposal_id AND n.stay = s.stay + 1"""


def snapshot_at_or_before(ts: str) -> str:
    return f"(SELECT max(snapshot_ts) FROM proposal_snapshots WHERE snapshot_ts <= TIMESTAMP '{ts}')"


def groups_at(ts: str) -> str:
    return (f"SELECT proposal_id, min(status_group) AS g, max(snapshot_ts) AS ts, "
            f"count(DISTINCT coalesce('=' || status_group, '')) AS k FROM proposal_snapshots "
            f"WHERE snapshot_ts = {snapshot_at_or_before(ts)} GROUP BY proposal_id")


# --- the queries ---------------------------------------------------------------

CURRENT_PERIOD = f"""SELECT CAST(date_trunc('month', m) AS DATE) AS current_period, m AS next_close_cutoff
    FROM (SELECT min(close_cutoff) AS m FROM cutoff_calendar WHERE close_cutoff >= CAST({AS_OF} AS DATE))"""

PROPOSAL_PERIODS = f"""SELECT p.proposal_id, p.arrived_at, p.closed_at,
    {arrival_period('p.arrived_at')} AS arrival_period, {close_period('p.closed_at')} AS close_period
    FROM (SELECT DISTINCT proposal_id, arrived_at, closed_at FROM proposals) p"""

ASCII_FOLD_VALUES = f"""SELECT raw, {fold('raw')} AS folded FROM (
    SELECT product_group AS raw FROM proposals UNION SELECT status_group FROM proposals
    UNION SELECT status FROM proposals) WHERE raw IS NOT NULL"""

NORMALIZE_PROPOSALS = f"""SELECT proposal_id, {fold('product_group')} AS product_group, channel_code,
    {fold('status_group')} AS status_group, {fold('status')} AS status, arrived_at, closed_at,
    turnaround_days FROM (SELECT DISTINCT * FROM proposals)"""

CHANNEL_CATEGORY = f"""SELECT DISTINCT proposal_id, channel_code, {channel('channel_code')} AS channel
    FROM proposals"""

SNAPSHOT_LOOKBACK = f"SELECT DISTINCT * FROM proposals WHERE arrived_at >= {months_before(4)}"

PROPOSALS_SINCE = "SELECT DISTINCT * FROM proposals WHERE arrived_at >= TIMESTAMP '2018-01-01'"

PERIOD_ARRIVALS = f"""SELECT arrival_period, {fold('product_group')} AS product_group, count(*) AS arrived,
    CAST(sum(CASE WHEN {fold('status_group')} = 'Feldolgozott' THEN 1 ELSE 0 END) AS BIGINT) AS processed,
    CAST(sum(CASE WHEN closed_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS open,
    CAST(sum(CASE WHEN close_period = arrival_period THEN 1 ELSE 0 END) AS BIGINT) AS closed_in_period
    FROM (SELECT p.*, {arrival_period('p.arrived_at')} AS arrival_period,
                 {close_period('p.closed_at')} AS close_period
          FROM (SELECT DISTINCT * FROM proposals) p)
    WHERE arrival_period IS NOT NULL GROUP BY 1, 2"""

QUERIES = {
    "current_period": CURRENT_PERIOD,
    "proposal_periods": PROPOSAL_PERIODS,
    "proposal_periods_sql": PROPOSAL_PERIODS,
    "ascii_fold_values": ASCII_FOLD_VALUES,
    "normalize_proposals": NORMALIZE_PROPOSALS,
    "channel_category": CHANNEL_CATEGORY,
    "snapshot_lookback": SNAPSHOT_LOOKBACK,
    "proposals_since": PROPOSALS_SINCE,
    "period_arrivals": PERIOD_ARRIVALS,
    "premium_cohort": COHORT,
    "cohort_contracts": COHORT_CONTRACTS,
    "product_routing": ROUTING,
    "eligible_life_allocations": ELIGIBLE,
    "distinct_receipts": """SELECT DISTINCT receipt_id, payment_mode, receipt_type, movement_code,
        paid_at, received_at FROM life_receipts""",
    "first_nonlife_premium": NONLIFE,
    "first_life_premium": LIFE,
    "first_premium_refresh": FIRST_PREMIUM,
    "streaming_first_premium": FIRST_PREMIUM,
    "first_premium_upsert": FIRST_PREMIUM,
    "first_premium_by_contract": BY_CONTRACT,
    "period_snapshot": SNAPSHOT,
    "arrival_age": f"SELECT proposal_id, arrival_period, arrival_age FROM ({AGED})",
    "snapshot_rollup": ROLLUP,
    "record_snapshot": ROLLUP,
    "closed_without_premium": f"""SELECT DISTINCT proposal_id, product_group, channel, status,
        closed_at, paid_at FROM ({SNAPSHOT}) WHERE status_group = 'Feldolgozott' AND booked_at IS NULL""",
    "backlog_aging": f"""SELECT status_group, CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30'
          WHEN age <= 60 THEN '31-60' ELSE '61+' END AS age_band, count(*) AS n,
          min(arrived_at) AS oldest_arrival
        FROM (SELECT *, date_diff('day', CAST(arrived_at AS DATE), CAST({AS_OF} AS DATE)) AS age
              FROM ({SNAPSHOT}) WHERE status_group IS NULL OR status_group <> 'Feldolgozott')
        GROUP BY 1, 2""",
    "load_history_log": TYPED_LOG,
    "history_compaction": CLEAN,
    "streaming_history_ingest": CLEAN,
    "dimension_values": f"""SELECT DISTINCT 'product_group' AS dimension, product_group AS value
        FROM ({CLEAN}) WHERE product_group IS NOT NULL
        UNION SELECT DISTINCT 'channel', channel FROM ({CLEAN}) WHERE channel IS NOT NULL""",
    "latest_snapshot": LATEST,
    "slice_history": SLICED,
    "total_volume": f"SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS volume FROM ({CURRENT_SLICE})",
    "finished_rate": f"""SELECT {rate("sum(CASE WHEN status_group = 'Feldolgozott' THEN n ELSE 0 END)", "sum(n)")}
        AS rate FROM ({CURRENT_SLICE})""",
    "last_refresh": f"SELECT max(snapshot_ts) AS refreshed_at FROM ({CURRENT_SLICE})",
    "status_breakdown": f"""SELECT status_group, CAST(sum(n) AS BIGINT) AS n FROM ({CURRENT_SLICE})
        GROUP BY status_group""",
    "pending_breakdown": f"""SELECT status_group, status, CAST(sum(n) AS BIGINT) AS n FROM ({CURRENT_SLICE})
        WHERE status_group <> 'Feldolgozott' GROUP BY status_group, status""",
    "status_shift": f"""WITH h AS ({CLEAN}),
        t AS (SELECT max(snapshot_ts) AS latest FROM h),
        p AS (SELECT max(snapshot_ts) AS prev FROM h, t WHERE snapshot_ts < latest),
        s AS (SELECT h.*, t.latest, p.prev FROM h, t, p
              WHERE prev IS NOT NULL AND snapshot_ts IN (latest, prev) AND status_group IS NOT NULL
                AND product_group IS NOT NULL AND channel IS NOT NULL)
        SELECT any_value(latest) AS snapshot_ts, any_value(prev) AS previous_ts, status_group, status,
            CAST(coalesce(sum(CASE WHEN snapshot_ts = prev THEN n END), 0) AS BIGINT) AS n_previous,
            CAST(coalesce(sum(CASE WHEN snapshot_ts = latest THEN n END), 0) AS BIGINT) AS n_latest,
            CAST(coalesce(sum(CASE WHEN snapshot_ts = latest THEN n END), 0)
                 - coalesce(sum(CASE WHEN snapshot_ts = prev THEN n END), 0) AS BIGINT) AS change
        FROM s GROUP BY status_group, status""",
    "volume_series": f"SELECT snapshot_ts, CAST(sum(n) AS BIGINT) AS volume FROM ({SLICED}) GROUP BY 1",
    "streaming_volume_series": f"SELECT snapshot_ts, CAST(sum(n) AS BIGINT) AS volume FROM ({SLICED}) GROUP BY 1",
    "burn_rate": f"""SELECT snapshot_ts, backlog, volume AS total, backlog / volume AS to_burn_rate
        FROM ({BACKLOG}) WHERE backlog > 0""",
    "slice_kpis": f"""SELECT product_group, channel, volume, processed, {rate('processed', 'volume')} AS finished_rate
        FROM (SELECT product_group, channel, CAST(sum(n) AS BIGINT) AS volume,
              CAST(sum(CASE WHEN status_group = 'Feldolgozott' THEN n ELSE 0 END) AS BIGINT) AS processed
              FROM ({LATEST}) WHERE status_group IS NOT NULL AND product_group IS NOT NULL GROUP BY 1, 2)""",
    "burn_down_velocity": f"""SELECT snapshot_ts, backlog, volume,
        lag(snapshot_ts) OVER w AS prev_snapshot_ts, backlog - lag(backlog) OVER w AS backlog_change,
        (epoch_us(snapshot_ts) - epoch_us(lag(snapshot_ts) OVER w)) / 3600000000.0 AS hours
        FROM ({BACKLOG}) WINDOW w AS (ORDER BY snapshot_ts)""",
    "daily_progress": f"""SELECT CAST(snapshot_ts AS DATE) AS day, count(*) AS snapshots,
        arg_min(backlog, snapshot_ts) AS first_backlog, arg_max(backlog, snapshot_ts) AS last_backlog,
        arg_min(backlog, snapshot_ts) - arg_max(backlog, snapshot_ts) AS burned
        FROM ({BACKLOG}) GROUP BY 1""",
    "period_close_summary": f"""WITH stamps AS (
          SELECT snapshot_ts, {cur_of('snapshot_ts')} AS period FROM (SELECT DISTINCT snapshot_ts FROM ({CLEAN}))),
        per AS (SELECT period, count(*) AS snapshots, min(snapshot_ts) AS first_snapshot,
                max(snapshot_ts) AS last_snapshot FROM stamps WHERE period IS NOT NULL GROUP BY period),
        at_ts AS (SELECT snapshot_ts, sum(n) AS volume,
               sum(CASE WHEN status_group = 'Feldolgozott' THEN n ELSE 0 END) AS processed
               FROM ({SLICED}) GROUP BY snapshot_ts)
        SELECT per.period, per.snapshots, per.first_snapshot, per.last_snapshot,
          CAST(coalesce(a.volume, 0) AS BIGINT) AS volume,
          CAST(coalesce(a.processed, 0) AS BIGINT) AS processed,
          {rate("a.processed", "a.volume")} AS finished_rate
        FROM per LEFT JOIN at_ts a ON a.snapshot_ts = per.last_snapshot""",
    "backlog_burn_forecast": f"""WITH stamps AS (
          SELECT snapshot_ts, {cur_of('snapshot_ts')} AS period FROM (SELECT DISTINCT snapshot_ts FROM ({CLEAN}))),
        p AS (SELECT period FROM stamps WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM stamps)),
        pts AS (SELECT s.snapshot_ts, coalesce(b.backlog, 0) AS y FROM stamps s
                LEFT JOIN ({BACKLOG}) b ON b.snapshot_ts = s.snapshot_ts
                WHERE s.period = (SELECT period FROM p)),
        xy AS (SELECT (epoch_us(snapshot_ts) - epoch_us((SELECT min(snapshot_ts) FROM pts))) / 3600000000.0 AS x,
               CAST(y AS DOUBLE) AS y FROM pts),
        fit AS (SELECT count(*) AS points, count(DISTINCT x) AS nx, regr_intercept(y, x) AS b0,
                regr_slope(y, x) AS b1 FROM xy)
        SELECT (SELECT period FROM p) AS period, points,
          CASE WHEN nx >= 2 THEN b0 END AS intercept, CASE WHEN nx >= 2 THEN b1 END AS slope,
          CASE WHEN nx >= 2 AND b1 < 0 THEN -b0 / b1 END AS zero_after_hours FROM fit""",
    "history_write_mode": f"""WITH h AS (SELECT max(snapshot_ts) AS newest_snapshot FROM ({TYPED_LOG})),
        r AS (SELECT CAST(min(close_cutoff) + INTERVAL 1 DAY AS TIMESTAMP) AS next_rollover
              FROM cutoff_calendar WHERE CAST(close_cutoff AS TIMESTAMP) > {AS_OF})
        SELECT newest_snapshot, next_rollover,
          CASE WHEN newest_snapshot IS NULL OR next_rollover IS NULL OR newest_snapshot < next_rollover
               THEN 'append' ELSE 'overwrite' END AS mode FROM h, r""",
    "duplicated_snapshots": f"""SELECT snapshot_ts, sum(k) AS rows, count(*) AS distinct_rows FROM (
          SELECT *, count(*) AS k FROM ({TYPED_LOG}) WHERE snapshot_ts IS NOT NULL GROUP BY ALL)
        GROUP BY snapshot_ts HAVING max(k) > 1""",
    "missing_snapshots": f"""WITH stamps AS (SELECT DISTINCT snapshot_ts FROM ({TYPED_LOG}) WHERE snapshot_ts IS NOT NULL),
        days AS (SELECT DISTINCT CAST(snapshot_ts AS DATE) AS d FROM stamps WHERE isodow(snapshot_ts) <= 5)
        SELECT CAST(d AS TIMESTAMP) + h * INTERVAL 1 HOUR AS snapshot_ts
        FROM days, range(7, 18) t(h)
        WHERE CAST(d AS TIMESTAMP) + h * INTERVAL 1 HOUR NOT IN (SELECT snapshot_ts FROM stamps)""",
    "off_hours_snapshots": f"""SELECT snapshot_ts, CAST(isodow(snapshot_ts) AS INTEGER) AS iso_weekday,
        CAST(hour(snapshot_ts) AS INTEGER) AS hour, count(*) AS rows, CAST(sum(n) AS BIGINT) AS volume
        FROM ({TYPED_LOG}) WHERE snapshot_ts IS NOT NULL
          AND (isodow(snapshot_ts) >= 6 OR hour(snapshot_ts) < 7 OR hour(snapshot_ts) > 17)
        GROUP BY snapshot_ts""",
    "contract_mapping_conflicts": """SELECT m.proposal_id, count(*) AS map_rows, count(m.contract_id) AS contracts,
        m.proposal_id IN (SELECT proposal_id FROM proposals) AS in_proposals
        FROM (SELECT DISTINCT proposal_id, contract_id FROM proposal_contracts) m
        GROUP BY m.proposal_id HAVING count(*) >= 2""",
    "orphan_ledger_payments": """SELECT contract_id, count(DISTINCT ledger_id) AS entries,
        min(paid_at) AS first_paid, max(paid_at) AS last_paid FROM nonlife_ledger
        WHERE contract_id NOT IN (SELECT contract_id FROM proposal_contracts WHERE contract_id IS NOT NULL)
        GROUP BY contract_id""",
    "duplicate_ledger_rows": """SELECT ledger_id, count(*) AS copies,
        count(DISTINCT (ledger_id, contract_id, paid_at, received_at, booked_at, amount, payment_method)) AS variants
        FROM nonlife_ledger GROUP BY ledger_id HAVING count(*) > 1""",
    "receipt_id_conflicts": """SELECT receipt_id, count(*) AS variants, count(DISTINCT movement_code) AS movement_codes
        FROM (SELECT DISTINCT receipt_id, payment_mode, receipt_type, movement_code, paid_at, received_at
              FROM life_receipts) GROUP BY receipt_id HAVING count(*) > 1""",
    "proposal_duplicates": """SELECT proposal_id, count(*) AS rows,
        count(DISTINCT (proposal_id, product_group, channel_code, status_group, status, arrived_at,
                        closed_at, turnaround_days)) AS distinct_rows
        FROM proposals GROUP BY proposal_id HAVING count(*) > 1""",
    "late_bookings": """SELECT ledger_id, contract_id, paid_at, booked_at,
        (epoch_us(booked_at) - epoch_us(paid_at)) / 86400000000.0 AS delay_days
        FROM (SELECT DISTINCT * FROM nonlife_ledger) WHERE booked_at > paid_at + INTERVAL 30 DAY""",
    "unmatched_allocations": """SELECT DISTINCT allocation_id, proposal_id, receipt_id, booked_at
        FROM life_allocations WHERE receipt_id NOT IN (SELECT receipt_id FROM life_receipts)""",
    "status_close_mismatch": f"""WITH p AS (SELECT proposal_id, {fold('status_group')} AS status_group,
          arrived_at, closed_at FROM (SELECT DISTINCT * FROM proposals))
        SELECT *, 'processed_open' AS issue FROM p WHERE status_group = 'Feldolgozott' AND closed_at IS NULL
        UNION ALL SELECT *, 'closed_unprocessed' FROM p
          WHERE closed_at IS NOT NULL AND (status_group IS NULL OR status_group <> 'Feldolgozott')
        UNION ALL SELECT *, 'closed_before_arrival' FROM p WHERE closed_at < arrived_at""",
    "payment_before_arrival": f"""SELECT f.proposal_id, f.contract_id, a.arrived_at, f.paid_at,
        CAST(date_diff('day', CAST(f.paid_at AS DATE), CAST(a.arrived_at AS DATE)) AS INTEGER) AS days_early
        FROM ({FIRST_PREMIUM}) f JOIN ({EARLIEST_ARRIVAL}) a ON a.proposal_id = f.proposal_id
        WHERE f.paid_at < CAST(CAST(a.arrived_at AS DATE) AS TIMESTAMP)""",
    "premium_coverage": f"""SELECT c.product_group, {arrival_period('a.arrived_at')} AS arrival_period,
        count(DISTINCT c.proposal_id) AS proposals,
        count(DISTINCT CASE WHEN c.proposal_id IN (SELECT proposal_id FROM ({FIRST_PREMIUM})
                                                   WHERE booked_at IS NOT NULL)
                            THEN c.proposal_id END) AS booked,
        count(DISTINCT CASE WHEN c.proposal_id IN (SELECT proposal_id FROM ({FIRST_PREMIUM})
                                                   WHERE booked_at IS NOT NULL)
                            THEN c.proposal_id END) / count(DISTINCT c.proposal_id) AS share
        FROM ({COHORT}) c LEFT JOIN ({EARLIEST_ARRIVAL}) a ON a.proposal_id = c.proposal_id
        GROUP BY 1, 2""",
    "premium_lag_by_route": f"""SELECT route, count(*) AS n, avg(lag_days) AS mean_lag, min(lag_days) AS min_lag,
        max(lag_days) AS max_lag, CAST(sum(CASE WHEN lag_days < 0 THEN 1 ELSE 0 END) AS BIGINT) AS early
        FROM ({LAGS}) GROUP BY route""",
    "contract_status": f"""WITH s AS ({SCOPE_WITH_CONTRACT}),
        bc AS (SELECT contract_id, count(*) AS k, min(paid_at) AS paid_at, min(received_at) AS received_at,
               min(booked_at) AS booked_at FROM ({BY_CONTRACT}) WHERE contract_id IS NOT NULL GROUP BY 1)
        SELECT s.proposal_id, {fold('s.product_group')} AS product_group, {channel('s.channel_code')} AS channel,
          {fold('s.status_group')} AS status_group, {fold('s.status')} AS status, s.arrived_at, s.closed_at,
          s.arrival_period, s.close_period, s.contract_id, bc.paid_at, bc.received_at, bc.booked_at,
          CASE WHEN bc.booked_at IS NOT NULL THEN 'Van konyvelt dij' ELSE 'Nincs konyvelt dij' END AS premium_label
        FROM s LEFT JOIN bc ON bc.contract_id = s.contract_id
        WHERE s.contract_id IS NULL OR coalesce(bc.k, 0) <= 1""",
    "calendar_anomalies": """WITH c AS (SELECT * FROM cutoff_calendar),
        per AS (SELECT period, min(arrival_cutoff) AS min_a, max(arrival_cutoff) AS max_a,
                min(close_cutoff) AS min_c, max(close_cutoff) AS max_c,
                count(DISTINCT (arrival_cutoff, close_cutoff)) AS variants FROM c GROUP BY period)
        SELECT DISTINCT period, issue FROM (
          SELECT period, 'repeated' AS issue FROM c
            GROUP BY period, arrival_cutoff, close_cutoff HAVING count(*) > 1
          UNION ALL SELECT period, 'period_repeated' FROM per WHERE variants >= 2
          UNION ALL SELECT period, 'null_cutoff' FROM c WHERE arrival_cutoff IS NULL OR close_cutoff IS NULL
          UNION ALL SELECT period, 'close_before_arrival' FROM c WHERE close_cutoff < arrival_cutoff
          UNION ALL SELECT period, 'not_month_start' FROM c WHERE day(period) <> 1
          UNION ALL SELECT period, 'other_month' FROM c
            WHERE date_trunc('month', arrival_cutoff) <> date_trunc('month', period)
               OR date_trunc('month', close_cutoff) <> date_trunc('month', period)
          UNION ALL SELECT p.period, 'out_of_order' FROM per p WHERE EXISTS (
            SELECT 1 FROM per q WHERE q.period < p.period
              AND (q.max_a >= p.min_a OR q.max_c >= p.min_c)))""",
    # Day by day, in both directions.
    "working_day_turnaround": f"""SELECT proposal_id, arrived_at, closed_at, CASE WHEN b >= a
          THEN len(list_filter(generate_series(a + INTERVAL 1 DAY, b, INTERVAL 1 DAY), lambda d: isodow(d) < 6))
          ELSE -len(list_filter(generate_series(b + INTERVAL 1 DAY, a, INTERVAL 1 DAY), lambda d: isodow(d) < 6)) END AS working_days
        FROM (SELECT DISTINCT proposal_id, arrived_at, closed_at, date_trunc('day', arrived_at) AS a,
                date_trunc('day', coalesce(closed_at, {AS_OF})) AS b FROM proposals)""",
    "open_proposals_timeline": """WITH c AS (SELECT DISTINCT proposal_id, arrived_at, closed_at FROM proposals
          WHERE arrived_at IS NOT NULL AND (closed_at IS NULL OR closed_at >= arrived_at)),
        e AS (SELECT arrived_at AS "at", 1 AS a, 0 AS z FROM c UNION ALL SELECT closed_at, 0, 1 FROM c WHERE closed_at IS NOT NULL),
        m AS (SELECT "at", CAST(sum(a) AS BIGINT) AS arrived, CAST(sum(z) AS BIGINT) AS closed FROM e GROUP BY "at")
        SELECT "at", arrived, closed, (SELECT count(*) FROM c WHERE c.arrived_at <= m."at")
          - (SELECT count(*) FROM c WHERE c.closed_at <= m."at") AS open FROM m""",
    "concurrent_proposals": """WITH s AS (SELECT DISTINCT m.contract_id, p.proposal_id, p.arrived_at AS a, p.closed_at AS z
          FROM proposals p JOIN proposal_contracts m ON m.proposal_id = p.proposal_id
          WHERE m.contract_id IS NOT NULL AND p.arrived_at IS NOT NULL AND (p.closed_at IS NULL OR p.closed_at > p.arrived_at))
        SELECT DISTINCT x.contract_id, x.proposal_id, y.proposal_id AS other_proposal_id,
          greatest(x.a, y.a) AS overlap_from, least(x.z, y.z) AS overlap_to
        FROM s x JOIN s y ON x.contract_id = y.contract_id AND x.proposal_id < y.proposal_id
        WHERE (x.z IS NULL OR x.z > y.a) AND (y.z IS NULL OR y.z > x.a)""",
    "closing_pace": f"""WITH p AS ({PROPOSAL_PERIODS}),
        d AS (SELECT day, date_trunc('month', c) AS period, CAST(c - day AS INTEGER) AS days_left FROM (
          SELECT day, (SELECT min(close_cutoff) FROM cutoff_calendar WHERE close_cutoff >= day) AS c
          FROM (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-11-21', INTERVAL 1 DAY)) AS DATE) AS day))),
        v AS (SELECT day, d.period, days_left, count(*) AS volume,
            count(*) FILTER (WHERE CAST(closed_at AS DATE) <= day) AS processed
          FROM d JOIN p ON CAST(arrived_at AS DATE) <= day AND arrived_at >= d.period - INTERVAL 4 MONTH
            AND arrival_period <= d.period AND (close_period IS NULL OR close_period >= d.period) GROUP BY 1, 2, 3),
        r AS (SELECT *, 100.0 * processed / volume AS rate FROM v)
        SELECT day, CAST(period AS DATE) AS period, days_left, volume, processed, rate AS finished_rate,
          (SELECT avg(o.rate) FROM r o WHERE o.period < r.period AND o.days_left = r.days_left) AS earlier_rate FROM r""",
    "backlog_bridge": """WITH t AS (SELECT max(snapshot_ts) FILTER (WHERE snapshot_ts <= TIMESTAMP '2025-11-14 17:00:00') AS b,
            max(snapshot_ts) FILTER (WHERE snapshot_ts <= TIMESTAMP '2025-11-21 17:00:00') AS a FROM proposal_snapshots),
        s AS (SELECT proposal_id, product_group, snapshot_ts,
            CASE WHEN bool_or(status_group IS DISTINCT FROM 'Feldolgozott') THEN 'open' ELSE 'done' END AS state
          FROM proposal_snapshots GROUP BY 1, 2, 3),
        k AS (SELECT c.proposal_id, c.product_group, coalesce(x.state, 'absent') AS was, coalesce(y.state, 'absent') AS now
          FROM (SELECT DISTINCT proposal_id, product_group FROM s) c CROSS JOIN t
          LEFT JOIN s x ON x.proposal_id = c.proposal_id AND x.product_group IS NOT DISTINCT FROM c.product_group AND x.snapshot_ts = t.b
          LEFT JOIN s y ON y.proposal_id = c.proposal_id AND y.product_group IS NOT DISTINCT FROM c.product_group AND y.snapshot_ts = t.a
          WHERE t.b IS NOT NULL AND t.a IS NOT NULL)
        SELECT product_group, count(*) FILTER (WHERE was = 'open') AS open_before,
          count(*) FILTER (WHERE was = 'absent' AND now = 'open') AS entered, count(*) FILTER (WHERE was = 'done' AND now = 'open') AS reopened,
          count(*) FILTER (WHERE was = 'open' AND now = 'done') AS processed, count(*) FILTER (WHERE was = 'open' AND now = 'absent') AS dropped,
          count(*) FILTER (WHERE now = 'open') AS open_after FROM k WHERE 'open' IN (was, now) GROUP BY 1""",
    "status_at_payment": f"""WITH h AS ({STAYS}), r AS ({ROUTING}),
        pay AS (SELECT DISTINCT 'nonlife' AS route, r.proposal_id, l.ledger_id AS payment_id, l.booked_at
            FROM r JOIN nonlife_ledger l ON l.contract_id = r.contract_id WHERE r.route = 'nonlife'
          UNION SELECT 'life', r.proposal_id, e.allocation_id, e.booked_at
            FROM r JOIN ({ELIGIBLE}) e ON e.proposal_id = r.proposal_id WHERE r.route = 'life')
        SELECT p.route, p.proposal_id, p.payment_id, p.booked_at, s.valid_from AS status_since, s.status_group, s.status
        FROM pay p LEFT JOIN h s ON s.proposal_id = p.proposal_id AND s.valid_from = (
          SELECT max(valid_from) FROM h WHERE h.proposal_id = p.proposal_id AND h.valid_from <= p.booked_at)
        WHERE p.booked_at >= (SELECT min(snapshot_ts) FROM proposal_snapshots)""",
    "streaming_stalled_proposals": f"""SELECT h.proposal_id, h.status_group, h.status, h.valid_from AS stalled_since,
          min(s.snapshot_ts) AS noticed_at
        FROM ({STAYS}) h JOIN proposal_snapshots s ON s.proposal_id = h.proposal_id
          AND s.snapshot_ts BETWEEN h.valid_from + INTERVAL 168 HOUR AND h.last_seen
        WHERE h.status_group IS DISTINCT FROM 'Feldolgozott' GROUP BY ALL""",
    "orphan_payment_candidates": """WITH o AS (SELECT DISTINCT contract_id FROM nonlife_ledger WHERE contract_id NOT IN (
            SELECT contract_id FROM proposal_contracts WHERE contract_id IS NOT NULL)),
        k AS (SELECT DISTINCT contract_id AS known FROM proposal_contracts WHERE contract_id IS NOT NULL)
        SELECT contract_id, known AS known_contract_id, count(*) OVER (PARTITION BY contract_id) AS candidates
        FROM o JOIN k ON levenshtein(contract_id, known) = 1""",
    "record_proposal_snapshot": f"""SELECT * FROM proposal_snapshots
        WHERE snapshot_ts <> date_trunc('hour', {AS_OF})
        UNION ALL SELECT DISTINCT snapshot_ts, proposal_id, product_group, channel, status_group, status
        FROM ({SNAPSHOT})""",
    "proposal_status_history": f"""SELECT proposal_id, status_group, status, valid_from, last_seen, valid_to
        FROM ({STAYS})""",
    "status_flow": f"""SELECT status_group, status, next_status_group, next_status, count(*) AS moves,
        count(DISTINCT proposal_id) AS proposals,
        avg((epoch_us(valid_to) - epoch_us(valid_from)) / 86400000000.0) AS mean_days
        FROM ({STAYS}) WHERE valid_to IS NOT NULL GROUP BY 1, 2, 3, 4""",
    "proposal_status_changes": f"""SELECT b.proposal_id, b.ts AS before_ts, a.ts AS after_ts,
        b.g AS status_group_before, a.g AS status_group_after
        FROM ({groups_at('2025-11-14 17:00:00')}) b JOIN ({groups_at('2025-11-21 17:00:00')}) a
          ON a.proposal_id = b.proposal_id
        WHERE a.k = 1 AND b.k = 1 AND a.g IS DISTINCT FROM b.g""",
    "commission_basis": f"""SELECT channel_code, {channel('channel_code')} AS channel,
        count(DISTINCT proposal_id) AS proposals,
        count(DISTINCT CASE WHEN g = 'Feldolgozott' THEN proposal_id END) AS processed,
        count(DISTINCT CASE WHEN g = 'Feldolgozott' AND booked_at IS NOT NULL THEN proposal_id END) AS processed_paid,
        count(DISTINCT CASE WHEN g IS DISTINCT FROM 'Feldolgozott' THEN proposal_id END) AS pending
        FROM (SELECT s.channel_code, s.proposal_id, {fold('s.status_group')} AS g, f.booked_at
              FROM ({SCOPE_SNAPSHOT}) s LEFT JOIN ({FIRST_PREMIUM}) f ON f.proposal_id = s.proposal_id)
        GROUP BY channel_code""",
    # The chance of each backlog age is the product of 1 - closed / at risk over the days up to the cutoff.
    "closing_forecast": f"""WITH p AS (SELECT n.*, {arrival_period('n.arrived_at')} AS arrival_period,
          coalesce(closed_at <= {AS_OF}, false) AS closed FROM ({NORMALIZE_PROPOSALS}) n WHERE arrived_at <= {AS_OF}),
        aged AS (SELECT *, date_diff('day', CAST(arrived_at AS DATE),
          CAST(CASE WHEN closed THEN closed_at ELSE {AS_OF} END AS DATE)) AS age FROM p),
        used AS (SELECT * FROM aged WHERE age >= 0),
        days AS (SELECT product_group, age, count(*) FILTER (WHERE closed) AS c,
          count(*) FILTER (WHERE NOT closed AND arrived_at >= {months_before(4)} AND arrival_period <= {CUR}) AS backlog
          FROM used GROUP BY 1, 2),
        factors AS (SELECT d.*, 1 - d.c / (SELECT count(*) FROM used u
          WHERE u.product_group IS NOT DISTINCT FROM d.product_group AND u.age >= d.age) AS f FROM days d),
        h AS (SELECT date_diff('day', CAST({AS_OF} AS DATE), next_close_cutoff) AS h FROM ({CURRENT_PERIOD})),
        chances AS (SELECT b.product_group, b.age, b.backlog, 1 - coalesce(product(k.f), 1) AS chance
          FROM factors b CROSS JOIN h LEFT JOIN factors k ON k.product_group IS NOT DISTINCT FROM b.product_group
            AND k.age > b.age AND k.age <= b.age + h.h
          WHERE b.backlog > 0 GROUP BY ALL)
        SELECT product_group, CAST(sum(backlog) AS BIGINT) AS backlog, sum(backlog * chance) AS expected_closed
        FROM chances GROUP BY 1""",
}
