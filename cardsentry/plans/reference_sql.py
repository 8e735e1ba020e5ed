"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is a complete query over the tables registered as views under their
table names (card_transactions, card_locks, txn_messages, ...).  The tests run these
in DuckDB and compare them with the Spark jobs; they are plain row-by-row
statements of the rules, not a second implementation to run at scale.  Settings
are the deployed ones: window 60 s, count 5, small 1, large 950, time 30 s.
"""

from __future__ import annotations


def _transaction_text(t: str = "t") -> str:
    """SQL of the transaction debug text, nulls printed as null."""

    def v(col: str) -> str:
        return f"coalesce(CAST({t}.{col} AS VARCHAR), 'null')"

    return (
        "'Transaction{transactionTs=' || " + v("transactionTs")
        + " || ', transactionId=''' || " + v("transactionId")
        + " || ''', cardNumber=''' || " + v("cardNumber")
        + " || ''', customerId=''' || " + v("customerId")
        + " || ''', atmId=''' || " + v("atmId")
        + " || ''', amount=' || " + v("amount") + " || '}'"
    )


def _floor(ts: str, size: str) -> str:
    return f"({ts} - ((({ts}) % ({size})) + ({size})) % ({size}))"


LOCK_TIMES = """
SELECT cardNumber,
       CASE WHEN count(*) = count(lockedAtMs) THEN min(lockedAtMs) END AS lockedAtMs
FROM card_locks WHERE cardNumber IS NOT NULL GROUP BY cardNumber
"""

LOCKED_CARD_REGISTRY = """
SELECT cardNumber,
       CASE WHEN count(*) = count(lockedAtMs) THEN min(lockedAtMs) END AS lockedAtMs,
       max({'s': seq, 'c': customerId}).c AS customerId,
       max(seq) AS last_seq,
       count(*) AS lock_rows
FROM card_locks WHERE cardNumber IS NOT NULL GROUP BY cardNumber
"""


def _locked_alerts(tx: str, locks: str, respect_time: bool) -> str:
    time_cond = " AND (l.lockedAtMs IS NULL OR l.lockedAtMs <= t.transactionTs)" if respect_time else ""
    return f"""
SELECT t.seq AS seq, 'LOCKED_CARD' AS type,
       'Suspicious transaction ' || {_transaction_text('t')} AS msg,
       t.customerId AS customerId, t.transactionId AS transactionId, t.transactionTs AS alertTs
FROM ({tx}) t
WHERE EXISTS (SELECT 1 FROM ({locks}) l WHERE l.cardNumber = t.cardNumber{time_cond})
"""


def _order_key(order: str) -> str:
    """A single comparable SQL value for a comma-separated ORDER BY list."""
    cols = [c.strip() for c in order.split(",")]
    if len(cols) == 1:
        return cols[0]
    return "{" + ", ".join(f"'k{i}': {c}" for i, c in enumerate(cols)) + "}"


def _window_counts(tx: str, window_ms: int, order: str = "seq") -> str:
    return f"""
SELECT customerId, window_start, window_start + {window_ms} AS window_end, count(*) AS txn_count,
       min({{'o': {_order_key(order)}, 't': transactionId}}).t AS first_transaction_id
FROM (SELECT *, {_floor('transactionTs', str(window_ms))} AS window_start FROM ({tx}) x)
GROUP BY customerId, window_start
"""


def _excessive(tx: str, window_ms: int = 60000, min_count: int = 5, order: str = "seq") -> str:
    return f"""
SELECT 'EXCESSIVE_TRANSACTIONS' AS type,
       'Excessive transactions for customer=' || coalesce(customerId, 'null') AS msg,
       customerId, first_transaction_id AS transactionId, window_end AS alertTs
FROM ({_window_counts(tx, window_ms, order)}) w WHERE txn_count >= {min_count}
"""


def _scam(tx: str, order: str = "seq", clock: str = "transactionTs", small=1, large=950, limit_ms=30000,
          keep_seq: bool = True) -> str:
    seq = "seq, " if keep_seq else ""
    return f"""
SELECT {seq}'SCAM' AS type, 'Suspicious operations for customer ' || coalesce(customerId, 'null') AS msg,
       customerId, transactionId, {clock} AS alertTs
FROM (SELECT *, lag(amount) OVER w AS prev_amount, lag({clock}) OVER w AS prev_clock
      FROM ({tx}) x WINDOW w AS (PARTITION BY customerId ORDER BY {order}))
WHERE prev_amount <= {small} AND amount > {large} AND {clock} - prev_clock < {limit_ms}
"""


def all_alerts_sql(
    tx: str,
    locks: str,
    *,
    order: str = "seq",
    respect_time: bool = True,
    window_s: int = 60,
    min_count: int = 5,
    small: int = 1,
    large: int = 950,
    time_s: int = 30,
) -> str:
    """SQL of the three rules' alerts over a transactions query and a per-card lock-times query."""
    locked = _locked_alerts(tx, locks, respect_time)
    excessive = _excessive(tx, window_s * 1000, min_count, order=order)
    scam = _scam(tx, order=order, small=small, large=large, limit_ms=time_s * 1000, keep_seq=False)
    return f"""
SELECT type, msg, customerId, transactionId, alertTs FROM ({locked})
UNION ALL
SELECT type, msg, customerId, transactionId, alertTs FROM ({excessive})
UNION ALL
SELECT type, msg, customerId, transactionId, alertTs FROM ({scam})
"""


_all_alerts = all_alerts_sql


TX = "SELECT * FROM card_transactions"

LOCKED_CARD_ALERTS = _locked_alerts(TX, LOCK_TIMES, True)

LOCKED_CARD_BLOCKLIST_ALERTS = _locked_alerts(TX, LOCK_TIMES, False)

CUSTOMER_WINDOW_COUNTS = _window_counts(TX, 60000)

EXCESSIVE_ALERTS = _excessive(TX)

SCAM_ALERTS = _scam(TX)

SCAM_ALERTS_ARRIVAL_CLOCK = _scam(TX, clock="arrivalMs")

ALL_ALERTS = _all_alerts(TX, LOCK_TIMES)

CUSTOMER_ALERT_SUMMARY = f"""
SELECT customerId,
       count(*) FILTER (WHERE type = 'LOCKED_CARD') AS locked_card,
       count(*) FILTER (WHERE type = 'EXCESSIVE_TRANSACTIONS') AS excessive,
       count(*) FILTER (WHERE type = 'SCAM') AS scam,
       count(*) AS total
FROM ({ALL_ALERTS}) a GROUP BY customerId
"""

ALERT_COUNTS_BY_HOUR = f"""
SELECT type, {_floor('alertTs', '3600000')} AS hour_start, count(*) AS alerts
FROM ({ALL_ALERTS}) a GROUP BY ALL
"""

_LOCKED_TX = f"""
SELECT t.* FROM card_transactions t
WHERE EXISTS (SELECT 1 FROM ({LOCK_TIMES}) l
              WHERE l.cardNumber = t.cardNumber AND (l.lockedAtMs IS NULL OR l.lockedAtMs <= t.transactionTs))
"""

ATM_ALERT_COUNTS = f"""
SELECT atmId, count(*) AS alerts, count(DISTINCT cardNumber) AS cards, sum(amount)::BIGINT AS amount
FROM ({_LOCKED_TX}) x GROUP BY atmId
"""

LOCKED_CARD_EXPOSURE = f"""
SELECT l.cardNumber, l.lockedAtMs,
       count(t.seq) AS uses_after_lock,
       coalesce(sum(t.amount), 0)::BIGINT AS amount_after_lock,
       min(t.transactionTs) AS first_use_ms,
       max(t.transactionTs) AS last_use_ms,
       count(DISTINCT t.customerId) AS customers
FROM ({LOCK_TIMES}) l
LEFT JOIN card_transactions t
  ON t.cardNumber = l.cardNumber AND (l.lockedAtMs IS NULL OR t.transactionTs >= l.lockedAtMs)
GROUP BY l.cardNumber, l.lockedAtMs
"""

LOCK_CUSTOMER_MISMATCH = """
SELECT l.seq, l.cardNumber, l.customerId AS lock_customer,
       (SELECT count(DISTINCT t.customerId) FROM card_transactions t WHERE t.cardNumber = l.cardNumber)
         AS txn_customers
FROM card_locks l
WHERE l.cardNumber IS NOT NULL AND l.customerId IS NOT NULL
  AND EXISTS (SELECT 1 FROM card_transactions t WHERE t.cardNumber = l.cardNumber)
  AND NOT EXISTS (SELECT 1 FROM card_transactions t
                  WHERE t.cardNumber = l.cardNumber AND t.customerId = l.customerId)
"""

REDELIVERED_TRANSACTIONS = """
SELECT transactionId, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT {'a': transactionTs, 'b': cardNumber, 'c': customerId, 'd': atmId, 'e': amount}) = 1
         AS identical,
       max(arrivalMs) - min(arrivalMs) AS spread_ms
FROM card_transactions WHERE transactionId IS NOT NULL
GROUP BY transactionId HAVING count(*) > 1
"""

EXCESSIVE_THRESHOLD_SWEEP = f"""
WITH sizes AS (SELECT unnest([15, 60, 300, 3600, 86400]) AS window_s),
thresholds AS (SELECT unnest(range(2, 21)) AS threshold),
pairs AS (
  SELECT s.window_s, t.customerId, {_floor('t.transactionTs', 's.window_s * 1000')} AS window_start, count(*) AS n
  FROM card_transactions t, sizes s GROUP BY ALL
)
SELECT s.window_s::INTEGER AS window_s, h.threshold::INTEGER AS threshold,
       (SELECT count(*) FROM pairs p WHERE p.window_s = s.window_s AND p.n >= h.threshold) AS alerts,
       (SELECT count(DISTINCT p.customerId) FROM pairs p WHERE p.window_s = s.window_s AND p.n >= h.threshold)
         AS customers
FROM sizes s, thresholds h
"""

SCAM_PAIR_DETAILS = """
SELECT customerId, prev_seq AS small_seq, prev_id AS small_transaction_id, prev_amount AS small_amount,
       prev_ts AS small_ts, seq AS large_seq, transactionId AS large_transaction_id, amount AS large_amount,
       transactionTs AS large_ts, transactionTs - prev_ts AS gap_ms
FROM (SELECT *, lag(seq) OVER w AS prev_seq, lag(transactionId) OVER w AS prev_id,
             lag(amount) OVER w AS prev_amount, lag(transactionTs) OVER w AS prev_ts
      FROM card_transactions WINDOW w AS (PARTITION BY customerId ORDER BY seq))
WHERE prev_amount <= 1 AND amount > 950 AND transactionTs - prev_ts < 30000
"""


def _setting(key: str, default: str, numeric: bool, column: str) -> str:
    value = f"v_{key}"
    if numeric:
        value = f"CASE WHEN regexp_full_match(v_{key}, '[+-]?[0-9]+') THEN TRY_CAST(v_{key} AS INTEGER) END"
    return f"CASE WHEN has_{key} IS NULL THEN {default} ELSE {value} END AS {column}"


_SETTINGS = (
    ("region", "'eu-west-1'", False, "region"),
    ("transactionsStreamName", "'transactions'", False, "transactions_stream"),
    ("lockedCardsStreamName", "'locked-cards'", False, "locks_stream"),
    ("alertsStreamName", "'transaction-alerts'", False, "alerts_stream"),
    ("excessiveTransactionWindow", "15", True, "window_s"),
    ("excessiveTransactionCount", "10", True, "min_count"),
    ("scamDetectorSmallAmount", "1", True, "small_amount"),
    ("scamDetectorLargeAmount", "900", True, "large_amount"),
    ("scamDetectorTime", "30", True, "time_s"),
)

_PICKS = ",\n       ".join(
    f"max(CASE WHEN prop_key = '{k}' THEN 1 END) AS has_{k}, max(CASE WHEN prop_key = '{k}' THEN v END) AS v_{k}"
    for k, _, _, _ in _SETTINGS
)
_RESOLVED = ",\n       ".join(_setting(k, d, n, c) for k, d, n, c in _SETTINGS)

SETTINGS_RESOLUTION = f"""
WITH keyed AS (
  SELECT profile, prop_key, CASE WHEN count(*) = 1 THEN min(prop_value) END AS v
  FROM (SELECT DISTINCT profile, prop_key, prop_value FROM job_settings) d GROUP BY profile, prop_key
),
wide AS (
  SELECT profile,
       {_PICKS}
  FROM keyed GROUP BY profile
),
typed AS (
  SELECT profile,
       {_RESOLVED}
  FROM wide
)
SELECT *, coalesce(region IS NOT NULL AND transactions_stream IS NOT NULL AND locks_stream IS NOT NULL
                   AND alerts_stream IS NOT NULL AND window_s > 0 AND min_count > 0 AND small_amount IS NOT NULL
                   AND large_amount IS NOT NULL AND time_s > 0, false) AS valid
FROM typed
"""

TRANSACTION_TEXT = f"SELECT seq, {_transaction_text('t')} AS text FROM card_transactions t"

TRANSACTION_LOG_RENDER = """
SELECT seq, concat_ws(';', coalesce(CAST(transactionTs AS VARCHAR), 'null'), coalesce(transactionId, 'null'),
       coalesce(customerId, 'null'), coalesce(cardNumber, 'null'), coalesce(atmId, 'null'),
       coalesce(CAST(amount AS VARCHAR), 'null')) AS line
FROM card_transactions
"""

TRANSACTION_CSV_EXPORT = """
SELECT seq, concat_ws(';', coalesce(CAST(transactionTs AS VARCHAR), 'null'), coalesce(transactionId, 'null'),
       coalesce(cardNumber, 'null'), coalesce(customerId, 'null'), coalesce(atmId, 'null'),
       coalesce(CAST(amount AS VARCHAR), 'null')) AS line
FROM card_transactions
"""

LOCK_LOG_RENDER = """
SELECT seq, coalesce(customerId, 'null') || ';' || coalesce(cardNumber, 'null') AS line FROM card_locks
"""

_TX_LINES = """
SELECT file_name, line_no, string_split(line, ';') AS f FROM txn_log_lines
"""

TRANSACTION_LOG_SCAN = f"""
SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS transactionTs, f[2] AS transactionId,
       f[3] AS customerId, f[4] AS cardNumber, f[5] AS atmId, TRY_CAST(f[6] AS INTEGER) AS amount
FROM ({_TX_LINES}) x
WHERE len(f) = 6 AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[6], '-?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL
"""

LOCK_LOG_SCAN = """
SELECT file_name, line_no, f[1] AS customerId, f[2] AS cardNumber
FROM (SELECT file_name, line_no, string_split(line, ';') AS f FROM lock_log_lines) x
WHERE len(f) = 2
"""


def _json_number(field: str, sql_type: str) -> tuple[str, str]:
    """(ok, value) SQL for a whole-number message field."""
    kind = f"json_type(j, '$.{field}')"
    text = f"json_extract_string(j, '$.{field}')"
    value = (
        f"CASE WHEN {kind} IS NULL OR {kind} = 'NULL' THEN 0 "
        f"WHEN {kind} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({text} AS {sql_type}) "
        f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS {sql_type}) END"
    )
    return f"({value}) IS NOT NULL", value


def _json_text(field: str) -> tuple[str, str]:
    kind = f"json_type(j, '$.{field}')"
    ok = f"({kind} IS NULL OR {kind} IN ('NULL', 'VARCHAR'))"
    return ok, f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END"


def _only_keys(keys: tuple[str, ...]) -> str:
    allowed = ", ".join(f"'{k}'" for k in keys)
    return (
        "json_type(j) = 'OBJECT' "
        f"AND len(list_filter(json_keys(j), lambda k: k NOT IN ({allowed}))) = 0 "
        "AND len(json_keys(j)) = len(list_distinct(json_keys(j)))"
    )


_TS_OK, _TS = _json_number("transactionTs", "BIGINT")
_AMOUNT_OK, _AMOUNT = _json_number("amount", "INTEGER")
_TEXT = {f: _json_text(f) for f in ("transactionId", "customerId", "cardNumber", "atmId")}

TRANSACTION_DECODE_JOB = f"""
SELECT seq, {_TS} AS transactionTs, {_TEXT['transactionId'][1]} AS transactionId,
       {_TEXT['cardNumber'][1]} AS cardNumber, {_TEXT['customerId'][1]} AS customerId,
       {_TEXT['atmId'][1]} AS atmId, {_AMOUNT} AS amount, epoch_us(arrival_ts) // 1000 AS arrivalMs
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM txn_messages) m
WHERE coalesce(j IS NOT NULL AND {_only_keys(('transactionTs', 'transactionId', 'customerId', 'cardNumber', 'atmId', 'amount'))}
      AND {_TS_OK} AND {_AMOUNT_OK} AND {' AND '.join(ok for ok, _ in _TEXT.values())}
      AND json_type(j, '$.customerId') = 'VARCHAR', false)
"""

_CARD_OK, _CARD = _json_text("cardNumber")
_CUSTOMER_OK, _CUSTOMER = _json_text("customerId")

LOCK_DECODE_JOB = f"""
SELECT seq, {_CARD} AS cardNumber, {_CUSTOMER} AS customerId, epoch_us(arrival_ts) // 1000 AS lockedAtMs
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM lock_messages) m
WHERE coalesce(j IS NOT NULL AND {_only_keys(('customerId', 'cardNumber'))} AND {_CARD_OK} AND {_CUSTOMER_OK},
               false)
"""

MESSAGE_BACKFILL_ALERTS = _all_alerts(
    TRANSACTION_DECODE_JOB,
    f"""SELECT cardNumber, CASE WHEN count(*) = count(lockedAtMs) THEN min(lockedAtMs) END AS lockedAtMs
        FROM ({LOCK_DECODE_JOB}) d WHERE cardNumber IS NOT NULL GROUP BY cardNumber""",
)

_REPLAY_LOCKS = f"""
SELECT DISTINCT cardNumber, CAST(NULL AS BIGINT) AS lockedAtMs FROM ({LOCK_LOG_SCAN}) k
"""

_REPLAY_TX = f"SELECT *, NULL::BIGINT AS seq FROM ({TRANSACTION_LOG_SCAN}) s"

LOG_REPLAY_ALERTS = _all_alerts(_REPLAY_TX, _REPLAY_LOCKS, order="transactionTs, file_name, line_no")

FRAUD_ALERTS_TABLE_JOB = ALL_ALERTS

DECODE_QUALITY_BY_HOUR = f"""
WITH m AS (
  SELECT seq, shard_id, payload, {_floor('epoch_us(arrival_ts) // 1000', '3600000')} AS hour_start,
         seq NOT IN (SELECT seq FROM ({TRANSACTION_DECODE_JOB}) g) AS rejected
  FROM txn_messages
)
SELECT shard_id, hour_start, count(*) AS messages, count(*) FILTER (WHERE rejected) AS rejected,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM txn_messages o WHERE o.payload = m.payload AND o.seq < m.seq))
         AS repeated
FROM m GROUP BY shard_id, hour_start
"""

RULE_OVERLAP_REPORT = f"""
WITH t AS (
  SELECT *, lag(amount) OVER w AS prev_amount, lag(transactionTs) OVER w AS prev_ts,
         {_floor('transactionTs', '60000')} AS window_start
  FROM card_transactions WINDOW w AS (PARTITION BY customerId ORDER BY seq)
),
busy AS (SELECT customerId, window_start FROM t GROUP BY ALL HAVING count(*) >= 5),
flags AS (
  SELECT t.customerId, {_floor('t.transactionTs', '86400000')} AS day_start,
         EXISTS (SELECT 1 FROM ({LOCK_TIMES}) l WHERE l.cardNumber = t.cardNumber
                 AND (l.lockedAtMs IS NULL OR l.lockedAtMs <= t.transactionTs)) AS is_locked,
         EXISTS (SELECT 1 FROM busy b WHERE b.customerId = t.customerId AND b.window_start = t.window_start)
           AS is_excessive,
         coalesce(prev_amount <= 1 AND amount > 950 AND transactionTs - prev_ts < 30000, false) AS is_scam
  FROM t
)
SELECT customerId, day_start, count(*) AS transactions,
       count(*) FILTER (WHERE is_locked) AS locked_card,
       count(*) FILTER (WHERE is_excessive) AS excessive,
       count(*) FILTER (WHERE is_scam) AS scam,
       count(*) FILTER (WHERE is_locked::INT + is_excessive::INT + is_scam::INT >= 2) AS multi_rule
FROM flags GROUP BY ALL
"""

EXCESSIVE_EDGE_MISSES = f"""
WITH t AS (SELECT customerId, transactionTs AS ts, {_floor('transactionTs', '60000')} AS w FROM card_transactions),
near AS (
  SELECT e.customerId, e.edge_ms, t.ts
  FROM (SELECT DISTINCT customerId, w AS edge_ms FROM t) e
  JOIN t ON t.customerId IS NOT DISTINCT FROM e.customerId AND t.w IN (e.edge_ms - 60000, e.edge_ms)
),
peaks AS (
  SELECT customerId, edge_ms, ts,
         count(*) OVER (PARTITION BY customerId, edge_ms ORDER BY ts RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS n
  FROM near
)
SELECT customerId, edge_ms,
       count(*) FILTER (WHERE ts < edge_ms) AS before_count,
       count(*) FILTER (WHERE ts >= edge_ms) AS after_count,
       max(n) FILTER (WHERE ts < edge_ms AND ts > edge_ms - 60000) AS peak_count
FROM peaks GROUP BY ALL
HAVING before_count < 5 AND after_count < 5 AND peak_count >= 5
"""

SCAM_NEAR_MISSES = """
WITH p AS (
  SELECT customerId, lag(seq) OVER w AS small_seq, lag(amount) OVER w AS small_amount, seq AS large_seq,
         amount AS large_amount, transactionTs - lag(transactionTs) OVER w AS gap_ms
  FROM card_transactions WINDOW w AS (PARTITION BY customerId ORDER BY seq)
)
SELECT *, CASE WHEN large_amount > 950 THEN 'time' ELSE 'amount' END AS missed_by,
       CASE WHEN large_amount > 950 THEN gap_ms // 1000 + 1 ELSE large_amount - 1 END::BIGINT AS needed_setting
FROM p WHERE small_amount <= 1 AND large_amount > 1 AND (gap_ms < 30000) <> (large_amount > 950)
"""

_FIRST_DELIVERIES = """
SELECT min(seq) AS seq, transactionTs, transactionId, cardNumber, customerId, atmId, amount
FROM card_transactions GROUP BY ALL
"""

REDELIVERY_ALERT_IMPACT = f"""
SELECT type, msg, customerId, transactionId, alertTs,
       count(*) FILTER (WHERE every) AS alerts_all, count(*) FILTER (WHERE NOT every) AS alerts_once
FROM (SELECT *, true AS every FROM ({ALL_ALERTS}) a
      UNION ALL SELECT *, false FROM ({_all_alerts(_FIRST_DELIVERIES, LOCK_TIMES)}) b)
GROUP BY type, msg, customerId, transactionId, alertTs
HAVING alerts_all <> alerts_once
"""

LOCK_TO_FIRST_ALERT_LATENCY = """
WITH l AS (
  SELECT cardNumber, CASE WHEN count(*) = count(lockedAtMs) THEN min(lockedAtMs) END AS lockedAtMs,
         min(arrivalMs) AS lock_arrival_ms
  FROM lock_deliveries WHERE cardNumber IS NOT NULL GROUP BY cardNumber
),
u AS (
  SELECT l.cardNumber, t.seq, t.transactionTs, t.arrivalMs,
         row_number() OVER (PARTITION BY l.cardNumber ORDER BY t.transactionTs, t.seq, t.arrivalMs) AS nth
  FROM l JOIN card_transactions t ON t.cardNumber = l.cardNumber AND (l.lockedAtMs IS NULL OR t.transactionTs >= l.lockedAtMs)
)
SELECT l.*, u.seq AS alert_seq, u.transactionTs AS alert_ts, u.transactionTs - l.lockedAtMs AS lock_to_alert_ms,
       u.arrivalMs - l.lock_arrival_ms AS arrival_to_alert_ms
FROM l LEFT JOIN u ON u.cardNumber = l.cardNumber AND u.nth = 1
"""

COMPROMISED_ATM_REPORT = f"""
WITH u AS (
  SELECT DISTINCT t.atmId, t.cardNumber, l.cardNumber IS NOT NULL AS locked
  FROM card_transactions t LEFT JOIN ({LOCK_TIMES}) l ON l.cardNumber = t.cardNumber
  WHERE t.atmId IS NOT NULL AND t.cardNumber IS NOT NULL AND (l.cardNumber IS NULL OR l.lockedAtMs > t.transactionTs)
),
overall AS (SELECT count(DISTINCT cardNumber) FILTER (WHERE locked) / count(DISTINCT cardNumber) AS share FROM u)
SELECT atmId, count(*) AS cards, count(*) FILTER (WHERE locked) AS later_locked,
       count(*) FILTER (WHERE locked) / count(*) AS share,
       count(*) FILTER (WHERE locked) / count(*) / nullif((SELECT share FROM overall), 0) AS lift
FROM u GROUP BY atmId
"""

CARD_AT_TWO_ATMS = """
WITH t AS (
  SELECT seq, cardNumber, transactionTs, atmId,
         row_number() OVER (PARTITION BY cardNumber ORDER BY transactionTs, seq) AS nth
  FROM card_transactions WHERE cardNumber IS NOT NULL AND atmId IS NOT NULL AND transactionTs <> 0
),
o AS (
  SELECT t.*, max({'nth': o.nth, 'seq': o.seq, 'atm': o.atmId, 'ts': o.transactionTs}) AS other
  FROM t JOIN t o ON o.cardNumber = t.cardNumber AND o.nth < t.nth AND o.atmId <> t.atmId
  GROUP BY ALL
)
SELECT seq, cardNumber, transactionTs, atmId, other.seq AS other_seq, other.atm AS other_atmId,
       transactionTs - other.ts AS gap_ms
FROM o WHERE transactionTs - other.ts <= 60000
"""

ALERT_CASE_JOB = f"""
WITH a AS (
  SELECT *, coalesce(alertTs - lag(alertTs) OVER (PARTITION BY customerId ORDER BY alertTs) > 3600000, true) AS starts
  FROM ({ALL_ALERTS}) x
),
n AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY customerId ORDER BY alertTs) AS nth FROM a),
c AS (
  SELECT customerId, min(alertTs) - 60000 AS start_ms, max(alertTs) AS end_ms,
         count(*) FILTER (WHERE type = 'LOCKED_CARD') AS locked_card,
         count(*) FILTER (WHERE type = 'EXCESSIVE_TRANSACTIONS') AS excessive,
         count(*) FILTER (WHERE type = 'SCAM') AS scam
  FROM n GROUP BY customerId, nth
),
t AS (SELECT DISTINCT transactionTs, transactionId, cardNumber, customerId, atmId, amount FROM card_transactions)
SELECT c.*, count(t.transactionTs) AS transactions, coalesce(sum(t.amount), 0)::BIGINT AS amount,
       count(DISTINCT t.cardNumber) AS cards
FROM c LEFT JOIN t ON t.customerId IS NOT DISTINCT FROM c.customerId AND t.transactionTs BETWEEN c.start_ms AND c.end_ms
GROUP BY ALL
"""

_DAY = lambda ts: _floor(ts, "86400000")

DAILY_ALERTS_JOB = f"""
WITH t AS (SELECT *, {_floor('transactionTs', '60000')} AS w FROM card_transactions),
locked AS (
  SELECT t.seq, greatest({_DAY('any_value(t.arrivalMs)')}, min({_DAY('l.arrivalMs')})) AS raised_day_ms
  FROM t JOIN lock_deliveries l ON l.cardNumber = t.cardNumber AND (l.lockedAtMs IS NULL OR l.lockedAtMs <= t.transactionTs)
  GROUP BY t.seq, t.transactionTs, t.transactionId
),
nth AS (
  SELECT customerId, w, arrivalMs, row_number() OVER o AS n, first_value(transactionId) OVER o AS first_id
  FROM t WINDOW o AS (PARTITION BY customerId, w ORDER BY arrivalMs, seq)
),
pairs AS (
  SELECT *, lag(amount) OVER o AS small, transactionTs - lag(transactionTs) OVER o AS gap
  FROM t WINDOW o AS (PARTITION BY customerId ORDER BY arrivalMs, seq)
)
SELECT 'LOCKED_CARD' AS type, 'Suspicious transaction ' || {_transaction_text('t')} AS msg, t.customerId AS customerId,
       t.transactionId AS transactionId, t.transactionTs AS alertTs, locked.raised_day_ms AS raised_day_ms
FROM t JOIN locked USING (seq)
UNION ALL
SELECT 'EXCESSIVE_TRANSACTIONS', 'Excessive transactions for customer=' || coalesce(customerId, 'null'), customerId, first_id,
       w + 60000, {_DAY('arrivalMs')}
FROM nth WHERE n = 5
UNION ALL
SELECT 'SCAM', 'Suspicious operations for customer ' || coalesce(customerId, 'null'), customerId, transactionId, transactionTs,
       {_DAY('arrivalMs')}
FROM pairs WHERE small <= 1 AND amount > 950 AND gap < 30000
"""

LINKED_CUSTOMER_GROUPS = f"""
WITH RECURSIVE ties AS (
  SELECT customerId AS c, cardNumber AS k FROM card_transactions WHERE customerId IS NOT NULL AND cardNumber IS NOT NULL
  UNION SELECT customerId, cardNumber FROM card_locks WHERE customerId IS NOT NULL AND cardNumber IS NOT NULL
),
reached AS (
  SELECT a.c AS c, b.c AS other FROM ties a JOIN ties b USING (k)
  UNION
  SELECT r.c, b.c FROM reached r JOIN ties a ON a.c = r.other JOIN ties b USING (k)
),
grouped AS (SELECT c, min(other) AS group_id FROM reached GROUP BY c HAVING count(*) > 1),
alerted AS (SELECT customerId AS c, count(*) AS n FROM ({ALL_ALERTS}) x GROUP BY customerId),
sizes AS (
  SELECT group_id, count(DISTINCT c) AS group_customers, count(DISTINCT k) AS group_cards
  FROM grouped JOIN ties USING (c) GROUP BY group_id
)
SELECT g.c AS customerId, group_id, group_customers, group_cards, coalesce(n, 0) AS alerts,
       CAST(sum(coalesce(n, 0)) OVER (PARTITION BY group_id) AS BIGINT) AS group_alerts
FROM grouped g JOIN sizes USING (group_id) LEFT JOIN alerted USING (c)
"""

_WINDOW_MS = "CAST(window_s AS BIGINT) * 1000"

RULE_BACKTEST_JOB = f"""
WITH valid AS (SELECT * FROM ({SETTINGS_RESOLUTION}) s WHERE valid),
t AS (SELECT *, lag(amount) OVER o AS prev_amount, lag(transactionTs) OVER o AS prev_ts
      FROM card_transactions WINDOW o AS (PARTITION BY customerId ORDER BY seq)),
alerted AS (
  SELECT profile, 'EXCESSIVE_TRANSACTIONS' AS type, customerId, w + {_WINDOW_MS} AS alertTs
  FROM (SELECT profile, window_s, min_count, customerId, {_floor('transactionTs', _WINDOW_MS)} AS w, count(*) AS n
        FROM valid, t GROUP BY ALL) c
  WHERE n >= min_count
  UNION ALL
  SELECT profile, 'SCAM', customerId, transactionTs FROM valid, t
  WHERE prev_amount <= small_amount AND amount > large_amount AND transactionTs - prev_ts < CAST(time_s AS BIGINT) * 1000
),
owned AS (
  SELECT DISTINCT customerId, cardNumber, lockedAtMs FROM card_transactions JOIN ({LOCK_TIMES}) l USING (cardNumber)
  WHERE lockedAtMs IS NOT NULL
),
judged AS (SELECT *, EXISTS (SELECT 1 FROM owned o WHERE o.customerId = a.customerId AND lockedAtMs > alertTs) AS hit FROM alerted a),
seen AS (
  SELECT profile, type, cardNumber, min(lockedAtMs - alertTs) AS lead
  FROM alerted JOIN owned USING (customerId) WHERE lockedAtMs > alertTs GROUP BY ALL
),
figures AS (
  SELECT profile, type,
         (SELECT count(*) FROM judged j WHERE j.profile = v.profile AND j.type = r.type) AS alerts,
         (SELECT count(*) FROM judged j WHERE j.profile = v.profile AND j.type = r.type AND hit) AS hits,
         (SELECT count(*) FROM seen s WHERE s.profile = v.profile AND s.type = r.type) AS foreseen,
         (SELECT quantile_disc(lead, 0.5) FROM seen s WHERE s.profile = v.profile AND s.type = r.type) AS lead_ms
  FROM valid v, (VALUES ('EXCESSIVE_TRANSACTIONS'), ('SCAM')) r(type)
),
overall AS (
  SELECT (SELECT count(DISTINCT cardNumber) FROM owned) AS locked_cards,
         (SELECT avg(CASE WHEN EXISTS (SELECT 1 FROM owned o WHERE o.customerId = x.customerId AND lockedAtMs > transactionTs)
                     THEN 1.0 ELSE 0.0 END) FROM card_transactions x) AS chance
)
SELECT profile, type, alerts, hits, hits / nullif(alerts, 0) AS precision, chance, locked_cards, foreseen,
       foreseen / nullif(locked_cards, 0) AS recall, lead_ms
FROM figures, overall
"""

_BY_NAME = {
    "linked_customer_groups": LINKED_CUSTOMER_GROUPS,
    "rule_backtest_job": RULE_BACKTEST_JOB,
    "excessive_edge_misses": EXCESSIVE_EDGE_MISSES,
    "scam_near_misses": SCAM_NEAR_MISSES,
    "redelivery_alert_impact": REDELIVERY_ALERT_IMPACT,
    "lock_to_first_alert_latency": LOCK_TO_FIRST_ALERT_LATENCY,
    "compromised_atm_report": COMPROMISED_ATM_REPORT,
    "card_at_two_atms": CARD_AT_TWO_ATMS,
    "alert_case_job": ALERT_CASE_JOB,
    "daily_alerts_job": DAILY_ALERTS_JOB,
    "locked_card_registry": LOCKED_CARD_REGISTRY,
    "locked_card_alerts": LOCKED_CARD_ALERTS,
    "locked_card_blocklist_alerts": LOCKED_CARD_BLOCKLIST_ALERTS,
    "customer_window_counts": CUSTOMER_WINDOW_COUNTS,
    "excessive_alerts": EXCESSIVE_ALERTS,
    "scam_alerts": SCAM_ALERTS,
    "scam_alerts_arrival_clock": SCAM_ALERTS_ARRIVAL_CLOCK,
    "all_alerts": ALL_ALERTS,
    "customer_alert_summary": CUSTOMER_ALERT_SUMMARY,
    "alert_counts_by_hour": ALERT_COUNTS_BY_HOUR,
    "atm_alert_counts": ATM_ALERT_COUNTS,
    "locked_card_exposure": LOCKED_CARD_EXPOSURE,
    "lock_customer_mismatch": LOCK_CUSTOMER_MISMATCH,
    "redelivered_transactions": REDELIVERED_TRANSACTIONS,
    "excessive_threshold_sweep": EXCESSIVE_THRESHOLD_SWEEP,
    "scam_pair_details": SCAM_PAIR_DETAILS,
    "settings_resolution": SETTINGS_RESOLUTION,
    "transaction_text": TRANSACTION_TEXT,
    "transaction_log_render": TRANSACTION_LOG_RENDER,
    "lock_log_render": LOCK_LOG_RENDER,
    "transaction_csv_export": TRANSACTION_CSV_EXPORT,
    "transaction_log_scan": TRANSACTION_LOG_SCAN,
    "lock_log_scan": LOCK_LOG_SCAN,
    "transaction_decode_job": TRANSACTION_DECODE_JOB,
    "lock_decode_job": LOCK_DECODE_JOB,
    "message_backfill_alerts": MESSAGE_BACKFILL_ALERTS,
    "log_replay_alerts": LOG_REPLAY_ALERTS,
    "fraud_alerts_table_job": FRAUD_ALERTS_TABLE_JOB,
    "decode_quality_by_hour": DECODE_QUALITY_BY_HOUR,
    "rule_overlap_report": RULE_OVERLAP_REPORT,
}


def reference_sql(name: str) -> str | None:
    """The reference SQL of a job by name, or None when SQL cannot state its result."""
    return _BY_NAME.get(name)
