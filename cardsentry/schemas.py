"""Fixed schemas of every table and stream the jobs read or write.

Schemas are never inferred: ids such as ``0042`` or ``1e10`` would parse as numbers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A transaction: event time in epoch ms, ids as text, a whole amount.
TRANSACTION_FIELDS = ("transactionTs", "transactionId", "cardNumber", "customerId", "atmId", "amount")

TRANSACTION = _schema(
    ("transactionTs", LongType()),
    ("transactionId", StringType()),
    ("cardNumber", StringType()),
    ("customerId", StringType()),
    ("atmId", StringType()),
    ("amount", IntegerType()),
)

# Decoded transaction history: arrival sequence, the transaction and its arrival time.
CARD_TRANSACTIONS = _schema(
    ("seq", LongType()),
    ("transactionTs", LongType()),
    ("transactionId", StringType()),
    ("cardNumber", StringType()),
    ("customerId", StringType()),
    ("atmId", StringType()),
    ("amount", IntegerType()),
    ("arrivalMs", LongType()),
)

# Decoded card locks; a null lockedAtMs means the lock time is unknown.
CARD_LOCKS = _schema(
    ("seq", LongType()),
    ("cardNumber", StringType()),
    ("customerId", StringType()),
    ("lockedAtMs", LongType()),
)

# Lock events with the time of the lock and the time its message arrived.
LOCK_DELIVERIES = _schema(
    ("seq", LongType()),
    ("cardNumber", StringType()),
    ("customerId", StringType()),
    ("lockedAtMs", LongType()),
    ("arrivalMs", LongType()),
)

# Raw stream messages: one JSON payload per record.
STREAM_MESSAGES = _schema(
    ("seq", LongType()),
    ("shard_id", StringType()),
    ("arrival_ts", TimestampType()),
    ("payload", StringType()),
)

# Raw log files, one row per line.
LOG_LINES = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

JOB_SETTINGS = _schema(
    ("profile", StringType()),
    ("prop_key", StringType()),
    ("prop_value", StringType()),
)

# An alert as the rules return it; the wire format keeps only type and msg.
ALERT = _schema(
    ("type", StringType()),
    ("msg", StringType()),
    ("customerId", StringType()),
    ("transactionId", StringType()),
    ("alertTs", LongType()),
)

ALERT_COLUMNS = tuple(ALERT.fieldNames())

SEQ_ALERT = _schema(("seq", LongType()), *[(f.name, f.dataType) for f in ALERT.fields])

ALERT_RECORD = _schema(("partition_key", StringType()), ("value", StringType()))

REJECTED_MESSAGE = _schema(("seq", LongType()), ("payload", StringType()))

SETTINGS_PROFILE = _schema(
    ("profile", StringType()),
    ("region", StringType()),
    ("transactions_stream", StringType()),
    ("locks_stream", StringType()),
    ("alerts_stream", StringType()),
    ("window_s", IntegerType()),
    ("min_count", IntegerType()),
    ("small_amount", IntegerType()),
    ("large_amount", IntegerType()),
    ("time_s", IntegerType()),
    ("valid", BooleanType()),
)

TABLE_SCHEMAS = {
    "card_transactions": CARD_TRANSACTIONS,
    "card_locks": CARD_LOCKS,
    "lock_deliveries": LOCK_DELIVERIES,
    "txn_messages": STREAM_MESSAGES,
    "lock_messages": STREAM_MESSAGES,
    "txn_log_lines": LOG_LINES,
    "lock_log_lines": LOG_LINES,
    "job_settings": JOB_SETTINGS,
}
