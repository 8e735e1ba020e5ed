"""The three screening rules over transaction and lock history.

Inputs
  transactions: transactionTs, transactionId, cardNumber, customerId, atmId, amount,
                plus the order and clock columns (``seq`` and ``transactionTs`` by default)
  locks:        cardNumber, lockedAtMs (null = time unknown), and for the registry seq, customerId

Every rule returns alert rows ``type, msg, customerId, transactionId, alertTs``; the
per-transaction rules also keep ``seq`` when the input has it.

``order`` is the arrival order of transactions (``seq``; log replays use
``transactionTs, file_name, line_no``).  ``clock`` is the time the small-then-large
rule measures gaps with: ``transactionTs`` so replays repeat, or ``arrivalMs``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.alerts import (
    EXCESSIVE_TRANSACTIONS,
    LOCKED_CARD,
    SCAM,
    excessive_message,
    locked_card_message,
    scam_message,
)
from cardsentry.operators.skew import (
    BROADCAST_MAX_ROWS,
    SPLIT_ROWS,
    broadcast_if_bounded,
    epoch_floor,
    gap_below,
    with_previous_row,
)
from cardsentry.schemas import ALERT_COLUMNS
from cardsentry.settings import RuleSettings

SEQ_ORDER = ("seq",)


def _alerts(df: DataFrame, type_: str, msg: Column, ts: Column, keep_seq: bool = True) -> DataFrame:
    cols = [
        F.lit(type_).alias("type"),
        msg.alias("msg"),
        F.col("customerId"),
        F.col("transactionId"),
        ts.cast("long").alias("alertTs"),
    ]
    if keep_seq and "seq" in df.columns:
        cols.insert(0, F.col("seq"))
    return df.select(*cols)


# ---------------------------------------------------------------- locked cards


def earliest_lock_time(col: str = "lockedAtMs") -> Column:
    """Aggregate: the earliest lock time, or null when any lock of the group has no time.

    A lock of unknown time counts as locked since always, so it must win over any
    known time; a plain ``min`` would skip it.
    """
    return F.when(F.count(F.lit(1)) == F.count(F.col(col)), F.min(F.col(col)))


def lock_times(locks: DataFrame) -> DataFrame:
    """One row per locked card (exact text, null cards dropped): cardNumber, lockedAtMs."""
    return (
        locks.where(F.col("cardNumber").isNotNull())
        .groupBy("cardNumber")
        .agg(earliest_lock_time().alias("lockedAtMs"))
    )


def locked_card_registry(locks: DataFrame) -> DataFrame:
    """Reduce lock events to one row per card.

    lockedAtMs: earliest lock time (null when any is unknown); customerId and last_seq:
    of the lock with the largest seq (the last lock wins); lock_rows: locks of the card.
    There is no unlock and no expiry.
    """
    last = F.max(F.struct(F.col("seq"), F.col("customerId")))
    return (
        locks.where(F.col("cardNumber").isNotNull())
        .groupBy("cardNumber")
        .agg(
            earliest_lock_time().alias("lockedAtMs"),
            last.getField("customerId").alias("customerId"),
            F.max("seq").alias("last_seq"),
            F.count(F.lit(1)).alias("lock_rows"),
        )
    )


def locked_transactions(
    transactions: DataFrame,
    locks: DataFrame,
    *,
    respect_lock_time: bool = True,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Transactions on a locked card: the card equals a lock's card exactly and the lock
    has no time or a time at or before the transaction (with respect_lock_time).

    A left-semi join, so a card locked several times still yields each transaction
    once.  The per-card lock table is broadcast when the lock rows are few enough;
    otherwise both sides shuffle on the card.
    """
    times = lock_times(locks)
    times = broadcast_if_bounded(times, locks, broadcast_max_rows)
    t, lk = transactions.alias("t"), times.alias("lk")
    cond = F.col("t.cardNumber") == F.col("lk.cardNumber")
    if respect_lock_time:
        cond = cond & (F.col("lk.lockedAtMs").isNull() | (F.col("lk.lockedAtMs") <= F.col("t.transactionTs")))
    return t.join(lk, cond, "left_semi")


def locked_card_alerts(
    transactions: DataFrame,
    locks: DataFrame,
    *,
    respect_lock_time: bool = True,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """One LOCKED_CARD alert per transaction made on a card after it was locked.

    The lock's customer plays no part; locks are not retroactive, never expire, and a
    null card never matches.  alertTs is the transaction's time.  With
    respect_lock_time=False every transaction on a card that was ever locked alerts.
    """
    hit = locked_transactions(
        transactions, locks, respect_lock_time=respect_lock_time, broadcast_max_rows=broadcast_max_rows
    )
    return _alerts(hit, LOCKED_CARD, locked_card_message(), F.col("transactionTs"))


# ---------------------------------------------------------------- excessive transactions


def customer_window_counts(
    transactions: DataFrame, window_s: int, order: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Transactions per customer and epoch-aligned tumbling window of event time.

    Windows are [k*W, (k+1)*W) milliseconds.  Every row counts, re-deliveries too.
    first_transaction_id is the transactionId of the window's first row in ``order``.
    Partial aggregation runs before the shuffle, so a busy customer costs one row per
    window and task.
    """
    size = int(window_s) * 1000
    start = epoch_floor("transactionTs", size)
    first = F.min(F.struct(*[F.col(c) for c in order], F.col("transactionId").alias("_tid")))
    return (
        transactions.groupBy(F.col("customerId"), start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("txn_count"), first.getField("_tid").alias("first_transaction_id"))
        .select(
            "customerId",
            "window_start",
            F.try_add(F.col("window_start"), F.lit(size).cast("long")).alias("window_end"),
            "txn_count",
            "first_transaction_id",
        )
    )


def excessive_alerts_from_counts(counts: DataFrame, min_count: int) -> DataFrame:
    hits = counts.where(F.col("txn_count") >= int(min_count)).withColumnRenamed(
        "first_transaction_id", "transactionId"
    )
    return _alerts(hits, EXCESSIVE_TRANSACTIONS, excessive_message(), F.col("window_end"), keep_seq=False)


def excessive_alerts(
    transactions: DataFrame, window_s: int, min_count: int, order: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """One EXCESSIVE_TRANSACTIONS alert per customer and window with at least min_count rows.

    transactionId is the window's first transaction and alertTs the window's end.  A
    burst split by a window edge may raise nothing; every window is reported.
    """
    return excessive_alerts_from_counts(customer_window_counts(transactions, window_s, order), min_count)


# ---------------------------------------------------------------- small then large


def scam_pairs(
    transactions: DataFrame,
    small_amount: int,
    large_amount: int,
    time_s: int,
    *,
    order: Sequence[str] = SEQ_ORDER,
    clock: str = "transactionTs",
    carry: Sequence[str] = (),
    split_rows: int = SPLIT_ROWS,
    most_rows: int | None = None,
) -> DataFrame:
    """Rows whose customer's directly preceding row (in ``order``, any card) was small.

    A row qualifies when prev.amount <= small_amount, amount > large_amount and
    clock - prev.clock < time_s * 1000 (a negative gap qualifies, exactly the limit
    does not).  Any row in between breaks the pair, a re-delivery included.  The
    returned rows keep their columns plus ``prev``, a struct of amount, the clock and
    ``carry``.
    """
    prev_fields = list(dict.fromkeys(["amount", clock, *carry]))
    with_prev = with_previous_row(
        transactions, "customerId", list(order), prev_fields, out="prev", split_rows=split_rows, most_rows=most_rows
    )
    limit_ms = int(time_s) * 1000
    cond = (
        (F.col("prev.amount") <= int(small_amount))
        & (F.col("amount") > int(large_amount))
        & gap_below(F.col(clock), F.col(f"prev.{clock}"), limit_ms)
    )
    return with_prev.where(cond)


def scam_alerts(
    transactions: DataFrame,
    small_amount: int,
    large_amount: int,
    time_s: int,
    *,
    order: Sequence[str] = SEQ_ORDER,
    clock: str = "transactionTs",
    split_rows: int = SPLIT_ROWS,
    most_rows: int | None = None,
) -> DataFrame:
    """One SCAM alert per transaction that completes a small-then-large pair.

    alertTs is the alerting row's clock value.  ``most_rows``: no customer has more rows (unset: they are counted).
    """
    hits = scam_pairs(
        transactions, small_amount, large_amount, time_s, order=order, clock=clock, split_rows=split_rows, most_rows=most_rows
    )
    return _alerts(hits, SCAM, scam_message(), F.col(clock))


# ---------------------------------------------------------------- all three


def all_alerts(
    transactions: DataFrame,
    locks: DataFrame,
    settings: RuleSettings,
    *,
    order: Sequence[str] = SEQ_ORDER,
    clock: str = "transactionTs",
    respect_lock_time: bool = True,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """Alerts of the three rules, duplicates kept (UNION ALL); no rule suppresses another."""
    locked = locked_card_alerts(
        transactions, locks, respect_lock_time=respect_lock_time, broadcast_max_rows=broadcast_max_rows
    )
    excessive = excessive_alerts(transactions, settings.window_s, settings.min_count, order)
    scam = scam_alerts(
        transactions,
        settings.small_amount,
        settings.large_amount,
        settings.time_s,
        order=order,
        clock=clock,
        split_rows=split_rows,
    )
    cols = list(ALERT_COLUMNS)
    return locked.select(*cols).unionByName(excessive.select(*cols)).unionByName(scam.select(*cols))
