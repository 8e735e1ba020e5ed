"""Reports for investigators: cases, places where cards were copied, cards used in two places.

A customer, card or ATM may hold a large share of all rows.  Rows are therefore summed per hour,
per pair of ATM and card, or per time slice before anything looks at one key as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.alerts import EXCESSIVE_TRANSACTIONS, LOCKED_CARD, SCAM
from cardsentry.operators.rules import lock_times
from cardsentry.operators.skew import BROADCAST_MAX_ROWS, broadcast_if_bounded, epoch_floor, gap_below
from cardsentry.schemas import TRANSACTION_FIELDS

HOUR_MS = 3_600_000
#: A case also shows the transactions of this long before its first alert.
LEAD_MS = 60_000
SLICE_MS = HOUR_MS


def alert_cases(alerts: DataFrame) -> DataFrame:
    """Each customer's alerts joined into cases: an hour or less lies between one and the next.

    Alerts of one clock hour always share a case, so they are summed first; the window over a
    customer then sees one row for each hour with alerts, however many alerts there are.
    """
    of = lambda type_: F.count(F.when(F.col("type") == type_, 1))
    hours = alerts.groupBy("customerId", epoch_floor("alertTs", HOUR_MS).alias("_hour")).agg(
        F.min("alertTs").alias("_first"),
        F.max("alertTs").alias("_last"),
        of(LOCKED_CARD).alias("locked_card"),
        of(EXCESSIVE_TRANSACTIONS).alias("excessive"),
        of(SCAM).alias("scam"),
    )
    in_order = Window.partitionBy("customerId").orderBy("_first")
    joined = gap_below(F.col("_first"), F.lag("_last").over(in_order), HOUR_MS + 1)
    numbered = hours.withColumn("_new", F.when(joined, 0).otherwise(1)).withColumn("_case", F.sum("_new").over(in_order))
    return numbered.groupBy("customerId", "_case").agg(
        (F.min("_first") - LEAD_MS).alias("start_ms"),
        F.max("_last").alias("end_ms"),
        *(F.sum(c).alias(c) for c in ("locked_card", "excessive", "scam")),
    ).drop("_case")


def cases_with_transactions(cases: DataFrame, transactions: DataFrame) -> DataFrame:
    """``cases`` with the number, amount and cards of the customer's transactions in their time.

    Re-deliveries count once.  Cases of a customer never overlap; both sides meet by the
    customer and the hour, so a busy customer's rows spread over many tasks.
    """
    fields = [f for f in TRANSACTION_FIELDS if f != "customerId"]
    hours = F.sequence(epoch_floor("start_ms", HOUR_MS), epoch_floor("end_ms", HOUR_MS), F.lit(HOUR_MS).cast("long"))
    spans = cases.select(F.col("customerId").alias("_customer"), "start_ms", "end_ms", F.explode(hours).alias("_hour"))
    inside = (
        F.col("customerId").eqNullSafe(F.col("_customer"))
        & (epoch_floor("transactionTs", HOUR_MS) == F.col("_hour"))
        & F.col("transactionTs").between(F.col("start_ms"), F.col("end_ms"))
    )
    found = (
        transactions.select("customerId", *fields).join(spans, inside)
        .select("customerId", "start_ms", *fields).distinct()
        .groupBy("customerId", "start_ms", "cardNumber")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
        .groupBy(F.col("customerId").alias("_customer"), F.col("start_ms").alias("_start"))
        .agg(F.sum("n").alias("transactions"), F.sum("amount").alias("amount"), F.count("cardNumber").alias("cards"))
    )
    none = lambda column: F.coalesce(column, F.lit(0)).cast("long").alias(column)
    return cases.join(
        found, F.col("customerId").eqNullSafe(F.col("_customer")) & (F.col("start_ms") == F.col("_start")), "left"
    ).select("customerId", "start_ms", "end_ms", "locked_card", "excessive", "scam", none("transactions"), none("amount"), none("cards"))


def lock_to_first_alert_latency(
    transactions: DataFrame, deliveries: DataFrame, *, broadcast_max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Per locked card, its first use from the lock on, and how long after the lock and its message.

    A card with a lock of unknown time counts as locked since always.  Cards that were not used
    any more stay, with nulls.
    """
    cards = lock_times(deliveries).join(
        deliveries.groupBy("cardNumber").agg(F.min("arrivalMs").alias("lock_arrival_ms")), "cardNumber"
    )
    since = broadcast_if_bounded(
        lock_times(deliveries).select(F.col("cardNumber").alias("_card"), F.col("lockedAtMs").alias("_since")), deliveries, broadcast_max_rows
    )
    first = (
        transactions.join(
            since, (F.col("cardNumber") == F.col("_card")) & (F.col("_since").isNull() | (F.col("transactionTs") >= F.col("_since")))
        )
        .groupBy("cardNumber")
        .agg(F.min(F.struct("transactionTs", "seq", "arrivalMs")).alias("use"))
    )
    return cards.join(first, "cardNumber", "left").select(
        "cardNumber",
        "lockedAtMs",
        "lock_arrival_ms",
        F.col("use.seq").alias("alert_seq"),
        F.col("use.transactionTs").alias("alert_ts"),
        (F.col("use.transactionTs") - F.col("lockedAtMs")).alias("lock_to_alert_ms"),
        (F.col("use.arrivalMs") - F.col("lock_arrival_ms")).alias("arrival_to_alert_ms"),
    )


def cards_before_lock(
    transactions: DataFrame, locks: DataFrame, *, broadcast_max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Each ATM and card with a use before any lock of the card: atmId, cardNumber, later_locked.

    Uses from the lock on are left out, and so are all uses of a card locked at an unknown time.
    """
    times = lock_times(locks).select(F.col("cardNumber").alias("_card"), "lockedAtMs", F.lit(1).alias("_locked"))
    times = broadcast_if_bounded(times, locks, broadcast_max_rows)
    return (
        transactions.where(F.col("atmId").isNotNull() & F.col("cardNumber").isNotNull())
        .join(times, F.col("cardNumber") == F.col("_card"), "left")
        .where(F.col("_locked").isNull() | (F.col("lockedAtMs") > F.col("transactionTs")))
        .groupBy("atmId", "cardNumber")
        .agg(F.coalesce(F.max("_locked"), F.lit(0)).alias("later_locked"))
    )


def compromised_atm_report(uses: DataFrame) -> DataFrame:
    """ATMs with the share of their cards that were locked later, and its ratio to the overall share.

    ``uses`` comes from cards_before_lock.  Overall, each card counts once.
    """
    cards, locked = (
        uses.groupBy("cardNumber").agg(F.max("later_locked").alias("later_locked"))
        .agg(F.count(F.lit(1)), F.coalesce(F.sum("later_locked"), F.lit(0))).first()
    )
    share = F.col("later_locked") / F.col("cards")
    lift = share / (locked / cards) if locked else F.lit(None).cast("double")
    return (
        uses.groupBy("atmId").agg(F.count(F.lit(1)).alias("cards"), F.sum("later_locked").cast("long").alias("later_locked"))
        .select("atmId", "cards", "later_locked", share.alias("share"), lift.alias("lift"))
    )


def card_at_two_atms(transactions: DataFrame, limit_ms: int = 60_000) -> DataFrame:
    """Uses of a card at most ``limit_ms`` after its last use at another ATM.

    A card's uses are cut into slices of time.  Each slice also gets the uses of the last
    ``limit_ms`` before it, which are all that can matter to its own, so no task holds a whole card.
    """
    size = max(SLICE_MS, int(limit_ms) + 1)
    known = transactions.where("cardNumber IS NOT NULL AND atmId IS NOT NULL AND transactionTs <> 0")
    own: Column = epoch_floor("transactionTs", size)
    late = F.col("transactionTs") - own >= size - int(limit_ms)
    slices = F.when(late, F.array(own, own + size)).otherwise(F.array(own))
    in_order = Window.partitionBy("cardNumber", "_slice").orderBy("transactionTs", "seq")
    before = F.lag(F.struct("seq", "atmId", "transactionTs")).over(in_order)
    return (
        known.select("seq", "cardNumber", "transactionTs", "atmId", own.alias("_own"), F.explode(slices).alias("_slice"))
        .withColumn("_before", before)
        .withColumn("_moved", F.when(F.col("_before.atmId") != F.col("atmId"), F.col("_before")))
        .withColumn("_other", F.last("_moved", ignorenulls=True).over(in_order))
        .where(F.col("_own") == F.col("_slice"))
        .select(
            "seq", "cardNumber", "transactionTs", "atmId",
            F.col("_other.seq").alias("other_seq"),
            F.col("_other.atmId").alias("other_atmId"),
            (F.col("transactionTs") - F.col("_other.transactionTs")).alias("gap_ms"),
        )
        .where(F.col("gap_ms") <= int(limit_ms))
    )
