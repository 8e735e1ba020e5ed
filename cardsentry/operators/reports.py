"""Reports built on the rules: summaries for investigators, tuning sweeps and feed quality.

All of them aggregate with partial (map-side) aggregation before the shuffle, so a
busy customer, card or ATM costs one row per task rather than one task for all of
its rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cardsentry.functions.alerts import ALERT_TYPES, EXCESSIVE_TRANSACTIONS, LOCKED_CARD, SCAM
from cardsentry.operators.rules import (
    SEQ_ORDER,
    lock_times,
    locked_card_alerts,
    locked_transactions,
    scam_pairs,
)
from cardsentry.operators.skew import (
    BROADCAST_MAX_ROWS,
    SPLIT_ROWS,
    broadcast_if_bounded,
    epoch_floor,
    gap_below,
    with_previous_row,
)
from cardsentry.settings import RuleSettings
from cardsentry.sources.messages import decode_transaction_messages
from cardsentry.sources.tables import spread

HOUR_MS = 3_600_000

# Window lengths (seconds) and count thresholds compared by the excessive-transactions sweep.
SWEEP_WINDOWS_S = (15, 60, 300, 3600, 86400)
SWEEP_THRESHOLDS = tuple(range(2, 21))


def _count_of(type_: str):
    return F.sum(F.when(F.col("type") == type_, 1).otherwise(0)).cast("long")


def customer_alert_summary(alerts: DataFrame) -> DataFrame:
    """Alerts per customer (exact text) and rule, duplicates counted, with their total."""
    return alerts.groupBy("customerId").agg(
        _count_of(LOCKED_CARD).alias("locked_card"),
        _count_of(EXCESSIVE_TRANSACTIONS).alias("excessive"),
        _count_of(SCAM).alias("scam"),
        F.count(F.lit(1)).alias("total"),
    )


def alert_counts_by_hour(alerts: DataFrame) -> DataFrame:
    """Alerts per type and epoch-aligned UTC hour of alertTs, for hours with any."""
    return alerts.groupBy("type", epoch_floor("alertTs", HOUR_MS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("alerts")
    )


def atm_alert_counts(
    transactions: DataFrame, locks: DataFrame, *, broadcast_max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Uses of locked cards per ATM (null ATMs form one row): alerts, distinct cards, amount."""
    hits = locked_transactions(transactions, locks, broadcast_max_rows=broadcast_max_rows)
    return hits.groupBy("atmId").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("cardNumber").alias("cards"),
        F.sum("amount").cast("long").alias("amount"),
    )


def locked_card_exposure(
    transactions: DataFrame, locks: DataFrame, *, broadcast_max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """For every locked card, its use at or after the lock time (all use if the time is unknown).

    Each locked card contributes a marker row that is unioned with its uses and
    aggregated once, so cards never used still appear with zero uses without a
    second join.
    """
    times = lock_times(locks)
    b = broadcast_if_bounded(times, locks, broadcast_max_rows).alias("lk")
    t = transactions.alias("t")
    cond = (F.col("t.cardNumber") == F.col("lk.cardNumber")) & (
        F.col("lk.lockedAtMs").isNull() | (F.col("t.transactionTs") >= F.col("lk.lockedAtMs"))
    )
    uses = t.join(b, cond, "inner").select(
        F.col("t.cardNumber").alias("cardNumber"),
        F.lit(None).cast("long").alias("lockedAtMs"),
        F.col("t.transactionTs").alias("ts"),
        F.col("t.amount").cast("long").alias("amount"),
        F.col("t.customerId").alias("customer"),
        F.lit(1).alias("use"),
    )
    markers = times.select(
        "cardNumber",
        "lockedAtMs",
        F.lit(None).cast("long").alias("ts"),
        F.lit(None).cast("long").alias("amount"),
        F.lit(None).cast("string").alias("customer"),
        F.lit(0).alias("use"),
    )
    return (
        markers.unionByName(uses)
        .groupBy("cardNumber")
        .agg(
            F.max(F.when(F.col("use") == 0, F.struct("lockedAtMs"))).getField("lockedAtMs").alias("lockedAtMs"),
            F.sum("use").cast("long").alias("uses_after_lock"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount_after_lock"),
            F.min("ts").alias("first_use_ms"),
            F.max("ts").alias("last_use_ms"),
            F.countDistinct("customer").alias("customers"),
        )
    )


def lock_customer_mismatch(
    locks: DataFrame, transactions: DataFrame, *, broadcast_max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Lock rows whose customer never used the locked card, although the card was used.

    Only rows with both card and customer; text compared exactly.  txn_customers is
    the number of distinct customers seen on the card.
    """
    named = locks.where(F.col("cardNumber").isNotNull() & F.col("customerId").isNotNull())
    cards = broadcast_if_bounded(named.select("cardNumber").distinct(), named, broadcast_max_rows)
    users = (
        transactions.join(cards, "cardNumber", "left_semi")
        .select("cardNumber", F.col("customerId").alias("user"))
        .distinct()
    )
    per_card = users.groupBy("cardNumber").agg(F.count("user").alias("txn_customers"))
    l = named.alias("l")
    u = users.alias("u")
    return (
        l.join(per_card.alias("p"), F.col("l.cardNumber") == F.col("p.cardNumber"), "inner")
        .join(
            u,
            # Null-safe equality (lock customers are non-null here) keeps this side identical
            # to the one counted above, so the card-user pairs are shuffled once and reused.
            (F.col("l.cardNumber") == F.col("u.cardNumber")) & F.col("l.customerId").eqNullSafe(F.col("u.user")),
            "left_anti",
        )
        .select(
            F.col("l.seq").alias("seq"),
            F.col("l.cardNumber").alias("cardNumber"),
            F.col("l.customerId").alias("lock_customer"),
            F.col("p.txn_customers").alias("txn_customers"),
        )
    )


_COMPARED_FIELDS = ("transactionTs", "cardNumber", "customerId", "atmId", "amount")


def redelivered_transactions(transactions: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, whether the copies agree, and their arrival spread.

    Copies agree when every field has one value across them, a null agreeing only
    with a null.  Everything is an algebraic aggregate, so even an id repeated
    millions of times is combined map-side.
    """
    n = F.count(F.lit(1))
    agree = F.lit(True)
    for f in _COMPARED_FIELDS:
        present = F.count(F.col(f))
        agree = agree & ((present == 0) | ((present == n) & (F.min(f) == F.max(f))))
    return (
        transactions.where(F.col("transactionId").isNotNull())
        .groupBy("transactionId")
        .agg(
            n.alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            agree.alias("identical"),
            (F.max("arrivalMs") - F.min("arrivalMs")).alias("spread_ms"),
        )
        .where(F.col("copies") > 1)
    )


def arrival_delay_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event-time hour: rows, approximate median / 95th / 99th delay and the largest delay.

    delay = arrivalMs - transactionTs.  percentile_approx merges fixed-size sketches,
    so a busy hour is combined map-side; its rank error is at most rows / accuracy.
    """
    delay = F.col("arrivalMs") - F.col("transactionTs")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (
        transactions.groupBy(epoch_floor("transactionTs", HOUR_MS).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"), F.max(delay).alias("max_delay_ms"))
        .select(
            "hour_start",
            "rows",
            F.col("_q")[0].alias("p50_ms"),
            F.col("_q")[1].alias("p95_ms"),
            F.col("_q")[2].alias("p99_ms"),
            "max_delay_ms",
        )
    )


def decode_quality_by_hour(messages: DataFrame) -> DataFrame:
    """Per shard and arrival hour: messages, undecodable ones, and repeats of an earlier payload.

    A message is a repeat when the same payload bytes occur on a message with a
    smaller seq anywhere.  Each distinct payload's first message is found with one
    aggregation by the payload's digest; the repeats of a (shard, hour) are its messages minus the
    first messages that fall in it, so no message is joined back.
    """
    hour = epoch_floor(F.unix_millis(F.col("arrival_ts")), HOUR_MS)
    messages = spread(messages)
    base = (
        decode_transaction_messages(messages)
        .groupBy("shard_id", hour.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.col("rejected").cast("long")).alias("rejected"),
        )
    )
    firsts = (
        messages.groupBy(F.sha2("payload", 256))
        .agg(F.min(F.struct(F.col("seq"), F.col("shard_id"), hour.alias("hour_start"))).alias("_first"))
        .groupBy(F.col("_first.shard_id").alias("shard_id"), F.col("_first.hour_start").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    return base.join(firsts, ["shard_id", "hour_start"], "left").select(
        "shard_id",
        "hour_start",
        "messages",
        "rejected",
        (F.col("messages") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("repeated"),
    )


def excessive_threshold_sweep(
    transactions: DataFrame,
    windows_s: Sequence[int] = SWEEP_WINDOWS_S,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Alerts and alerted customers of the excessive-transactions rule for each window and threshold.

    One scan and one chain of aggregations: rows are counted once in windows of the longest length
    that divides all others, and those counts are added up to each length's windows; per window length and customer, the windows reaching each threshold are
    counted along with the customer's best window; per window length those are summed.
    The (window, threshold) table is then unpivoted, zeros included.
    """
    sizes = F.array(*[F.lit(int(w)) for w in windows_s])
    step = epoch_floor("transactionTs", math.gcd(*map(int, windows_s)) * 1000)
    pairs = (
        transactions.groupBy("customerId", step.alias("step"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("customerId", "step", "n", F.explode(sizes).alias("window_s"))
        .groupBy(
            "window_s",
            "customerId",
            epoch_floor(F.col("step"), F.col("window_s").cast("long") * 1000).alias("window_start"),
        )
        .agg(F.sum("n").alias("n"))
    )
    per_customer = pairs.groupBy("window_s", "customerId").agg(
        F.max("n").alias("top"),
        *[F.count(F.when(F.col("n") >= int(t), 1)).alias(f"_w{t}") for t in thresholds],
    )
    per_window = per_customer.groupBy("window_s").agg(
        *[F.sum(f"_w{t}").alias(f"_a{t}") for t in thresholds],
        *[F.count(F.when(F.col("top") >= int(t), 1)).alias(f"_c{t}") for t in thresholds],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(int(t)).alias("threshold"),
                F.col(f"_a{t}").cast("long").alias("alerts"),
                F.col(f"_c{t}").cast("long").alias("customers"),
            )
            for t in thresholds
        ]
    )
    found = per_window.select("window_s", F.inline(cells))
    grid = transactions.sparkSession.createDataFrame(
        [(int(w), int(n)) for w in windows_s for n in thresholds],
        StructType([StructField("window_s", IntegerType()), StructField("threshold", IntegerType())]),
    )
    return grid.join(F.broadcast(found), ["window_s", "threshold"], "left").select(
        "window_s",
        "threshold",
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
    )


def scam_pair_details(
    transactions: DataFrame,
    settings: RuleSettings,
    *,
    order: Sequence[str] = SEQ_ORDER,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """Both transactions of every small-then-large pair behind a SCAM alert (clock transactionTs)."""
    pairs = scam_pairs(
        transactions,
        settings.small_amount,
        settings.large_amount,
        settings.time_s,
        order=order,
        clock="transactionTs",
        carry=("seq", "transactionId"),
        split_rows=split_rows,
    )
    return pairs.select(
        "customerId",
        F.col("prev.seq").alias("small_seq"),
        F.col("prev.transactionId").alias("small_transaction_id"),
        F.col("prev.amount").alias("small_amount"),
        F.col("prev.transactionTs").alias("small_ts"),
        F.col("seq").alias("large_seq"),
        F.col("transactionId").alias("large_transaction_id"),
        F.col("amount").alias("large_amount"),
        F.col("transactionTs").alias("large_ts"),
        F.try_subtract(F.col("transactionTs"), F.col("prev.transactionTs")).alias("gap_ms"),
    )


def profile_alerts(
    transactions: DataFrame,
    profiles: Mapping[str, RuleSettings],
    *,
    order: Sequence[str] = SEQ_ORDER,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """EXCESSIVE_TRANSACTIONS and SCAM alerts under each settings profile: profile, type, customerId, alertTs.

    Window counts are computed once per distinct window length; the previous-row pairing
    once for all profiles.  Profile thresholds ride along as a small literal array, so no
    profile multiplies the transaction rows before they are reduced.
    """
    names = sorted(profiles)
    if not names:
        return transactions.limit(0).select(F.lit("").alias("profile"), F.lit("").alias("type"), "customerId", F.col("transactionTs").alias("alertTs"))
    specs = F.array(
        *[
            F.struct(
                F.lit(p).alias("profile"),
                F.lit(profiles[p].window_s * 1000).cast("long").alias("size"),
                F.lit(profiles[p].min_count).alias("min_count"),
                F.lit(profiles[p].small_amount).alias("small"),
                F.lit(profiles[p].large_amount).alias("large"),
                F.lit(profiles[p].time_s * 1000).cast("long").alias("limit"),
            )
            for p in names
        ]
    )
    window_sizes = sorted({profiles[p].window_s * 1000 for p in names})
    windows = (
        transactions.select("customerId", "transactionTs", F.explode(F.array(*[F.lit(s).cast("long") for s in window_sizes])).alias("size"))
        .groupBy("size", "customerId", epoch_floor(F.col("transactionTs"), F.col("size")).alias("start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    excessive = windows.select(
        "customerId",
        F.try_add("start", "size").alias("alertTs"),
        F.explode(F.filter(specs, lambda s: (s["size"] == F.col("size")) & (F.col("n") >= s["min_count"]))).alias("s"),
    ).select(F.col("s.profile").alias("profile"), F.lit(EXCESSIVE_TRANSACTIONS).alias("type"), "customerId", "alertTs")

    max_small = max(profiles[p].small_amount for p in names)
    min_large = min(profiles[p].large_amount for p in names)
    with_prev = with_previous_row(
        transactions, "customerId", list(order), ["amount", "transactionTs"], out="prev", split_rows=split_rows
    )
    candidates = with_prev.where((F.col("prev.amount") <= max_small) & (F.col("amount") > min_large))
    scam = candidates.select(
        "customerId",
        F.col("transactionTs").alias("alertTs"),
        F.explode(
            F.filter(
                specs,
                lambda s: (F.col("prev.amount") <= s["small"])
                & (F.col("amount") > s["large"])
                & gap_below(F.col("transactionTs"), F.col("prev.transactionTs"), s["limit"]),
            )
        ).alias("s"),
    ).select(F.col("s.profile").alias("profile"), F.lit(SCAM).alias("type"), "customerId", "alertTs")
    return excessive.unionByName(scam)


def profile_alert_counts(
    transactions: DataFrame,
    locks: DataFrame,
    profiles: Mapping[str, RuleSettings],
    *,
    order: Sequence[str] = SEQ_ORDER,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """Alerts per rule under each settings profile, zeros included, in one pass per rule.

    LOCKED_CARD does not depend on the profile and is counted once.
    """
    spark = transactions.sparkSession
    names = sorted(profiles)
    grid = spark.createDataFrame(
        [(p, t) for p in names for t in ALERT_TYPES],
        StructType([StructField("profile", StringType()), StructField("type", StringType())]),
    )
    if not names:
        return grid.withColumn("alerts", F.lit(0).cast("long"))

    locked = locked_card_alerts(transactions, locks, broadcast_max_rows=broadcast_max_rows).agg(
        F.count(F.lit(1)).alias("n")
    )
    locked_counts = locked.select(
        F.explode(F.array(*[F.lit(p) for p in names])).alias("profile"),
        F.lit(LOCKED_CARD).alias("type"),
        F.col("n").alias("alerts"),
    )
    others = profile_alerts(transactions, profiles, order=order, split_rows=split_rows)
    counts = locked_counts.unionByName(others.groupBy("profile", "type").agg(F.count(F.lit(1)).alias("alerts")))
    return grid.join(counts, ["profile", "type"], "left").select(
        "profile", "type", F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts")
    )


DAY_MS = 86_400_000


def rule_overlap_report(
    transactions: DataFrame,
    locks: DataFrame,
    settings: RuleSettings,
    *,
    order: Sequence[str] = SEQ_ORDER,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """Per customer and UTC day: transactions, how many each rule flagged, and how many two or more rules flagged.

    A transaction is flagged by LOCKED_CARD when it alerts, by SCAM when it completes a
    pair, and by EXCESSIVE_TRANSACTIONS when its window reached the threshold.  Every
    row is flagged in one pass (the previous-row pairing keeps all rows; the lock table
    joins with a size check; the windows over threshold join back on customer and
    window), then the flags are summed.
    """
    size = int(settings.window_s) * 1000
    with_prev = with_previous_row(
        transactions, "customerId", list(order), ["amount", "transactionTs"], out="prev", split_rows=split_rows
    )
    scam = (
        (F.col("prev.amount") <= int(settings.small_amount))
        & (F.col("amount") > int(settings.large_amount))
        & gap_below(F.col("transactionTs"), F.col("prev.transactionTs"), int(settings.time_s) * 1000)
    )
    rows = with_prev.select(
        "customerId",
        "cardNumber",
        "transactionTs",
        epoch_floor("transactionTs", size).alias("window_start"),
        F.coalesce(scam, F.lit(False)).alias("is_scam"),
    )
    times = broadcast_if_bounded(lock_times(locks), locks, broadcast_max_rows).alias("lk")
    r = rows.alias("r")
    locked_cond = (F.col("r.cardNumber") == F.col("lk.cardNumber")) & (
        F.col("lk.lockedAtMs").isNull() | (F.col("lk.lockedAtMs") <= F.col("r.transactionTs"))
    )
    flagged = r.join(times, locked_cond, "left").select(
        "r.*", F.col("lk.cardNumber").isNotNull().alias("is_locked")
    )
    busy = (
        transactions.groupBy("customerId", epoch_floor("transactionTs", size).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= int(settings.min_count))
        .select("customerId", "window_start", F.lit(True).alias("is_excessive"))
    )
    flags = flagged.join(busy, ["customerId", "window_start"], "left").withColumn(
        "is_excessive", F.coalesce(F.col("is_excessive"), F.lit(False))
    )
    rules_hit = F.col("is_locked").cast("int") + F.col("is_excessive").cast("int") + F.col("is_scam").cast("int")
    return flags.groupBy("customerId", epoch_floor("transactionTs", DAY_MS).alias("day_start")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("is_locked").cast("long")).alias("locked_card"),
        F.sum(F.col("is_excessive").cast("long")).alias("excessive"),
        F.sum(F.col("is_scam").cast("long")).alias("scam"),
        F.sum((rules_hit >= 2).cast("long")).alias("multi_rule"),
    )
