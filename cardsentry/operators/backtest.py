"""How well each settings profile's alerts foresee card locks.

An alert foresees the lock of each card of its customer that was locked later.  Alerts are summed per
hour before a customer's time line is looked at as a whole, so that a busy customer costs one row
an hour, however many alerts it raised.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.alerts import EXCESSIVE_TRANSACTIONS, SCAM
from cardsentry.operators.rules import lock_times
from cardsentry.operators.skew import epoch_floor

HOUR_MS = 3_600_000
MINUTE_MS = 60_000
RULE = ["profile", "type"]


def customer_locks(transactions: DataFrame, locks: DataFrame) -> DataFrame:
    """customerId, cardNumber and lockedAtMs of each customer's used cards with a known lock time."""
    used = transactions.where("customerId IS NOT NULL AND cardNumber IS NOT NULL").select("customerId", "cardNumber").distinct()
    return used.join(lock_times(locks).where("lockedAtMs IS NOT NULL"), "cardNumber").select("customerId", "cardNumber", "lockedAtMs")


def last_alert_before_lock(alerts: DataFrame, owned: DataFrame) -> DataFrame:
    """profile, type, cardNumber and lead_ms, from the last alert that foresees the card's lock to the lock.

    Alerts of the lock's own hour are compared one by one, earlier ones by their hour's last.
    """
    line = [*RULE, "customerId"]
    targets = owned.select("customerId", "cardNumber", "lockedAtMs", epoch_floor("lockedAtMs", HOUR_MS).alias("_hour"))
    timed = alerts.join(owned.select("customerId").distinct(), "customerId", "left_semi").select(
        *line, "alertTs", epoch_floor("alertTs", HOUR_MS).alias("_hour")
    )
    hours = timed.groupBy(*line, "_hour").agg(F.max("alertTs").alias("_last"))
    lock_hours = hours.select(*line).distinct().join(targets.select("customerId", "_hour").distinct(), "customerId")
    earlier = Window.partitionBy(*line).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        hours.unionByName(lock_hours.withColumn("_last", F.lit(None).cast("long")))
        .groupBy(*line, "_hour").agg(F.max("_last").alias("_last"))
        .withColumn("alertTs", F.max("_last").over(earlier))
        .where("alertTs IS NOT NULL")
        .join(targets, ["customerId", "_hour"])
    )
    within = timed.join(targets, ["customerId", "_hour"]).where("alertTs < lockedAtMs")
    found = [*RULE, "cardNumber", "lockedAtMs", "alertTs"]
    return (
        before.select(*found).union(within.select(*found))
        .groupBy(*RULE, "cardNumber")
        .agg((F.max("lockedAtMs") - F.max("alertTs")).alias("lead_ms"))
    )


def lower_median(rows: DataFrame, value: str) -> DataFrame:
    """Each profile's and type's number of rows, ``foreseen``, and exact median of ``value``.

    Of two middle values the lower one counts.  The median's minute is found first, and then the value among
    those of that minute, so no task holds all values.
    """
    minutes = rows.groupBy(*RULE, epoch_floor(value, MINUTE_MS).alias("_minute")).agg(F.count(F.lit(1)).alias("_n"))
    run = Window.partitionBy(*RULE).orderBy("_minute")
    total = F.sum("_n").over(Window.partitionBy(*RULE))
    middle = (
        minutes.select(*RULE, "_minute", "_n", F.sum("_n").over(run).alias("_upto"), total.alias("foreseen"))
        .withColumn("_rank", F.expr("(foreseen + 1) div 2"))
        .where("_upto >= _rank AND _upto - _n < _rank")
        .select(*RULE, "_minute", "foreseen", F.expr("_rank - (_upto - _n)").alias("_rank"))
    )
    values = rows.withColumn("_minute", epoch_floor(value, MINUTE_MS)).join(F.broadcast(middle), [*RULE, "_minute"])
    counted = values.groupBy(*RULE, "foreseen", "_rank", value).agg(F.count(F.lit(1)).alias("_n"))
    return (
        counted.withColumn("_upto", F.sum("_n").over(Window.partitionBy(*RULE).orderBy(value)))
        .where("_upto >= _rank AND _upto - _n < _rank")
        .select(*RULE, "foreseen", value)
    )


def rule_backtest(transactions: DataFrame, alerts: DataFrame, owned: DataFrame, profiles: Iterable[str]) -> DataFrame:
    """Per profile and rule: alerts, how many foresee a lock, and how many locks they foresee.

    ``alerts`` has profile, type, customerId and alertTs; ``owned`` comes from customer_locks.  chance is the
    share of all transactions that would foresee a lock as alerts, the precision of a rule that picks at
    random.  Divisions by zero give null.  Profiles without alerts stay, with zeros.
    """
    spark = transactions.sparkSession
    grid = spark.createDataFrame([(p, t) for p in sorted(profiles) for t in (EXCESSIVE_TRANSACTIONS, SCAM)], "profile string, type string")
    latest = owned.groupBy("customerId").agg(F.max("lockedAtMs").alias("_latest"))
    hit = lambda ts: F.coalesce(F.sum((F.col(ts) < F.col("_latest")).cast("long")), F.lit(0))
    chance = transactions.join(latest, "customerId", "left").agg(F.try_divide(hit("transactionTs"), F.count(F.lit(1))).alias("chance"))
    cards = owned.agg(F.count_distinct("cardNumber").alias("locked_cards"))
    counts = alerts.join(latest, "customerId", "left").groupBy(*RULE).agg(F.count(F.lit(1)).alias("alerts"), hit("alertTs").alias("hits"))
    leads = lower_median(last_alert_before_lock(alerts, owned), "lead_ms")
    none = lambda column: F.coalesce(column, F.lit(0)).cast("long").alias(column)
    return (
        grid.join(counts, RULE, "left").join(leads, RULE, "left")
        .select(*RULE, none("alerts"), none("hits"), none("foreseen"), "lead_ms")
        .crossJoin(F.broadcast(chance.crossJoin(cards)))
        .select(
            *RULE, "alerts", "hits",
            F.try_divide("hits", "alerts").alias("precision"),
            "chance", "locked_cards", "foreseen",
            F.try_divide("foreseen", "locked_cards").alias("recall"),
            "lead_ms",
        )
    )
