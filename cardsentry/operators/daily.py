"""An alert table kept current with one run for each day of arrivals.

``run_day`` adds the alerts that a day's transactions and locks complete, without going through the
days before again.  What earlier days leave behind is stored next to the alerts, one folder a day:

* ``windows``: transactions per customer and counting window,
* ``armed``: customers whose last transaction was small,
* ``locks``: cards with the time from which a lock of that day covers them.

A run reads the folders of earlier days and writes only its own, so it can be repeated, and one
that was broken off can be started again.  Days must be run in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cardsentry.functions.alerts import LOCKED_CARD, locked_card_message
from cardsentry.operators import rules
from cardsentry.operators.skew import BROADCAST_MAX_ROWS, broadcast_if_bounded, epoch_floor
from cardsentry.schemas import ALERT, ALERT_COLUMNS, CARD_TRANSACTIONS
from cardsentry.settings import RuleSettings

DAY_MS = 86_400_000
ARRIVAL = ("arrivalMs", "seq")
#: A lock of unknown time covers all times.
ALWAYS = -(1 << 63)
#: Up to this many event days are named when earlier windows are read; others are not skipped.
NAMED_DAYS = 400
#: Up to this many windows that may lie in several runs are looked up by broadcast (about 100 bytes each).
SHARED_WINDOWS = 200_000

WINDOWS = "event_day long, customerId string, window_start long, n long, first struct<arrivalMs: long, seq: long, transactionId: string>, run_day long"
LOCKS = "cardNumber string, since long, run_day long"
DAILY_ALERT = StructType([*ALERT.fields, StructField("raised_day_ms", LongType())])


def _earlier(spark: SparkSession, path: str, kind: str, schema: str, day: int) -> DataFrame | None:
    """What the runs of earlier days stored of one kind, or None before the first run."""
    try:
        return spark.read.schema(schema).parquet(f"{path}/{kind}").where(F.col("run_day") < day)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def _store(rows: DataFrame, path: str, kind: str, day: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/{kind}/run_day={day}")


def _reachable(stored: DataFrame, day: int, min_count: int) -> tuple[DataFrame, int | None]:
    """The stored counts without those of windows that cannot reach ``min_count`` today, and the number
    of today's transactions (None: unknown, as they fall on too many days).

    Most transactions arrive on the day they are made, so nearly every window lies in one run.  Only
    windows of earlier days that got rows today, and windows of today or later that an earlier
    run stored, may lie in several; any other must reach the count by today's rows alone.
    """
    of_today = F.col("run_day") == day
    ahead = stored.where(~of_today & (F.col("event_day") >= day))
    by_day = (
        stored.where(of_today).unionByName(ahead).groupBy(of_today.alias("of_today"), "event_day")
        .agg(F.count(F.lit(1)).alias("windows"), F.sum("n").alias("n")).limit(NAMED_DAYS + 1).collect()
    )
    if len(by_day) > NAMED_DAYS:
        return stored, None
    rows = sum(r["n"] for r in by_day if r["of_today"])
    days = [r["event_day"] for r in by_day if r["of_today"] and r["event_day"] is not None]
    stored = stored.where(F.col("event_day").isin(days))
    if sum(r["windows"] for r in by_day if not r["of_today"] or (r["event_day"] or 0) < day) > SHARED_WINDOWS:
        return stored, rows
    late = stored.where(of_today & (F.col("event_day") < day))
    shared = late.unionByName(ahead).select(
        F.col("customerId").alias("_customer"), F.col("window_start").alias("_start"), F.lit(True).alias("_shared")
    )
    same = F.col("customerId").eqNullSafe(F.col("_customer")) & F.col("window_start").eqNullSafe(F.col("_start"))
    marked = stored.join(F.broadcast(shared.distinct()), same, "left")
    return marked.where(F.col("_shared") | (of_today & (F.col("n") >= min_count))), rows


def _window_alerts(today: DataFrame, path: str, day: int, settings: RuleSettings) -> tuple[DataFrame, int | None]:
    """EXCESSIVE_TRANSACTIONS alerts of windows that reach the count today, and the number of today's
    transactions if it is known."""
    spark, size = today.sparkSession, settings.window_s * 1000
    start = epoch_floor("transactionTs", size)
    counts = today.groupBy(epoch_floor(start, DAY_MS).alias("event_day"), "customerId", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*ARRIVAL, "transactionId")).alias("first")
    )
    _store(counts.sortWithinPartitions("event_day"), path, "windows", day)
    stored = spark.read.schema(WINDOWS).parquet(f"{path}/windows").where(F.col("run_day") <= day)
    stored, rows = _reachable(stored, day, settings.min_count)
    of = lambda when: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0))
    full = (
        stored.groupBy("customerId", "window_start")
        .agg(of(F.col("run_day") < day).alias("before"), F.sum("n").alias("txn_count"), F.min("first").alias("first"))
        .where((F.col("before") < settings.min_count) & (F.col("txn_count") >= settings.min_count))
        .select(
            "customerId", "txn_count", F.col("first.transactionId").alias("first_transaction_id"),
            F.try_add("window_start", F.lit(size).cast("long")).alias("window_end"),
        )
    )
    return rules.excessive_alerts_from_counts(full, settings.min_count), rows


def _pair_alerts(
    today: DataFrame, path: str, day: int, previous: int | None, settings: RuleSettings, count: int | None
) -> DataFrame:
    """SCAM alerts of today's transactions, the first of which may follow an earlier day's small one.

    ``count`` is the number of today's transactions, if known.
    """
    columns = ("arrivalMs", "seq", "customerId", "transactionId", "amount", "transactionTs")
    rows = today.select(*columns, F.lit(True).alias("_today"))
    if previous is not None:
        rows = rows.unionByName(
            today.sparkSession.read.schema(CARD_TRANSACTIONS).parquet(f"{path}/armed/run_day={previous}").select(*columns, F.lit(False).alias("_today"))
        )
    last = F.max(F.struct(*columns[:2], "transactionId", "amount", "transactionTs")).alias("last")
    armed = rows.groupBy("customerId").agg(last).where(F.col("last.amount") <= settings.small_amount)
    _store(armed.select("customerId", "last.*"), path, "armed", day)
    # An earlier day adds at most one row to a customer.
    return rules.scam_alerts(
        rows, settings.small_amount, settings.large_amount, settings.time_s, order=ARRIVAL,
        most_rows=None if count is None else count + 1,
    )


def _lock_alerts(transactions: DataFrame, today: DataFrame, locks: DataFrame, path: str, day: int) -> DataFrame:
    """LOCKED_CARD alerts: today's uses of cards locked so far, and earlier uses that only a lock
    of today covers."""
    spark = today.sparkSession
    since = F.min(F.coalesce("lockedAtMs", F.lit(ALWAYS))).alias("since")
    earlier = _earlier(spark, path, "locks", LOCKS, day)
    _store(locks.where("cardNumber IS NOT NULL").groupBy("cardNumber").agg(since), path, "locks", day)
    new = spark.read.schema("cardNumber string, since long").parquet(f"{path}/locks/run_day={day}")
    known = new.withColumn("until", F.lit(None).cast("long"))
    if earlier is not None:
        known = new.select("cardNumber", "since", F.lit(None).cast("long").alias("until")).unionByName(
            earlier.select("cardNumber", F.lit(None).cast("long").alias("since"), F.col("since").alias("until"))
        )
    known = known.groupBy("cardNumber").agg(F.min("since").alias("since"), F.min("until").alias("until"))
    # since: from a lock of today on; until: covered by earlier locks from then on.
    all_locks = known if earlier is None else earlier.select("cardNumber").unionByName(new.select("cardNumber"))
    side = lambda rows, bound: broadcast_if_bounded(rows.withColumnRenamed("cardNumber", "_card"), bound, BROADCAST_MAX_ROWS)
    on_card = F.col("cardNumber") == F.col("_card")
    ts = F.col("transactionTs")
    hits = today.join(side(known, all_locks), on_card & (ts >= F.least("since", "until")), "left_semi")

    added = known.where("since IS NOT NULL AND (until IS NULL OR since < until)")
    first = new.agg(F.min("since")).first()[0]
    if first is not None:
        before = transactions.where((F.col("arrivalMs") < day) & (ts >= first))
        covered = on_card & (ts >= F.col("since")) & (F.col("until").isNull() | (ts < F.col("until")))
        hits = hits.unionByName(before.join(side(added, new), covered, "left_semi"))
    return hits.select(
        F.lit(LOCKED_CARD).alias("type"), locked_card_message().alias("msg"), "customerId", "transactionId", ts.alias("alertTs")
    )


def run_day(
    transactions: DataFrame, locks: DataFrame, path: str, day: int, settings: RuleSettings, previous: int | None = None
) -> None:
    """Add the alerts that became due on ``day`` (its first epoch millisecond, UTC) to the table at ``path``.

    Both inputs carry arrivalMs and may hold other days, too; later ones are not read.  Of earlier
    transactions only those of newly locked cards are looked at.  ``previous`` is the day of the run
    before (None for the first).
    """
    arrived = F.col("arrivalMs").between(day, day + DAY_MS - 1)
    today = transactions.where(arrived)
    alerts = _lock_alerts(transactions, today, locks.where(arrived), path, day)
    windows, count = _window_alerts(today, path, day, settings)
    for part in (windows, _pair_alerts(today, path, day, previous, settings, count)):
        alerts = alerts.unionByName(part.select(*ALERT_COLUMNS))
    alerts.write.mode("overwrite").parquet(f"{path}/alerts/raised_day_ms={day}")


def arrival_days(*tables: DataFrame) -> list[int]:
    """The UTC days on which any row of the tables arrived, in order."""
    found = set()
    for table in tables:
        found |= {r[0] for r in table.select(epoch_floor("arrivalMs", DAY_MS)).distinct().collect()}
    return sorted(found)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alert table; empty before the first run."""
    try:
        return spark.read.schema(DAILY_ALERT).parquet(f"{path}/alerts")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], DAILY_ALERT)
        raise
