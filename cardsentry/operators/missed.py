"""What the rules miss or count twice: bursts cut by a window edge, near pairs, re-delivered rows.

These reports help to choose the rules' settings.  None changes what the rules themselves return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators import rules
from cardsentry.operators.skew import SPLIT_ROWS, broadcast_if_bounded, epoch_floor, gap_below, with_previous_row
from cardsentry.schemas import ALERT_COLUMNS, TRANSACTION_FIELDS
from cardsentry.session import new_run_dir
from cardsentry.settings import RuleSettings


def excessive_edge_misses(transactions: DataFrame, window_s: int, min_count: int) -> DataFrame:
    """Bursts of min_count rows within one window length that a window edge splits in two.

    One row per customer and edge whose windows before and after it both stay below min_count,
    although some interval of the window's length across the edge reaches it.  peak_count is the
    largest number of rows in any such interval.

    Windows are counted first.  Only edges whose two windows together reach min_count are
    looked at row by row, and each of those windows holds fewer rows than min_count, so however busy
    a customer is, no group grows beyond twice that number.
    """
    size, least = int(window_s) * 1000, int(min_count)
    window = epoch_floor("transactionTs", size)
    counts = transactions.groupBy("customerId", window.alias("window_start")).agg(F.count(F.lit(1)).alias("n"))
    beside = F.explode(
        F.array(
            F.struct(F.try_add("window_start", F.lit(size)).alias("edge_ms"), F.col("n").alias("before"), F.lit(0).alias("after")),
            F.struct(F.col("window_start").alias("edge_ms"), F.lit(0).alias("before"), F.col("n").alias("after")),
        )
    )
    edges = (
        counts.where(F.col("n") < least)
        .select("customerId", beside.alias("edge"))
        .groupBy("customerId", "edge.edge_ms")
        .agg(F.sum("edge.before").alias("before_count"), F.sum("edge.after").alias("after_count"))
        .where((F.col("before_count") > 0) & (F.col("after_count") > 0) & (F.col("before_count") + F.col("after_count") >= least))
    )
    sides = edges.select(
        F.col("customerId").alias("_customer"),
        "edge_ms",
        "before_count",
        "after_count",
        F.explode(F.array(F.col("edge_ms") - size, F.col("edge_ms"))).alias("_window"),
    )
    times = (
        transactions.select("customerId", "transactionTs", window.alias("_start"))
        .join(sides, F.col("customerId").eqNullSafe(F.col("_customer")) & (F.col("_start") == F.col("_window")))
        .groupBy("customerId", "edge_ms", "before_count", "after_count")
        .agg(F.collect_list("transactionTs").alias("times"))
    )
    # An interval that holds the most rows can be moved on until it starts at one of them.
    starts = F.filter("times", lambda t: (t > F.col("edge_ms") - size) & (t < F.col("edge_ms")))
    peak = F.array_max(
        F.transform(starts, lambda s: F.size(F.filter("times", lambda t: (t >= s) & (t - s < size))))
    )
    return times.select("customerId", "edge_ms", "before_count", "after_count", peak.cast("long").alias("peak_count")).where(
        F.col("peak_count") >= least
    )


def scam_near_misses(transactions: DataFrame, settings: RuleSettings, *, split_rows: int = SPLIT_ROWS) -> DataFrame:
    """Small-then-large pairs that fail the rule by the time limit alone or by the amount alone.

    needed_setting is the nearest setting that would have raised the alert: the least whole
    number of seconds, or the large amount's threshold.
    """
    small, large, limit = int(settings.small_amount), int(settings.large_amount), int(settings.time_s) * 1000
    pairs = with_previous_row(
        transactions.select("seq", "customerId", "amount", "transactionTs"),
        "customerId", ["seq"], ["seq", "amount", "transactionTs"], split_rows=split_rows,
    )
    in_time = gap_below(F.col("transactionTs"), F.col("prev.transactionTs"), limit)
    enough = F.col("amount") > large
    gap = F.try_subtract("transactionTs", "prev.transactionTs")
    return pairs.where((F.col("prev.amount") <= small) & (F.col("amount") > small) & (in_time != enough)).select(
        "customerId",
        F.col("prev.seq").alias("small_seq"),
        F.col("prev.amount").alias("small_amount"),
        F.col("seq").alias("large_seq"),
        F.col("amount").alias("large_amount"),
        gap.alias("gap_ms"),
        F.when(enough, F.lit("time")).otherwise(F.lit("amount")).alias("missed_by"),
        F.when(enough, F.expr("div(transactionTs - prev.transactionTs, 1000)") + 1).otherwise(F.col("amount").cast("long") - 1).alias("needed_setting"),
    )


def redelivery_alert_impact(transactions: DataFrame, locks: DataFrame, settings: RuleSettings) -> DataFrame:
    """Alerts that occur more or less often because transactions were delivered more than once.

    The rules run over all rows and over the first delivery of each transaction (rows equal in all
    transaction fields are deliveries of one).  Every rule looks at one customer's rows only, so
    both runs are confined to customers with a re-delivery; nobody else's alerts can differ.

    These customers are found by hashes, and their rows are stored once for all rules.  Where two hashes
    are equal by chance, a customer more is looked at, whose alerts are then the same in both runs.
    """
    fields = list(TRANSACTION_FIELDS)
    spark = transactions.sparkSession
    path = new_run_dir(spark, "redeliveries")
    (
        transactions.groupBy(F.xxhash64(*fields).alias("_transaction"))
        .agg(F.count(F.lit(1)).alias("_copies"), F.min(F.xxhash64("customerId")).alias("_customer"))
        .where(F.col("_copies") > 1).select("_customer").distinct().write.parquet(f"{path}/customers")
    )
    repeated = spark.read.schema("_customer long").parquet(f"{path}/customers")
    repeated = broadcast_if_bounded(repeated, repeated)
    touched = transactions.select("seq", *fields).join(repeated, F.xxhash64("customerId") == F.col("_customer"), "left_semi")
    deliveries = Window.partitionBy(*fields).orderBy(F.asc_nulls_last("seq"))
    touched = touched.withColumn("_first", F.row_number().over(deliveries) == 1)
    touched.write.parquet(f"{path}/rows")
    rows = spark.read.schema(touched.schema).parquet(f"{path}/rows")
    tag = lambda some, all_rows: rules.all_alerts(some.drop("_first"), locks, settings).select(
        *ALERT_COLUMNS, F.lit(int(all_rows)).alias("_all"), F.lit(int(not all_rows)).alias("_once")
    )
    return (
        tag(rows, True)
        .unionByName(tag(rows.where("_first"), False))
        .groupBy(*ALERT_COLUMNS)
        .agg(F.sum("_all").alias("alerts_all"), F.sum("_once").alias("alerts_once"))
        .where(F.col("alerts_all") != F.col("alerts_once"))
    )
