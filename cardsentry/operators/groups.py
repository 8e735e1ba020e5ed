"""Groups of customers who share cards, directly or through other customers.

A card may be shared by many customers, and a group may hold a large share of all of them.  Each
card therefore links its customers to the least of them only, and links are replaced step by step
until every customer points at the least of its group; no task ever sees a whole group's links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.session import new_run_dir


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def group_members(links: DataFrame) -> DataFrame:
    """member and group_id, the least member connected with it, of all members that ``links`` connect.

    ``links`` has the columns high and low.  Each step points a member's higher neighbours, and then
    its lower ones, at its least neighbour.  Both keep everything connected, and the number of steps grows
    with the logarithm of the longest chain, not with its length.
    """
    low_high = lambda a, b: (F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = _stored(links.where("high <> low").select(*low_high("high", "low")).distinct(), "group-links")
    while True:
        both = links.select(F.col("high").alias("member"), F.col("low").alias("other")).union(links.select("low", "high"))
        least = both.groupBy("member").agg(F.least("member", F.min("other")).alias("least"))
        higher = both.where("other > member").join(least, "member").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        higher = _stored(higher, "group-links")
        least = higher.groupBy("high").agg(F.min("low").alias("least"))
        lower = higher.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = _stored(lower.union(least.select("high", "least")).distinct(), "group-links")
        pointing = links.groupBy("high").agg(F.count(F.lit(1)).alias("n"))
        undecided = pointing.where("n > 1").select("high").union(links.join(pointing.select(F.col("high").alias("low")), "low", "left_semi").select("high"))
        if undecided.isEmpty():
            break
    return links.select(F.col("high").alias("member"), F.col("low").alias("group_id")).union(
        links.select("low", "low").distinct()
    )


def linked_customer_groups(transactions: DataFrame, locks: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per customer who shares a card: its group, the group's size, and both their alerts.

    Transactions and locks both tie a customer to a card, compared as exact text; rows that lack either
    tie nothing.  Repeated rows change nothing but the number of alerts.
    """
    ties = transactions.select("customerId", "cardNumber").union(locks.select("customerId", "cardNumber"))
    ties = _stored(ties.where("customerId IS NOT NULL AND cardNumber IS NOT NULL").distinct(), "customer-cards")
    cards = ties.groupBy("cardNumber").agg(F.min("customerId").alias("low"))
    members = _stored(group_members(ties.join(cards, "cardNumber").select(F.col("customerId").alias("high"), "low")), "group-members")
    members = members.withColumnRenamed("member", "customerId")

    counts = alerts.groupBy("customerId").agg(F.count(F.lit(1)).alias("alerts"))
    customers = _stored(
        members.join(counts, "customerId", "left").select("customerId", "group_id", F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts")),
        "group-alerts",
    )
    sizes = customers.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_customers"), F.sum("alerts").alias("group_alerts"))
    group_cards = (
        cards.join(members.withColumnRenamed("customerId", "low"), "low").groupBy("group_id").agg(F.count(F.lit(1)).alias("group_cards"))
    )
    return customers.join(sizes.join(group_cards, "group_id"), "group_id").select(
        "customerId", "group_id", "group_customers", "group_cards", "alerts", "group_alerts"
    )
