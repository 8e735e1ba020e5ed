"""Seeded synthetic card traffic for load tests, generated by Spark at any size.

Transactions draw a customer uniformly from a pool (one card per customer), an ATM
from a pool and a whole amount from 0 to 999; every id is lower-case hex.  A card
lock follows every ``lock_every`` transactions, for a customer drawn the same way.
Each value depends only on (seed, row id), so the data does not depend on how the
rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.schemas import CARD_LOCKS, CARD_TRANSACTIONS

# Start of generated event time: 2026-11-02T00:00:00Z.
START_MS = 1_793_577_600_000


def _draw(seed: int, tag: str, modulus: int) -> Column:
    """A uniform draw in [0, modulus) from the row id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), F.col("id")), F.lit(modulus))


def _hex_id(seed: int, tag: str, value: Column, length: int) -> Column:
    return F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), value.cast("string")), 256), 1, length)


def _customer(seed: int, index: Column) -> tuple[Column, Column]:
    return _hex_id(seed, "customer", index, 16), _hex_id(seed, "card", index, 24)


def synthetic_transactions(
    spark: SparkSession,
    rows: int,
    *,
    customers: int = 10_000,
    atms: int = 100,
    seed: int = 0,
    gap_ms: int = 2,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` transactions in arrival order, ``gap_ms`` apart, in the history layout."""
    ids = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    customer_id, card = _customer(seed, _draw(seed, "customer", customers))
    ts = F.lit(START_MS) + F.col("id") * gap_ms
    out = ids.select(
        F.col("id").alias("seq"),
        ts.alias("transactionTs"),
        _hex_id(seed, "transaction", F.col("id"), 20).alias("transactionId"),
        card.alias("cardNumber"),
        customer_id.alias("customerId"),
        _hex_id(seed, "atm", _draw(seed, "atm", atms), 4).alias("atmId"),
        _draw(seed, "amount", 1000).cast("int").alias("amount"),
        ts.alias("arrivalMs"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in CARD_TRANSACTIONS.fields])


def synthetic_locks(
    spark: SparkSession,
    rows: int,
    *,
    customers: int = 10_000,
    seed: int = 0,
    gap_ms: int = 2,
    lock_every: int = 20_000,
) -> DataFrame:
    """One lock after transaction 0, lock_every, 2*lock_every, ... of a run of ``rows`` transactions."""
    ids = spark.range(0, rows, lock_every)
    customer_id, card = _customer(seed, _draw(seed, "locked-customer", customers))
    out = ids.select(
        F.col("id").alias("seq"),
        card.alias("cardNumber"),
        customer_id.alias("customerId"),
        (F.lit(START_MS) + F.col("id") * gap_ms).alias("lockedAtMs"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in CARD_LOCKS.fields])
