"""Helpers for building small inputs and comparing results as multisets."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from cardsentry.schemas import CARD_LOCKS, CARD_TRANSACTIONS


def transactions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Transactions from partial dicts; seq defaults to the position, the rest to plain values."""
    full = []
    for i, r in enumerate(rows):
        full.append(
            (
                r.get("seq", i),
                r.get("transactionTs", 0),
                r.get("transactionId", f"t{i}"),
                r.get("cardNumber", "k1"),
                r.get("customerId", "c1"),
                r.get("atmId", "a1"),
                r.get("amount", 500),
                r.get("arrivalMs", r.get("transactionTs", 0)),
            )
        )
    return spark.createDataFrame(full, CARD_TRANSACTIONS)


def locks(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = [
        (r.get("seq", i), r.get("cardNumber", "k1"), r.get("customerId", "c1"), r.get("lockedAtMs"))
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(full, CARD_LOCKS)


def multiset(df: DataFrame, cols: list[str] | None = None) -> Counter:
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())
