"""Text layouts of transactions and locks.

``format_string`` writes a null as ``null`` and never quotes or escapes, which is
exactly what the log and export layouts need; ``to_csv`` would quote delimiters and
write nulls as empty fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The debug text of a transaction, as quoted inside LOCKED_CARD messages.
TRANSACTION_TEXT_FORMAT = (
    "Transaction{transactionTs=%s, transactionId='%s', cardNumber='%s', "
    "customerId='%s', atmId='%s', amount=%s}"
)


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def transaction_text(
    transactionTs="transactionTs",
    transactionId="transactionId",
    cardNumber="cardNumber",
    customerId="customerId",
    atmId="atmId",
    amount="amount",
) -> Column:
    """``Transaction{transactionTs=…, transactionId='…', …}``; nulls print as ``null``."""
    return F.format_string(
        TRANSACTION_TEXT_FORMAT,
        _c(transactionTs),
        _c(transactionId),
        _c(cardNumber),
        _c(customerId),
        _c(atmId),
        _c(amount),
    )


def transaction_log_line() -> Column:
    """Log layout ``transactionTs;transactionId;customerId;cardNumber;atmId;amount`` (customer first)."""
    return F.format_string(
        "%s;%s;%s;%s;%s;%s",
        "transactionTs",
        "transactionId",
        "customerId",
        "cardNumber",
        "atmId",
        "amount",
    )


def transaction_export_line() -> Column:
    """Export layout ``transactionTs;transactionId;cardNumber;customerId;atmId;amount`` (card first)."""
    return F.format_string(
        "%s;%s;%s;%s;%s;%s",
        "transactionTs",
        "transactionId",
        "cardNumber",
        "customerId",
        "atmId",
        "amount",
    )


def lock_log_line() -> Column:
    """Lock log layout ``customerId;cardNumber``; the lock time is not part of it."""
    return F.format_string("%s;%s", "customerId", "cardNumber")


def transaction_message_payload() -> Column:
    """JSON message of a transaction: every value as a JSON string, null fields left out."""
    fields = [
        F.col("transactionTs").cast("string").alias("transactionTs"),
        F.col("transactionId").alias("transactionId"),
        F.col("customerId").alias("customerId"),
        F.col("cardNumber").alias("cardNumber"),
        F.col("atmId").alias("atmId"),
        F.col("amount").cast("string").alias("amount"),
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
