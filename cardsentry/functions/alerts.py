"""Alert texts and the keyed JSON records of the alert stream."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.functions.render import transaction_text

# Alert types and the message templates that go with them.
LOCKED_CARD = "LOCKED_CARD"
EXCESSIVE_TRANSACTIONS = "EXCESSIVE_TRANSACTIONS"
SCAM = "SCAM"
ALERT_TYPES = (LOCKED_CARD, EXCESSIVE_TRANSACTIONS, SCAM)

LOCKED_CARD_PREFIX = "Suspicious transaction "
EXCESSIVE_FORMAT = "Excessive transactions for customer=%s"
SCAM_FORMAT = "Suspicious operations for customer %s"

_TWO_32 = 4294967296


def locked_card_message() -> Column:
    """``Suspicious transaction Transaction{…}`` from the row's transaction columns."""
    return F.concat(F.lit(LOCKED_CARD_PREFIX), transaction_text())


def excessive_message(customer: str | Column = "customerId") -> Column:
    return F.format_string(EXCESSIVE_FORMAT, F.col(customer) if isinstance(customer, str) else customer)


def scam_message(customer: str | Column = "customerId") -> Column:
    return F.format_string(SCAM_FORMAT, F.col(customer) if isinstance(customer, str) else customer)


def java_string_hash(text: Column) -> Column:
    """The JVM's ``String.hashCode`` of each value as a signed 32-bit INT; null for null.

    h = sum of c_i * 31^(n-1-i) over the UTF-16 code units c_i, wrapped to 32 bits.
    Spark's ``reflect`` calls the JDK's static ``java.util.Objects.hashCode`` on the
    string, so this is the JVM's own definition, evaluated on the executors.
    """
    hashed = F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), text).cast("int")
    return F.when(text.isNotNull(), hashed)


def _signed32(unsigned: Column) -> Column:
    return F.when(unsigned >= 2**31, unsigned - _TWO_32).otherwise(unsigned)


def alert_partition_key(type_col: str = "type", msg_col: str = "msg") -> Column:
    """Decimal text of the JVM hash of an alert: 961 + 31*h(type) + h(msg), wrapped to 32 bits.

    Identical alerts get the same key, so they land on the same stream shard.
    """
    h_type = java_string_hash(F.col(type_col)).cast("bigint")
    h_msg = java_string_hash(F.col(msg_col)).cast("bigint")
    combined = F.pmod(F.lit(961) + F.lit(31) * h_type + h_msg, F.lit(_TWO_32))
    return _signed32(combined).cast("string")


def alert_value_json(type_col: str = "type", msg_col: str = "msg") -> Column:
    """The alert message on the wire: ``{"type":…,"msg":…}``, nulls written out."""
    return F.to_json(
        F.struct(F.col(type_col).alias("type"), F.col(msg_col).alias("msg")),
        {"ignoreNullFields": "false"},
    )
