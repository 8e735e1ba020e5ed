"""Decoding the JSON messages of the transaction and lock streams.

Payloads are parsed into Spark's VARIANT type with a fixed set of expected fields,
never an inferred schema, so each field's JSON type can be checked: a number sent
as ``"50"`` and as ``50`` both decode, while ``12.7``, ``"n/a"``, full-width digits,
out-of-range values, unknown field names, truncated JSON and non-JSON text make the
message bad.  Bad messages are marked ``rejected`` instead of failing the job.

Transaction message fields: transactionTs (64-bit), transactionId, customerId,
cardNumber, atmId, amount (32-bit).  A missing or null number is 0; a missing or
null text is null; customerId must be present.
Lock message fields: customerId, cardNumber, both text, either may be missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.numbers import strict_int, strict_long

TRANSACTION_MESSAGE_FIELDS = ("transactionTs", "transactionId", "customerId", "cardNumber", "atmId", "amount")
LOCK_MESSAGE_FIELDS = ("customerId", "cardNumber")

# Variant type names of a JSON integer, and of a JSON null.
_INTEGER_KIND = "BIGINT"
_NULL_KIND = "VOID"


def _parse(messages: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Parse each payload once: per field its variant type name (null when missing) and its text.

    The parser stops after the first JSON value, so the payload is read as the first element of an
    array with its own hash behind it: text after the object keeps the hash from second place.  The
    payload's key list is taken separately to find unknown field names.
    """
    mark = F.xxhash64("payload").cast("string")
    allowed = F.array(*[F.lit(k) for k in fields])
    keys = F.json_object_keys(F.col("payload"))
    staged = messages.select(
        "*",
        F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(","), mark, F.lit("]"))).alias("_v"),
        mark.alias("_mark"),
        (keys.isNotNull() & (F.size(F.array_except(keys, allowed)) == 0)).alias("_known"),
    )
    per_field = []
    for name in fields:
        value = F.variant_get(F.col("_v"), f"$[0].{name}", "variant")
        per_field.append(F.schema_of_variant(value).alias(f"_kind_{name}"))
        per_field.append(F.variant_get(F.col("_v"), f"$[0].{name}", "string").alias(f"_text_{name}"))
    return staged.select("*", (F.try_variant_get(F.col("_v"), "$[1]", "string").eqNullSafe(F.col("_mark")) & F.col("_known")).alias("_object"), *per_field)


def _text_field(field: str) -> tuple[Column, Column]:
    """(ok, value) of a text field: ok when missing, null or a JSON string."""
    kind = F.col(f"_kind_{field}")
    ok = kind.isNull() | kind.isin(_NULL_KIND, "STRING")
    return ok, F.when(kind == "STRING", F.col(f"_text_{field}"))


def _number_field(field: str, parse) -> tuple[Column, Column]:
    """(ok, value) of a whole-number field: JSON integer or digit string in range; 0 when missing or null."""
    kind = F.col(f"_kind_{field}")
    value = (
        F.when(kind.isNull() | (kind == _NULL_KIND), F.lit(0))
        .when(kind.isin(_INTEGER_KIND, "STRING"), parse(F.col(f"_text_{field}")))
    )
    return value.isNotNull(), value


def _emit(staged: DataFrame, keep: list[str], decoded: list[Column]) -> DataFrame:
    """Emit the decoded columns through a one-row generator.

    Filters on decoded columns (such as ``rejected``) cannot be pushed below a
    generator, so Catalyst does not copy the whole parse into the filter and each
    payload is parsed once.
    """
    return staged.select(*keep, F.inline(F.array(F.struct(*decoded))))


def decode_transaction_messages(messages: DataFrame) -> DataFrame:
    """Decode ``payload`` of transaction messages.

    Keeps all input columns and adds the six transaction fields (null on bad rows),
    ``arrivalMs`` (arrival_ts in epoch ms) and ``rejected``.
    """
    staged = _parse(messages, TRANSACTION_MESSAGE_FIELDS)
    ts_ok, ts = _number_field("transactionTs", strict_long)
    amount_ok, amount = _number_field("amount", strict_int)
    texts = {name: _text_field(name) for name in ("transactionId", "customerId", "cardNumber", "atmId")}
    good = F.col("_object") & ts_ok & amount_ok & texts["customerId"][1].isNotNull()
    for ok, _ in texts.values():
        good = good & ok
    good = F.coalesce(good, F.lit(False))
    return _emit(
        staged,
        messages.columns,
        [
            F.when(good, ts.cast("bigint")).alias("transactionTs"),
            F.when(good, texts["transactionId"][1]).alias("transactionId"),
            F.when(good, texts["cardNumber"][1]).alias("cardNumber"),
            F.when(good, texts["customerId"][1]).alias("customerId"),
            F.when(good, texts["atmId"][1]).alias("atmId"),
            F.when(good, amount.cast("int")).alias("amount"),
            F.unix_millis(F.col("arrival_ts")).alias("arrivalMs"),
            (~good).alias("rejected"),
        ],
    )


def decode_lock_messages(messages: DataFrame) -> DataFrame:
    """Decode ``payload`` of lock messages; the lock takes effect when the message arrives.

    Adds cardNumber, customerId, ``lockedAtMs`` (arrival_ts in epoch ms) and ``rejected``.
    """
    staged = _parse(messages, LOCK_MESSAGE_FIELDS)
    card_ok, card = _text_field("cardNumber")
    customer_ok, customer = _text_field("customerId")
    good = F.coalesce(F.col("_object") & card_ok & customer_ok, F.lit(False))
    return _emit(
        staged,
        messages.columns,
        [
            F.when(good, card).alias("cardNumber"),
            F.when(good, customer).alias("customerId"),
            F.unix_millis(F.col("arrival_ts")).alias("lockedAtMs"),
            (~good).alias("rejected"),
        ],
    )


def decoded_transactions(decoded: DataFrame) -> DataFrame:
    """Good rows of decode_transaction_messages in the transaction-history layout."""
    return decoded.where(~F.col("rejected")).select(
        "seq", "transactionTs", "transactionId", "cardNumber", "customerId", "atmId", "amount", "arrivalMs"
    )


def decoded_locks(decoded: DataFrame) -> DataFrame:
    """Good rows of decode_lock_messages in the lock-history layout."""
    return decoded.where(~F.col("rejected")).select("seq", "cardNumber", "customerId", "lockedAtMs")
