"""Column expressions: text layouts, alert texts, sink keys and strict number parsing.

Every function returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation and runs on the executors.
"""

from cardsentry.functions.alerts import (
    alert_partition_key,
    alert_value_json,
    excessive_message,
    java_string_hash,
    locked_card_message,
    scam_message,
)
from cardsentry.functions.numbers import strict_int, strict_long
from cardsentry.functions.render import (
    lock_log_line,
    transaction_export_line,
    transaction_log_line,
    transaction_message_payload,
    transaction_text,
)

__all__ = [
    "alert_partition_key",
    "alert_value_json",
    "excessive_message",
    "java_string_hash",
    "locked_card_message",
    "lock_log_line",
    "scam_message",
    "strict_int",
    "strict_long",
    "transaction_export_line",
    "transaction_log_line",
    "transaction_message_payload",
    "transaction_text",
]
