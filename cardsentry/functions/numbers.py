r"""Strict parsing of whole numbers held as text.

Spark's cast trims spaces and accepts a leading '+', and ANSI casts fail the whole
query on bad input.  The feeds need a stricter, non-failing rule: an optional '-'
followed by ASCII digits, within range, and null for anything else.  Patterns end in
``\z`` because Java's ``$`` also matches before a trailing line terminator such as ``\r``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^-?[0-9]+\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def strict_long(text: Column, allow_plus: bool = False) -> Column:
    """64-bit value of ``-?[0-9]+`` text (``[+-]?`` with allow_plus); null when malformed or out of range."""
    return F.when(text.rlike(SIGNED_DIGITS if allow_plus else DIGITS), text.try_cast("bigint"))


def strict_int(text: Column, allow_plus: bool = False) -> Column:
    """32-bit value of ``-?[0-9]+`` text (``[+-]?`` with allow_plus); null when malformed or out of range."""
    return F.when(text.rlike(SIGNED_DIGITS if allow_plus else DIGITS), text.try_cast("int"))
