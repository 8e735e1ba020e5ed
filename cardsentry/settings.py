"""Rule settings: the thresholds of the three rules and the stream names.

A settings profile is a group of ``key = value`` properties.  Numeric keys are
whole numbers of seconds, transactions or currency units.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RuleSettings:
    """Typed parameters of the three rules.

    window_s      length of the tumbling window of the excessive-transactions rule
    min_count     transactions per customer and window that raise an alert (inclusive)
    small_amount  an amount at or below this arms the small-then-large rule
    large_amount  an amount strictly above this, right after a small one, alerts
    time_s        how long an armed small amount stays armed (a gap of exactly this expires)
    """

    region: str = "eu-west-1"
    transactions_stream: str = "transactions"
    locks_stream: str = "locked-cards"
    alerts_stream: str = "transaction-alerts"
    window_s: int = 15
    min_count: int = 10
    small_amount: int = 1
    large_amount: int = 900
    time_s: int = 30

    def validate(self) -> "RuleSettings":
        """Return self, or raise ValueError when a window, count or time is not positive."""
        bad = [name for name in ("window_s", "min_count", "time_s") if getattr(self, name) <= 0]
        if bad:
            raise ValueError(f"settings must be positive: {', '.join(bad)}")
        return self

    def with_values(self, **changes) -> "RuleSettings":
        return replace(self, **changes)


# Property names of a settings profile, with the typed field each one fills.
PROPERTY_FIELDS = {
    "region": "region",
    "transactionsStreamName": "transactions_stream",
    "lockedCardsStreamName": "locks_stream",
    "alertsStreamName": "alerts_stream",
    "excessiveTransactionWindow": "window_s",
    "excessiveTransactionCount": "min_count",
    "scamDetectorSmallAmount": "small_amount",
    "scamDetectorLargeAmount": "large_amount",
    "scamDetectorTime": "time_s",
}

NUMERIC_PROPERTIES = (
    "excessiveTransactionWindow",
    "excessiveTransactionCount",
    "scamDetectorSmallAmount",
    "scamDetectorLargeAmount",
    "scamDetectorTime",
)

# Values used when a profile leaves a key out.
DEFAULT = RuleSettings()

# The values the job runs with in production.
DEPLOYED = RuleSettings(
    window_s=60, min_count=5, small_amount=1, large_amount=950, time_s=30, alerts_stream="alerts"
)

# Wide windows and limits, for sparse test traffic such as one event per user and day.
TESTDATA = RuleSettings(window_s=86400, min_count=5, small_amount=5, large_amount=100, time_s=21600)
