"""The daily alert table: repeated and broken-off runs, and locks that arrive late."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import daily
from cardsentry.schemas import LOCK_DELIVERIES
from cardsentry.settings import DEPLOYED
from tests.util import multiset, transactions

DAY = daily.DAY_MS


@pytest.fixture()
def made_up(spark):
    """Three days of transactions of one customer, and two locks."""
    rows = [
        dict(transactionTs=DAY - 5000 + 1000 * i, amount=1 if i == 3 else 999, arrivalMs=day * DAY, cardNumber=f"k{i % 2}")
        for i, day in enumerate((0, 0, 0, 0, 1, 2, 2))
    ]
    locks = [(0, "k0", "c1", DAY - 4000, 2 * DAY), (1, "k1", "c1", None, DAY), (2, "k1", "c1", 5, 2 * DAY), (3, None, "c1", 5, 0)]
    return transactions(spark, rows), spark.createDataFrame(locks, LOCK_DELIVERIES)


def run(made_up, path, days):
    for day in days:
        daily.run_day(*made_up, path, day * DAY, DEPLOYED, (day - 1) * DAY if day else None)


def found(spark, path):
    return multiset(daily.read_alerts(spark, path).select("type", "transactionId", F.expr(f"raised_day_ms div {DAY}").alias("day")))


def test_alerts_are_due_when_their_last_part_arrives(spark, made_up, scratch):
    run(made_up, scratch, range(3))
    assert found(spark, scratch) == {
        **{("LOCKED_CARD", t, 1): 1 for t in ("t1", "t3")},
        **{("LOCKED_CARD", t, 2): 1 for t in ("t2", "t4", "t5", "t6")},
        ("EXCESSIVE_TRANSACTIONS", "t0", 1): 1,
        ("SCAM", "t4", 1): 1,
    }


def test_running_a_day_again_changes_nothing(spark, made_up, scratch):
    run(made_up, scratch, range(3))
    once = found(spark, scratch)
    run(made_up, scratch, (1, 2, 2, 0))
    assert found(spark, scratch) == once


def test_no_run_yet(spark, scratch):
    assert daily.read_alerts(spark, f"{scratch}/none").count() == 0
    assert daily.arrival_days(transactions(spark, []).limit(0)) == []


@pytest.mark.parametrize("most_shared", (daily.SHARED_WINDOWS, 0))
def test_windows_filled_over_several_days(spark, scratch, monkeypatch, most_shared):
    """Windows get rows on later days, or before their own day; one customer is unknown."""
    monkeypatch.setattr(daily, "SHARED_WINDOWS", most_shared)
    windows = {
        "late": (0, (0, 0, 0, 1, 2, 2)), "once": (2, (2,) * 5), "early": (2, (0, 1, 1, 2, 2)), "full": (0, (0,) * 5 + (1, 2)),
        "few": (1, (1, 1, 2, 2)), None: (0, (0, 0, 1, 1, 2)), "ahead": (9, (0, 1, 1, 1, 1)),
    }
    rows = [
        dict(customerId=customer, transactionTs=made * DAY + 1000, arrivalMs=day * DAY + i, transactionId=f"{customer}{i}", cardNumber=None)
        for customer, (made, days) in windows.items() for i, day in enumerate(days)
    ]
    run((transactions(spark, rows), spark.createDataFrame([], LOCK_DELIVERIES)), scratch, range(3))
    due = {"late0": 2, "once0": 2, "early0": 2, "full0": 0, "None0": 2, "ahead0": 1}
    assert found(spark, scratch) == {("EXCESSIVE_TRANSACTIONS", t, day): 1 for t, day in due.items()}


def test_only_windows_that_can_reach_the_count_are_merged(spark):
    """A window of today with few rows, and earlier windows without rows today, are left out."""
    stored = spark.createDataFrame(
        [
            (2 * DAY, "few", 2 * DAY, 4, (0, 0, "a"), 2 * DAY), (2 * DAY, "many", 2 * DAY, 5, (0, 0, "b"), 2 * DAY),
            (DAY, "late", DAY, 1, (0, 0, "c"), 2 * DAY), (DAY, "late", DAY, 2, (0, 0, "d"), DAY), (DAY, "old", DAY, 4, (0, 0, "e"), DAY),
        ],
        daily.WINDOWS,
    )
    kept, count = daily._reachable(stored, 2 * DAY, 5)
    assert count == 10
    assert multiset(kept, ["customerId", "run_day"]) == {("many", 2 * DAY): 1, ("late", 2 * DAY): 1, ("late", DAY): 1}


def test_transactions_of_a_day_are_counted_once(spark, made_up, scratch, monkeypatch):
    """The small-then-large rule takes the number of rows from the stored windows."""
    given = []
    alerts = daily.rules.scam_alerts
    monkeypatch.setattr(daily.rules, "scam_alerts", lambda *a, **b: given.append(b["most_rows"]) or alerts(*a, **b))
    run(made_up, scratch, range(3))
    assert given == [5, 2, 3]
