"""Groups of customers who share cards, and how rules foresee locks, on small made-up rows."""

from __future__ import annotations

from cardsentry.operators import backtest, groups
from tests.util import locks, transactions


def test_a_long_chain_and_a_widely_shared_card_each_form_one_group(spark):
    chain = [{"customerId": f"c{i:03}", "cardNumber": f"k{j}"} for i in range(60) for j in (i, i + 1)]
    crowd = [{"customerId": f"m{i:03}", "cardNumber": "shared"} for i in range(200)]
    alone = [{"customerId": "z1", "cardNumber": "own"}, {"customerId": None, "cardNumber": "own"}, {"customerId": "z2", "cardNumber": None}]
    tx = transactions(spark, chain + crowd + alone * 2)
    lock_rows = locks(spark, [{"customerId": "m000", "cardNumber": "other"}, {"customerId": "z1", "cardNumber": "Own"}])
    alerts = spark.createDataFrame([("c005",), ("c005",), ("c010",), ("z1",), (None,)], "customerId string")
    found = {r["customerId"]: tuple(r)[1:] for r in groups.linked_customer_groups(tx, lock_rows, alerts).collect()}
    assert len(found) == 260
    assert found["c059"] == ("c000", 60, 61, 0, 3) and found["c005"] == ("c000", 60, 61, 2, 3)
    assert found["m000"] == found["m199"] == ("m000", 200, 2, 0, 0)


def test_no_shared_card_gives_no_group(spark):
    alerts = spark.createDataFrame([], "customerId string")
    assert groups.linked_customer_groups(transactions(spark, []), locks(spark, []), alerts).isEmpty()


def test_backtest_counts_alerts_before_a_lock_and_the_last_ones_lead(spark):
    hour = 3_600_000
    tx = transactions(spark, [{"customerId": c, "cardNumber": k, "transactionTs": ts} for c, k, ts in (
        ("a", "k1", 0), ("a", "k2", 9 * hour), ("b", "k2", hour), ("b", "k3", 0))])
    lock_rows = locks(spark, [{"cardNumber": "k1", "lockedAtMs": 5 * hour + 10}, {"cardNumber": "k2", "lockedAtMs": 2 * hour}, {"cardNumber": "k3"}])
    alerts = spark.createDataFrame(
        [("p", "SCAM", "a", ts) for ts in (hour, 2 * hour, 5 * hour + 9, 5 * hour + 10)] + [("p", "SCAM", "b", hour + 7), ("p", "SCAM", "c", 0)],
        "profile string, type string, customerId string, alertTs long",
    )
    found = {r["type"]: r.asDict() for r in backtest.rule_backtest(tx, alerts, backtest.customer_locks(tx, lock_rows), ["p"]).collect()}
    scam = found["SCAM"]
    assert (scam["alerts"], scam["hits"], scam["locked_cards"], scam["foreseen"], scam["lead_ms"]) == (6, 4, 2, 2, 1)
    assert scam["chance"] == 0.75 and scam["recall"] == 1.0
    none = found["EXCESSIVE_TRANSACTIONS"]
    assert (none["alerts"], none["precision"], none["foreseen"], none["lead_ms"]) == (0, None, 0, None)
