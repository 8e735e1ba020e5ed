"""Hand-worked boundary cases of the three rules, with exact message texts."""

from __future__ import annotations

import pytest

from cardsentry.operators import rules
from cardsentry.settings import DEPLOYED
from tests.util import locks, multiset, transactions


def _locked(spark, lock_rows, tx_rows, **kw):
    return rules.locked_card_alerts(transactions(spark, tx_rows), locks(spark, lock_rows), **kw).count()


@pytest.mark.parametrize(
    "lock_rows, tx_rows, expected",
    [
        # not retroactive
        ([dict(lockedAtMs=1500)], [dict(transactionTs=1000)], 0),
        # every later use alerts
        ([dict(lockedAtMs=1500)], [dict(transactionTs=t) for t in (1000, 2000, 3000)], 2),
        # locked twice still one alert per transaction
        ([dict(lockedAtMs=1500), dict(lockedAtMs=2500)], [dict(transactionTs=2000), dict(transactionTs=3000)], 2),
        # the lock's customer is ignored
        ([dict(customerId="c9", lockedAtMs=1500)], [dict(transactionTs=2000)], 1),
        # another card of the same customer
        ([dict(lockedAtMs=1500)], [dict(cardNumber="k2", transactionTs=2000)], 0),
        # case matters
        ([dict(lockedAtMs=1500)], [dict(cardNumber="K1", transactionTs=2000)], 0),
        # trailing space matters
        ([dict(lockedAtMs=1500)], [dict(cardNumber="k1 ", transactionTs=2000)], 0),
        # never expires
        ([dict(lockedAtMs=1500)], [dict(transactionTs=99999999999)], 1),
        # the same millisecond: the lock applies
        ([dict(lockedAtMs=1500)], [dict(transactionTs=1500)], 1),
        # unknown lock time covers every transaction, also when another lock has a time
        ([dict(lockedAtMs=5000), dict(lockedAtMs=None)], [dict(transactionTs=1000)], 1),
        # null cards never match
        ([dict(cardNumber=None, lockedAtMs=None)], [dict(cardNumber=None, transactionTs=1000)], 0),
    ],
)
def test_locked_card_cases(spark, lock_rows, tx_rows, expected):
    assert _locked(spark, lock_rows, tx_rows) == expected


def test_blocklist_ignores_lock_times(spark):
    n = _locked(spark, [dict(lockedAtMs=1500)], [dict(transactionTs=1000), dict(transactionTs=2000)], respect_lock_time=False)
    assert n == 2


def test_locked_card_message_text(spark):
    tx = [dict(transactionTs=2000, transactionId="l2", cardNumber="k1", customerId="c1", atmId="a1", amount=50)]
    row = rules.locked_card_alerts(transactions(spark, tx), locks(spark, [dict(lockedAtMs=1500)])).first()
    assert row["msg"] == (
        "Suspicious transaction Transaction{transactionTs=2000, transactionId='l2', "
        "cardNumber='k1', customerId='c1', atmId='a1', amount=50}"
    )
    assert (row["type"], row["customerId"], row["transactionId"], row["alertTs"]) == ("LOCKED_CARD", "c1", "l2", 2000)


def test_locked_card_message_prints_null(spark):
    tx = [dict(transactionTs=2000, transactionId="l2", atmId=None)]
    row = rules.locked_card_alerts(transactions(spark, tx), locks(spark, [dict(lockedAtMs=None)])).first()
    assert "atmId='null'" in row["msg"]


def _excessive(spark, rows, window_s=60, min_count=5):
    tx = [dict(customerId=c, transactionTs=t) for c, t in rows]
    return rules.excessive_alerts(transactions(spark, tx), window_s, min_count).collect()


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([("c1", t) for t in (0, 1, 2, 3)], 0),
        ([("c1", t) for t in (0, 1, 2, 3, 59999)], 1),
        ([("c1", t) for t in range(6)], 1),
        ([("c1", t) for t in (59996, 59997, 59998, 59999, 60000)], 0),
        ([("c1", 0), ("c1", 1), ("c1", 2), ("c2", 3), ("c2", 4)], 0),
        ([("c1", 7)] * 5, 1),
        ([("c1", t) for t in (0, 1, 2, 3, 4, 60000, 60001, 60002, 60003, 60004)], 2),
        # trailing space makes another customer
        ([("c1", 0), ("c1", 1), ("c1", 2), ("c1 ", 3), ("c1", 4)], 0),
    ],
)
def test_excessive_cases(spark, rows, expected):
    assert len(_excessive(spark, rows)) == expected


def test_excessive_alert_values(spark):
    tx = [dict(customerId="c1", transactionTs=t, transactionId=f"x{t}", seq=10 - t) for t in range(5)]
    [row] = rules.excessive_alerts(transactions(spark, tx), 60, 5).collect()
    assert row["msg"] == "Excessive transactions for customer=c1"
    assert row["alertTs"] == 60000
    # the first transaction of the window is the one with the smallest seq
    assert row["transactionId"] == "x4"


def _scam(spark, pairs, **kw):
    tx = [dict(amount=a, transactionTs=t) for a, t in pairs]
    params = dict(small_amount=1, large_amount=950, time_s=30) | kw
    return rules.scam_alerts(transactions(spark, tx), **params).collect()


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(1, 0), (951, 1000)], 1),
        ([(1, 0), (950, 1000)], 0),
        ([(2, 0), (999, 1000)], 0),
        ([(0, 0), (999, 1000), (-5, 2000), (999, 3000)], 2),
        ([(1, 0), (500, 1000), (999, 2000)], 0),
        ([(1, 0), (999, 1000), (999, 2000)], 1),
        ([(1, 0), (1, 20000), (999, 45000)], 1),
        ([(1, 0), (999, 29999)], 1),
        ([(1, 0), (999, 30000)], 0),
        ([(1, 0), (999, 31000)], 0),
        ([(999, 0), (1, 1000)], 0),
        # a late row: negative gap qualifies
        ([(1, 50000), (999, 1000)], 1),
    ],
)
def test_scam_cases(spark, pairs, expected):
    assert len(_scam(spark, pairs)) == expected


def test_scam_small_above_large_can_test_and_arm(spark):
    # with small > large one row can both alert and re-arm
    rows = _scam(spark, [(5, 0), (5, 1000), (5, 2000)], small_amount=10, large_amount=3)
    assert len(rows) == 2


def test_scam_pairs_across_cards_and_is_per_customer(spark):
    tx = [
        dict(customerId="c1", cardNumber="k1", amount=1, transactionTs=0),
        dict(customerId="c2", cardNumber="k9", amount=1, transactionTs=1),
        dict(customerId="c1", cardNumber="k2", amount=999, transactionTs=2),
        dict(customerId="c2", cardNumber="k9", amount=5, transactionTs=3),
    ]
    rows = rules.scam_alerts(transactions(spark, tx), 1, 950, 30).collect()
    assert [(r["customerId"], r["msg"], r["alertTs"]) for r in rows] == [
        ("c1", "Suspicious operations for customer c1", 2)
    ]


def test_arrival_clock_ignores_event_time(spark):
    tx = [
        dict(amount=1, transactionTs=0, arrivalMs=100_000),
        dict(amount=999, transactionTs=10 * 86_400_000, arrivalMs=100_500),
    ]
    df = transactions(spark, tx)
    assert rules.scam_alerts(df, 1, 950, 30).count() == 0
    [row] = rules.scam_alerts(df, 1, 950, 30, clock="arrivalMs").collect()
    assert row["alertTs"] == 100_500


def test_all_alerts_keeps_duplicates(spark):
    tx = [dict(customerId="c1", transactionTs=7, amount=1 if i == 0 else 999) for i in range(5)]
    tx += [dict(customerId="c1", transactionTs=7, amount=999, transactionId="t0")]
    lk = [dict(lockedAtMs=0)]
    alerts = rules.all_alerts(transactions(spark, tx), locks(spark, lk), DEPLOYED)
    counts = multiset(alerts, ["type"])
    assert counts[("LOCKED_CARD",)] == 6
    assert counts[("EXCESSIVE_TRANSACTIONS",)] == 1
    assert counts[("SCAM",)] == 1


def test_registry_last_lock_wins_and_null_time_is_earliest(spark):
    lk = [
        dict(seq=1, customerId="c1", lockedAtMs=5000),
        dict(seq=3, customerId=None, lockedAtMs=7000),
        dict(seq=2, customerId="c2", lockedAtMs=None),
        dict(seq=4, cardNumber="k2", customerId="c4", lockedAtMs=9000),
        dict(seq=5, cardNumber=None, customerId="c5", lockedAtMs=1),
    ]
    reg = {r["cardNumber"]: r.asDict() for r in rules.locked_card_registry(locks(spark, lk)).collect()}
    assert reg["k1"] == dict(cardNumber="k1", lockedAtMs=None, customerId=None, last_seq=3, lock_rows=3)
    assert reg["k2"]["lockedAtMs"] == 9000
    assert set(reg) == {"k1", "k2"}


def test_table_job_refuses_invalid_or_missing_profile(spark, data_root, scratch):
    import os

    from cardsentry.plans import tables

    folder = f"{data_root}/sf0.001"
    for profile in ("bad_zero", "conflict", "no_such_profile"):
        out = f"{scratch}/{profile}"
        with pytest.raises(ValueError):
            tables.fraud_alerts_table_job(spark, folder, profile=profile, output=out)
        assert not os.path.exists(out)


def test_stream_job_refuses_invalid_profile(spark, data_root):
    from cardsentry.plans import streams

    with pytest.raises(ValueError):
        streams.fraud_alerts_stream_job(spark, f"{data_root}/sf0.001", profile="bad_negative")


def test_profiles_resolve_defaults_conflicts_and_bad_numbers(spark, data_root):
    from cardsentry.plans import tables

    got = {r["profile"]: r.asDict() for r in tables.settings_resolution(spark, f"{data_root}/sf0.01").collect()}
    assert got["deployed"]["valid"] and got["deployed"]["window_s"] == 60 and got["deployed"]["large_amount"] == 950
    assert got["conflict"]["window_s"] is None and not got["conflict"]["valid"]
    assert got["bad_spaces"]["window_s"] is None and got["bad_spaces"]["min_count"] is None
    assert got["bad_overflow"]["large_amount"] is None
    assert got["bad_zero"]["time_s"] == 0 and not got["bad_zero"]["valid"]
    assert got["partial"]["min_count"] == 10 and got["partial"]["region"] == "eu-west-1"


def test_extreme_times_do_not_fail_the_rules(spark):
    big, small = 2**63 - 1, -(2**63)
    tx = [
        dict(seq=0, amount=1, transactionTs=big),
        dict(seq=1, amount=999, transactionTs=small),
        dict(seq=2, amount=1, transactionTs=small),
        dict(seq=3, amount=999, transactionTs=big),
    ]
    df = transactions(spark, tx)
    assert sorted(r["seq"] for r in rules.scam_alerts(df, 1, 950, 30).collect()) == [1]
    assert rules.excessive_alerts(df, 60, 1).count() >= 1
