"""Skew handling gives the same results as the plain plan, and the rules match a sequential model."""

from __future__ import annotations

import contextlib
import io
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsentry.operators import rules
from cardsentry.operators.skew import broadcast_if_bounded, with_previous_row
from cardsentry.sources.tables import read_table
from tests.util import locks, transactions


def _prev(df, split_rows):
    out = with_previous_row(df, "customerId", ["seq"], ["seq", "amount"], split_rows=split_rows)
    return Counter((r["seq"], r["prev"]["seq"] if r["prev"] else None) for r in out.select("seq", "prev").collect())


def test_split_of_busy_customers_matches_plain_window(spark, data_root):
    tx = read_table(spark, f"{data_root}/sf0.01", "card_transactions")
    busiest = tx.groupBy("customerId").count().agg(F.max("count")).first()[0]
    assert busiest > 100
    assert _prev(tx, split_rows=97) == _prev(tx, split_rows=10**9)


def test_split_scam_alerts_match(spark, data_root):
    tx = read_table(spark, f"{data_root}/odd", "card_transactions")
    plain = Counter(tuple(r) for r in rules.scam_alerts(tx, 1, 950, 30).collect())
    split = Counter(tuple(r) for r in rules.scam_alerts(tx, 1, 950, 30, split_rows=50).collect())
    assert plain == split


def test_lock_join_without_broadcast_matches(spark, data_root):
    folder = f"{data_root}/odd"
    tx, lk = read_table(spark, folder, "card_transactions"), read_table(spark, folder, "card_locks")
    a = Counter(tuple(r) for r in rules.locked_card_alerts(tx, lk).collect())
    b = Counter(tuple(r) for r in rules.locked_card_alerts(tx, lk, broadcast_max_rows=1).collect())
    assert a == b


def _physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_only_within_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        big, side = spark.range(100), spark.range(10)
        within = big.join(broadcast_if_bounded(side, side, 10), "id", "left_semi")
        beyond = big.join(broadcast_if_bounded(side, side, 9), "id", "left_semi")
        assert "BroadcastHashJoin" in _physical_plan(within)
        assert "BroadcastHashJoin" not in _physical_plan(beyond)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def scam_model(rows, small, large, limit_ms):
    """The rule as a per-customer state machine over rows in seq order."""
    armed, out = {}, []
    for seq, customer, amount, ts in sorted(rows):
        if customer in armed:
            if amount > large and ts - armed[customer] < limit_ms:
                out.append(seq)
            del armed[customer]
        if amount <= small:
            armed[customer] = ts
    return sorted(out)


_rows = st.lists(
    st.tuples(st.sampled_from(["c1", "c2", "c1 "]), st.sampled_from([-3, 0, 1, 2, 500, 950, 951, 999]), st.integers(0, 90_000)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None)
@given(_rows, st.integers(1, 40))
def test_scam_matches_sequential_model(spark, rows, split_rows):
    data = [(i, c, a, t) for i, (c, a, t) in enumerate(rows)]
    tx = transactions(spark, [dict(seq=i, customerId=c, amount=a, transactionTs=t) for i, c, a, t in data])
    got = sorted(r["seq"] for r in rules.scam_alerts(tx, 1, 950, 30, split_rows=split_rows).collect())
    assert got == scam_model(data, 1, 950, 30_000)


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["k1", "k2", "K1", None]), st.integers(0, 100)), min_size=1, max_size=30),
    st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), st.one_of(st.none(), st.integers(0, 100))), max_size=6),
)
def test_locked_card_matches_brute_force(spark, txs, lks):
    tx = transactions(spark, [dict(seq=i, cardNumber=k, transactionTs=t) for i, (k, t) in enumerate(txs)])
    lk = locks(spark, [dict(seq=i, cardNumber=k, lockedAtMs=t) for i, (k, t) in enumerate(lks)])
    got = sorted(r["seq"] for r in rules.locked_card_alerts(tx, lk).collect())
    expected = sorted(
        i
        for i, (k, t) in enumerate(txs)
        if k is not None and any(lk_card == k and (lt is None or lt <= t) for lk_card, lt in lks)
    )
    assert got == expected
