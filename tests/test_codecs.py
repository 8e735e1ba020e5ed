"""Text layouts, message codecs and alert sink keys: exact texts and round trips."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsentry.functions.alerts import alert_partition_key, alert_value_json, java_string_hash
from cardsentry.functions.render import (
    lock_log_line,
    transaction_export_line,
    transaction_log_line,
    transaction_message_payload,
    transaction_text,
)
from cardsentry.schemas import LOG_LINES, STREAM_MESSAGES
from cardsentry.sources.logs import parse_transaction_lines, transaction_log_rows
from cardsentry.sources.messages import decode_transaction_messages, decoded_transactions
from tests.util import locks, transactions


def java_hash(text: str) -> int:
    """String.hashCode over UTF-16 code units, as a signed 32-bit value."""
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_alert_keys_of_known_alerts(spark):
    rows = [
        ("SCAM", "Suspicious operations for customer c1", "810986989"),
        ("EXCESSIVE_TRANSACTIONS", "Excessive transactions for customer=c1", "-1349191752"),
        (
            "LOCKED_CARD",
            "Suspicious transaction Transaction{transactionTs=2000, transactionId='l2', cardNumber='k1', "
            "customerId='c1', atmId='a1', amount=50}",
            "-351799197",
        ),
    ]
    df = spark.createDataFrame(rows, "type string, msg string, expected string")
    out = df.select("expected", alert_partition_key().alias("key"), alert_value_json().alias("value")).collect()
    for r, (type_, msg, _) in zip(out, rows):
        assert r["key"] == r["expected"]
        assert json.loads(r["value"]) == {"type": type_, "msg": msg}
        assert list(json.loads(r["value"])) == ["type", "msg"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30))
def test_string_hash_matches_the_jvm_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(java_string_hash(F.col("s"))).collect()]
    assert got == [java_hash(t) for t in texts]


def test_string_hash_outside_the_basic_plane(spark):
    texts = ["", "a", "é", "😀", "x😀y", "Suspicious operations for customer ÿ"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(java_string_hash(F.col("s"))).collect()] == [java_hash(t) for t in texts]


def test_layouts_print_null_and_order_fields(spark):
    tx = transactions(
        spark,
        [dict(transactionTs=2000, transactionId="l2", cardNumber="k1", customerId="c1", atmId=None, amount=-5)],
    )
    r = tx.select(
        transaction_text().alias("text"),
        transaction_log_line().alias("log"),
        transaction_export_line().alias("export"),
    ).first()
    assert r["text"] == (
        "Transaction{transactionTs=2000, transactionId='l2', cardNumber='k1', customerId='c1', atmId='null', amount=-5}"
    )
    assert r["log"] == "2000;l2;c1;k1;null;-5"
    assert r["export"] == "2000;l2;k1;c1;null;-5"
    lock = locks(spark, [dict(cardNumber=None, customerId="c1")]).select(lock_log_line()).first()[0]
    assert lock == "c1;null"


_ids = st.text(alphabet="0123456789abcdefABC -_'\"{}", min_size=0, max_size=12)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=-(2**63), max_value=2**63 - 1),
            _ids,
            _ids,
            _ids,
            _ids,
            st.integers(min_value=-(2**31), max_value=2**31 - 1),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_log_render_then_scan_gives_the_values_back(spark, rows):
    tx = transactions(
        spark,
        [
            dict(transactionTs=a, transactionId=b, customerId=c, cardNumber=d, atmId=e, amount=f)
            for a, b, c, d, e, f in rows
        ],
    )
    lines = tx.select(F.lit("f.log").alias("file_name"), F.col("seq").alias("line_no"), transaction_log_line().alias("line"))
    back = transaction_log_rows(parse_transaction_lines(spark.createDataFrame(lines.collect(), LOG_LINES)))
    fields = ["transactionTs", "transactionId", "customerId", "cardNumber", "atmId", "amount"]
    assert sorted(tuple(r[f] for f in fields) for r in back.collect()) == sorted(rows)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=-(2**63), max_value=2**63 - 1),
            st.one_of(st.none(), st.text(max_size=10)),
            st.text(min_size=1, max_size=10),
            st.one_of(st.none(), st.text(max_size=10)),
            st.one_of(st.none(), st.text(max_size=10)),
            st.integers(min_value=-(2**31), max_value=2**31 - 1),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_message_encode_then_decode_gives_the_values_back(spark, rows):
    import datetime

    tx = transactions(
        spark,
        [
            dict(transactionTs=a, transactionId=b, customerId=c, cardNumber=d, atmId=e, amount=f)
            for a, b, c, d, e, f in rows
        ],
    )
    payloads = [r[0] for r in tx.orderBy("seq").select(transaction_message_payload()).collect()]
    arrival = datetime.datetime(2026, 11, 2, tzinfo=datetime.timezone.utc)
    msgs = spark.createDataFrame([(i, "s", arrival, p) for i, p in enumerate(payloads)], STREAM_MESSAGES)
    back = decoded_transactions(decode_transaction_messages(msgs)).orderBy("seq").collect()
    fields = ["transactionTs", "transactionId", "customerId", "cardNumber", "atmId", "amount"]
    assert [tuple(r[f] for f in fields) for r in back] == rows
    for p, (_, b, _, d, e, _) in zip(payloads, rows):
        keys = list(json.loads(p))
        expected = [k for k, v in zip(fields, [1, b, 1, d, e, 1]) if v is not None]
        assert keys == expected


def test_synthetic_traffic_is_seeded_and_partition_free(spark):
    from cardsentry.sources.synthetic import synthetic_locks, synthetic_transactions

    a = synthetic_transactions(spark, 5000, partitions=1).collect()
    b = synthetic_transactions(spark, 5000, partitions=7).orderBy("seq").collect()
    assert a == b
    assert len({r["customerId"] for r in a}) <= 10_000
    assert all(0 <= r["amount"] <= 999 and len(r["transactionId"]) == 20 and len(r["cardNumber"]) == 24 for r in a)
    lk = synthetic_locks(spark, 50_000).collect()
    assert [r["seq"] for r in lk] == [0, 20_000, 40_000]
