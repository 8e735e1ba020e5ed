"""Message decoding and log-line parsing: which inputs are good, and what they decode to.

All payloads and log lines below are made up for the test.
"""

from __future__ import annotations

import datetime

import pytest

from cardsentry.schemas import LOG_LINES, STREAM_MESSAGES
from cardsentry.sources.logs import parse_lock_lines, parse_transaction_lines
from cardsentry.sources.messages import decode_lock_messages, decode_transaction_messages

ARRIVAL = datetime.datetime(2026, 11, 2, 0, 0, 0, 123456, tzinfo=datetime.timezone.utc)
BASE = '"transactionTs":"2000","transactionId":"l2","customerId":"c1","cardNumber":"k1","atmId":"a1"'


def _decode(spark, payload):
    df = spark.createDataFrame([(1, "shard-0", ARRIVAL, payload)], STREAM_MESSAGES)
    return decode_transaction_messages(df).first()


@pytest.mark.parametrize(
    "payload, amount",
    [
        ("{" + BASE + ',"amount":"50"}', 50),
        ("{" + BASE + ',"amount":50}', 50),
        ("{" + BASE + ',"amount":-7}', -7),
        ("{" + BASE + "}", 0),
        ("{" + BASE + ',"amount":null}', 0),
    ],
)
def test_good_transaction_messages(spark, payload, amount):
    row = _decode(spark, payload)
    assert not row["rejected"]
    assert row["amount"] == amount
    assert (row["transactionTs"], row["transactionId"], row["cardNumber"], row["customerId"], row["atmId"]) == (
        2000,
        "l2",
        "k1",
        "c1",
        "a1",
    )
    assert row["arrivalMs"] == 1793577600123


@pytest.mark.parametrize(
    "payload",
    [
        "{" + BASE + ',"amount":12.7}',
        "{" + BASE + ',"amount":"abc"}',
        "{" + BASE + ',"amount":"１２"}',
        "{" + BASE + ',"amount":2147483648}',
        "{" + BASE + ',"amount":" 5"}',
        "{" + BASE + ',"amount":"+5"}',
        "{" + BASE + ',"amount":true}',
        "{" + BASE + ',"amount":5,"extra":"x"}',
        "{" + BASE + ',"Amount":5}',
        "{" + BASE.replace('"customerId":"c1",', "") + ',"amount":5}',
        "{" + BASE.replace('"customerId":"c1"', '"customerId":null') + ',"amount":5}',
        "{" + BASE + ',"amount":5',
        "gateway timeout",
        "[1, 2]",
        '{"transactionTs":"9223372036854775808","customerId":"c1"}',
        '{"transactionTs":1.5,"customerId":"c1"}',
        '{"customerId":"c1","customerId":"c2"}',
        '{"customerId":5}',
    ],
)
def test_bad_transaction_messages(spark, payload):
    row = _decode(spark, payload)
    assert row["rejected"]
    assert row["transactionTs"] is None and row["customerId"] is None


def test_missing_text_fields_are_null_and_missing_time_is_zero(spark):
    row = _decode(spark, '{"customerId":"c1"}')
    assert not row["rejected"]
    assert (row["transactionTs"], row["amount"], row["cardNumber"], row["atmId"]) == (0, 0, None, None)


@pytest.mark.parametrize(
    "payload, good, card",
    [
        ('{"customerId":"c1","cardNumber":"k1"}', True, "k1"),
        ('{"cardNumber":"k1","customerId":"c1"}', True, "k1"),
        ('{"customerId":"c1"}', True, None),
        ('{"customerId":"c1","cardNumber":"k1","reason":"stolen"}', False, None),
        ('{"customerId":"c1","cardNumber":', False, None),
        ('{"customerId":"c1","cardNumber":7}', False, None),
    ],
)
def test_lock_messages(spark, payload, good, card):
    df = spark.createDataFrame([(1, "shard-0", ARRIVAL, payload)], STREAM_MESSAGES)
    row = decode_lock_messages(df).first()
    assert row["rejected"] != good
    assert row["cardNumber"] == card
    assert row["lockedAtMs"] == 1793577600123


@pytest.mark.parametrize(
    "line, good",
    [
        ("2000;l2;c1;k1;a1;50", True),
        ("2000;l2;c1;;;50", True),
        ("-5;l2;c1;k1;a1;-50", True),
        ("2000;l2;c1;k1;a1;50\r", False),
        ("2000;l2;c1;k1;50", False),
        ("2000;l2;c1;k1;a1;50;x", False),
        ("", False),
        ("2000;l2;c1;k1;a1;2147483648", False),
        ("20 00;l2;c1;k1;a1;50", False),
        ("+2000;l2;c1;k1;a1;50", False),
    ],
)
def test_transaction_log_lines(spark, line, good):
    df = spark.createDataFrame([("gw/transactions-1.log", 1, line)], LOG_LINES)
    row = parse_transaction_lines(df).first()
    assert row["rejected"] != good
    if line == "2000;l2;c1;;;50":
        assert (row["cardNumber"], row["atmId"]) == ("", "")


@pytest.mark.parametrize("line, good", [("c1;k1", True), ("c1;", True), ("c1;k1;x", False), ("", False), ("c1", False)])
def test_lock_log_lines(spark, line, good):
    df = spark.createDataFrame([("gw/locked-cards-1.log", 1, line)], LOG_LINES)
    assert parse_lock_lines(df).first()["rejected"] != good


def test_text_after_the_object_is_rejected(spark):
    from cardsentry.sources.messages import _parse

    # Deliberately damaged payloads, made up for the test.
    payloads = ['{"customerId":"c1"}', '{"customerId":"c1"}\n', '{"customerId":"c1"} x', '{"customerId":"c1"}{"zz":1}', '{"customerId":"c1"}}',
                '{"customerId":"c1"},{"customerId":"c2"}', '{"customerId":"c1"}]']
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "seq long, payload string")
    parsed = _parse(rows, ("customerId", "cardNumber")).orderBy("seq").select("_object").collect()
    assert [r[0] for r in parsed] == [True, True] + [False] * 5
