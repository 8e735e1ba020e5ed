"""Jobs whose result SQL cannot state exactly, checked against brute-force versions."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cardsentry.operators import profiles as profiles_ops
from cardsentry.operators import rules
from cardsentry.plans import streams, tables
from cardsentry.sources.tables import read_table
from tests.test_codecs import java_hash


def test_arrival_delay_quantiles_are_within_rank_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tx = read_table(spark, folder, "card_transactions")
    delays = defaultdict(list)
    for r in tx.select("transactionTs", "arrivalMs").collect():
        delays[r[0] - r[0] % 3_600_000].append(r[1] - r[0])
    got = {r["hour_start"]: r for r in tables.arrival_delay_quantiles(spark, folder).collect()}
    assert set(got) == set(delays)
    for hour, values in delays.items():
        values.sort()
        row = got[hour]
        assert row["rows"] == len(values) and row["max_delay_ms"] == values[-1]
        slack = max(1, math.floor(0.01 * len(values)))
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_profile_alert_counts_match_each_profile_run_alone(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tx, lk = read_table(spark, folder, "card_transactions"), read_table(spark, folder, "card_locks")
    valid = profiles_ops.valid_profiles(tables.settings_resolution(spark, folder))
    got = {(r["profile"], r["type"]): r["alerts"] for r in tables.profile_alert_counts(spark, folder).collect()}
    assert len(got) == 3 * len(valid)
    for name, settings in valid.items():
        counts = Counter(r["type"] for r in rules.all_alerts(tx, lk, settings).select("type").collect())
        for type_ in ("LOCKED_CARD", "EXCESSIVE_TRANSACTIONS", "SCAM"):
            assert got[(name, type_)] == counts.get(type_, 0)


def test_alert_sink_records_key_and_value(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    alerts = tables.all_alerts(spark, folder).select("type", "msg").collect()
    expected = Counter()
    for type_, msg in alerts:
        key = (961 + 31 * java_hash(type_) + java_hash(msg)) & 0xFFFFFFFF
        key = key - (1 << 32) if key >= 1 << 31 else key
        expected[(str(key), type_, msg)] += 1
    got = Counter()
    for r in tables.alert_sink_records(spark, folder, output=f"{scratch}/records").collect():
        value = json.loads(r["value"])
        assert list(value) == ["type", "msg"]
        got[(r["partition_key"], value["type"], value["msg"])] += 1
    assert got == expected


def test_log_shipping_messages(spark, data_root):
    folder = f"{data_root}/odd"
    expected = Counter()
    for name, fields, stream in (
        ("txn_log_lines", ("transactionTs", "transactionId", "customerId", "cardNumber", "atmId", "amount"), "transactions"),
        ("lock_log_lines", ("customerId", "cardNumber"), "locked-cards"),
    ):
        for r in read_table(spark, folder, name).collect():
            parts = r["line"].split(";")
            if len(parts) == len(fields):
                expected[(stream, r["file_name"], r["line_no"], tuple(zip(fields, parts)))] += 1
    got = Counter(
        (r["stream"], r["file_name"], r["line_no"], tuple(json.loads(r["payload"]).items()))
        for r in streams.log_shipping_job(spark, folder).collect()
    )
    assert got == expected


def test_transaction_message_encode_round_trips_the_table(spark, data_root):
    from cardsentry.schemas import STREAM_MESSAGES
    from cardsentry.sources.messages import decode_transaction_messages, decoded_transactions

    folder = f"{data_root}/odd"
    encoded = tables.transaction_message_encode(spark, folder, output=None)
    messages = encoded.select(
        "seq", F.lit("s").alias("shard_id"), F.current_timestamp().alias("arrival_ts"), "payload"
    ).select([F.col(f.name).cast(f.dataType) for f in STREAM_MESSAGES.fields])
    cols = ["seq", "transactionTs", "transactionId", "cardNumber", "customerId", "atmId", "amount"]
    back = Counter(tuple(r) for r in decoded_transactions(decode_transaction_messages(messages)).select(*cols).collect())
    original = Counter(tuple(r) for r in read_table(spark, folder, "card_transactions").select(*cols).collect())
    assert back == original


def test_redelivery_impact_looks_only_at_customers_with_a_redelivery(spark, scratch):
    """The rules read the stored rows of these customers and not the whole table again."""
    from cardsentry.operators import missed
    from cardsentry.settings import DEPLOYED
    from tests.util import locks, transactions

    small = dict(customerId="c1", amount=1, transactionTs=1000, transactionId="small")
    large = dict(customerId="c1", amount=999, transactionTs=2000, transactionId="large")
    other = dict(customerId="c2", amount=999, transactionTs=2000, transactionId="other")
    rows = [dict(seq=0, **small), dict(seq=1, **large), dict(seq=2, **other), dict(seq=3, **small), dict(seq=4, **large)]
    transactions(spark, rows).write.parquet(f"{scratch}/card_transactions")
    got = missed.redelivery_alert_impact(spark.read.parquet(f"{scratch}/card_transactions"), locks(spark, []), DEPLOYED)
    assert [(r.type, r.transactionId, r.alerts_all, r.alerts_once) for r in got.collect()] == [("SCAM", "large", 2, 1)]
    assert not [f for f in got.inputFiles() if "card_transactions" in f]
