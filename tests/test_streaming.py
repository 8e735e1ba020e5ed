"""Streaming jobs: results equal the table form across micro-batch cuts and restarts."""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import functions as F

from cardsentry.operators import registry_table, rules
from cardsentry.schemas import CARD_LOCKS, CARD_TRANSACTIONS, STREAM_MESSAGES
from cardsentry.plans import streams
from cardsentry.settings import DEPLOYED
from cardsentry.sources.messages import (
    decode_lock_messages,
    decode_transaction_messages,
    decoded_locks,
    decoded_transactions,
)
from cardsentry.sources.tables import read_table
from cardsentry.streaming import jobs
from tests.util import locks, transactions


def land(df, landing: str, start: int = 0):
    """Write each chunk as one file, oldest first, so a file stream reads them in order."""
    for i, chunk in enumerate(df, start=start):
        chunk.coalesce(1).write.parquet(f"{landing}/batch-{i:04d}")
        time.sleep(0.05)


def stream(spark, landing, schema):
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", "1")
        .parquet(landing)
    )


def seq_chunks(df, cuts):
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.where(F.col("seq") >= lo)
        if hi is not None:
            part = part.where(F.col("seq") < hi)
        out.append(part)
    return out


def multiset(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


ALERT_COLS = ["seq", "type", "msg", "customerId", "transactionId", "alertTs"]


def test_scam_stream_equals_table_for_any_cut_and_restart(spark, data_root, scratch):
    tx = read_table(spark, f"{data_root}/sf0.001", "card_transactions")
    chunks = seq_chunks(tx, [300 * 128 // 2, 600 * 128 // 2, 900 * 128 // 2])
    land(chunks[:2], f"{scratch}/in")
    q = jobs.scam_alerts(stream(spark, f"{scratch}/in", CARD_TRANSACTIONS), DEPLOYED, f"{scratch}/out", f"{scratch}/ck")
    jobs.await_all(q)
    land(chunks[2:], f"{scratch}/in", start=2)
    q = jobs.scam_alerts(stream(spark, f"{scratch}/in", CARD_TRANSACTIONS), DEPLOYED, f"{scratch}/out", f"{scratch}/ck")
    jobs.await_all(q)
    got = multiset(spark.read.parquet(f"{scratch}/out"), ALERT_COLS)
    assert got == multiset(rules.scam_alerts(tx, 1, 950, 30), ALERT_COLS)


def test_stored_tables_are_streamed_in_bounded_parts(spark, data_root):
    folder = f"{data_root}/odd"
    tx = read_table(spark, folder, "card_transactions")
    got = streams.scam_alerts_stream(spark, folder, batch_rows=tx.count() // 3 + 1)
    assert multiset(got, ALERT_COLS) == multiset(rules.scam_alerts(tx, 1, 950, 30), ALERT_COLS)


def test_scam_stream_with_small_made_up_pairs(spark, scratch):
    rows = [(1, 0), (999, 1000), (1, 2000), (999, 40000), (0, 50000), (951, 60000)]
    tx = transactions(spark, [dict(seq=i, amount=a, transactionTs=t) for i, (a, t) in enumerate(rows)])
    land(seq_chunks(tx, [1, 3, 5]), f"{scratch}/in")
    q = jobs.scam_alerts(stream(spark, f"{scratch}/in", CARD_TRANSACTIONS), DEPLOYED, f"{scratch}/out", f"{scratch}/ck")
    jobs.await_all(q)
    assert sorted(r["seq"] for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 5]


def test_lock_stream_is_not_retroactive(spark, scratch):
    tx = transactions(spark, [dict(seq=0, transactionTs=2000), dict(seq=1, transactionTs=3000)])
    lk = locks(spark, [dict(seq=0, lockedAtMs=1000)])
    land([tx.where("seq = 0"), tx.where("seq = 1")], f"{scratch}/tx")
    land([lk.where("seq < 0"), lk], f"{scratch}/locks")
    q = jobs.locked_card_alerts(
        stream(spark, f"{scratch}/tx", CARD_TRANSACTIONS),
        stream(spark, f"{scratch}/locks", CARD_LOCKS),
        f"{scratch}/out",
        f"{scratch}/ck",
    )
    jobs.await_all(q)
    got = sorted(r["seq"] for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [1]
    assert rules.locked_card_alerts(tx, lk).count() == 2


def test_lock_stream_equals_table_when_read_together(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    tx, lk = read_table(spark, folder, "card_transactions"), read_table(spark, folder, "card_locks")
    land([tx], f"{scratch}/tx")
    land([lk], f"{scratch}/locks")
    q = jobs.locked_card_alerts(
        stream(spark, f"{scratch}/tx", CARD_TRANSACTIONS),
        stream(spark, f"{scratch}/locks", CARD_LOCKS),
        f"{scratch}/out",
        f"{scratch}/ck",
    )
    jobs.await_all(q)
    assert multiset(spark.read.parquet(f"{scratch}/out"), ALERT_COLS) == multiset(
        rules.locked_card_alerts(tx, lk), ALERT_COLS
    )


def test_window_counts_close_once_and_drop_late_rows(spark, scratch):
    batches = [
        [("a", 1000), ("a", 20000)],
        [("b", 2000), ("a", 21000)],
        [("c", 3000), ("a", 16000)],
        [("z", 30000)],
    ]
    seq = 0
    chunks = []
    for rows in batches:
        chunk = []
        for customer, ts in rows:
            chunk.append(dict(seq=seq, customerId=customer, transactionTs=ts))
            seq += 1
        chunks.append(transactions(spark, chunk))
    land(chunks, f"{scratch}/in")
    q = jobs.window_counts(stream(spark, f"{scratch}/in", CARD_TRANSACTIONS), 15, f"{scratch}/out", f"{scratch}/ck")
    jobs.await_all(q)
    got = {(r["customerId"], r["window_start"]): r["txn_count"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {("a", 0): 1, ("b", 0): 1, ("a", 15000): 3}


def test_registry_merges_are_idempotent(spark, data_root, scratch):
    lk = read_table(spark, f"{data_root}/odd", "card_locks")
    mid = lk.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)")).first()[0]
    first, second = lk.where(F.col("seq") < mid), lk.where(F.col("seq") >= mid)
    path = f"{scratch}/registry"
    registry_table.merge_batch(spark, path, first)
    registry_table.merge_batch(spark, path, second)
    once = multiset(registry_table.read_registry(spark, path), registry_table.REGISTRY.fieldNames())
    registry_table.merge_batch(spark, path, second)
    registry_table.merge_batch(spark, path, first)
    again = multiset(registry_table.read_registry(spark, path), registry_table.REGISTRY.fieldNames())
    expected = multiset(rules.locked_card_registry(lk).drop("lock_rows"), registry_table.REGISTRY.fieldNames())
    assert once == again == expected


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch):
    path = f"{scratch}/registry"
    registry_table.merge_batch(spark, path, locks(spark, [dict(seq=i, cardNumber=f"k{i}", lockedAtMs=i) for i in range(200)]))
    registry_table.merge_batch(spark, path, locks(spark, [dict(seq=900, cardNumber="k7", lockedAtMs=3)]))
    registry_table.merge_batch(spark, path, locks(spark, [dict(seq=901, cardNumber=None)]))
    rewritten = spark.read.parquet(f"{path}/version=1").select("bucket").distinct().count()
    found = {r["cardNumber"]: (r["lockedAtMs"], r["last_seq"]) for r in registry_table.read_registry(spark, path).collect()}
    assert rewritten == 1
    assert found == {f"k{i}": (i, i) for i in range(200)} | {"k7": (3, 900)}


def test_ingest_exactly_once_across_restart(spark, data_root, scratch):
    msgs = read_table(spark, f"{data_root}/odd", "txn_messages")
    chunks = seq_chunks(msgs, [1000 * 128 // 4, 2000 * 128 // 4])
    table, out = f"{scratch}/table", ("transactions", f"{scratch}/table", f"{scratch}/ck")
    land(chunks[:2], f"{scratch}/in")
    jobs.await_all(jobs.decode_to_table(stream(spark, f"{scratch}/in", STREAM_MESSAGES), *out))
    land(chunks[2:], f"{scratch}/in", start=2)
    jobs.await_all(jobs.decode_to_table(stream(spark, f"{scratch}/in", STREAM_MESSAGES), *out))
    cols = ["seq", "transactionTs", "transactionId", "cardNumber", "customerId", "atmId", "amount", "arrivalMs"]
    got = multiset(jobs.decoded_table(spark, table, "transactions"), cols)
    assert got == multiset(decoded_transactions(decode_transaction_messages(msgs)), cols)
    assert sum(got.values()) + jobs.rejected_table(spark, table, "transactions").count() == msgs.count()


def test_locks_ingest_equals_table_form(spark, data_root):
    cols = ["seq", "cardNumber", "customerId", "lockedAtMs"]
    msgs = read_table(spark, f"{data_root}/odd", "lock_messages")
    assert multiset(streams.lock_stream_ingest(spark, f"{data_root}/odd"), cols) == multiset(
        decoded_locks(decode_lock_messages(msgs)), cols
    )


def test_excessive_stream_equals_table_for_closed_windows(spark, data_root, scratch):
    tx = read_table(spark, f"{data_root}/odd", "card_transactions")
    land([tx.where("seq % 2 = 0"), tx.where("seq % 2 <> 0")], f"{scratch}/in")
    everything = spark.readStream.schema(CARD_TRANSACTIONS).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
    jobs.await_all(jobs.excessive_alerts(everything, 60, 5, f"{scratch}/out", f"{scratch}/ck"))
    last = tx.agg(F.max("transactionTs")).first()[0]
    cols = ["type", "msg", "customerId", "transactionId", "alertTs"]
    expected = rules.excessive_alerts(tx, 60, 5).where(F.col("alertTs") <= last)
    assert multiset(spark.read.parquet(f"{scratch}/out"), cols) == multiset(expected, cols)


def test_locked_card_streams_equal_table_over_batches_and_restart(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    tx, lk = read_table(spark, folder, "card_transactions"), read_table(spark, folder, "card_locks")
    parts = tx.randomSplit([1.0, 1.0, 1.0], seed=1)
    land([lk], f"{scratch}/locks")

    def run():
        source = lambda: stream(spark, f"{scratch}/tx", CARD_TRANSACTIONS)
        jobs.await_all(
            jobs.locked_card_alerts(source(), stream(spark, f"{scratch}/locks", CARD_LOCKS), f"{scratch}/live", f"{scratch}/ck1"),
            jobs.locked_card_alerts_static(source(), lk, f"{scratch}/static", f"{scratch}/ck2"),
        )

    land(parts[:2], f"{scratch}/tx")
    run()
    land(parts[2:], f"{scratch}/tx", start=2)
    run()
    expected = multiset(rules.locked_card_alerts(tx, lk), ALERT_COLS)
    assert expected
    assert multiset(spark.read.parquet(f"{scratch}/live"), ALERT_COLS) == expected
    assert multiset(spark.read.parquet(f"{scratch}/static"), ALERT_COLS) == expected


def test_registry_stream_and_upserts_equal_table(spark, data_root, scratch):
    lk = read_table(spark, f"{data_root}/odd", "card_locks")
    cols = registry_table.REGISTRY.fieldNames()
    expected = multiset(rules.locked_card_registry(lk).drop("lock_rows"), cols)
    half = lk.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)")).first()[0]
    first, second = seq_chunks(lk, [half])
    land([first], f"{scratch}/in")
    for late in ([second], []):
        jobs.await_all(jobs.registry_upserts(stream(spark, f"{scratch}/in", CARD_LOCKS), f"{scratch}/registry", f"{scratch}/ck"))
        land(late, f"{scratch}/in", start=1)
    assert multiset(registry_table.read_registry(spark, f"{scratch}/registry"), cols) == expected
    assert multiset(streams.locked_card_registry_upsert(spark, f"{data_root}/odd"), cols) == expected


def test_late_rows_are_those_missing_from_window_counts(spark, scratch):
    times = [[1000, 20000], [2000, 21000], [3000, 16000, 50000], [31000], [32000, 70000], [1000, 90000]]
    rows = [[dict(transactionTs=t, seq=100 * i + j) for j, t in enumerate(batch)] for i, batch in enumerate(times)]
    land([transactions(spark, batch) for batch in rows], f"{scratch}/in")
    source = lambda: stream(spark, f"{scratch}/in", CARD_TRANSACTIONS)
    jobs.await_all(jobs.window_counts(source(), 15, f"{scratch}/counts", f"{scratch}/ck1"))
    jobs.await_all(jobs.late_transactions(source(), 15, f"{scratch}/out", f"{scratch}/ck2"))
    counted = {r["window_start"]: r["txn_count"] for r in spark.read.parquet(f"{scratch}/counts").collect()}
    late = Counter(r["window_end"] - 15000 for r in spark.read.parquet(f"{scratch}/out/late").collect())
    closed = Counter(t // 15000 * 15000 for batch in times for t in batch if t < 90000)
    assert late
    assert Counter(counted) + late == closed


def test_the_wall_clock_rule_calls_python_per_bucket_of_customers(spark, scratch):
    """One call for each of so many customers would take minutes."""
    n = 20_000
    rows = spark.range(2 * n).select(
        F.col("id").alias("seq"), F.lit(0).cast("long").alias("transactionTs"), F.col("id").cast("string").alias("transactionId"),
        F.lit("card").alias("cardNumber"), (F.col("id") % n).cast("string").alias("customerId"), F.lit("atm").alias("atmId"),
        F.when(F.col("id") < n, 1).otherwise(F.when(F.col("id") % 2 == 0, 999).otherwise(1)).alias("amount"), F.lit(0).cast("long").alias("arrivalMs"),
    )
    rows.write.parquet(f"{scratch}/card_transactions.parquet")
    started = time.monotonic()
    got = streams.scam_expiry_stream(spark, scratch, linger_s=0).where("event = 'SCAM'")
    assert time.monotonic() - started < 60
    assert sorted((int(r["customerId"]), r["small_seq"], r["seq"]) for r in got.collect()) == [(i, i, n + i) for i in range(0, n, 2)]


def test_the_wall_clock_job_ends_on_an_empty_table(spark, scratch):
    transactions(spark, []).limit(0).write.parquet(f"{scratch}/card_transactions.parquet")
    started = time.monotonic()
    assert streams.scam_expiry_stream(spark, scratch, linger_s=0).count() == 0
    assert time.monotonic() - started < 60


def _has_files(path):
    import os

    return os.path.isdir(path) and any(name.endswith(".parquet") for _, _, files in os.walk(path) for name in files)


def test_live_job_equals_backfill_records_for_closed_windows(spark, data_root):
    from cardsentry.plans import streams, tables
    from cardsentry.sources import messages
    from cardsentry.sources.sinks import alert_records

    folder = f"{data_root}/sf0.01"
    got = multiset(streams.fraud_alerts_stream_job(spark, folder), ["partition_key", "value"])
    decoded = messages.decoded_transactions(
        messages.decode_transaction_messages(read_table(spark, folder, "txn_messages"))
    )
    last = decoded.agg(F.max("transactionTs")).first()[0]
    closed = tables.message_backfill_alerts(spark, folder).where(
        ~((F.col("type") == "EXCESSIVE_TRANSACTIONS") & (F.col("alertTs") > last))
    )
    assert got == multiset(alert_records(closed), ["partition_key", "value"])


def test_log_stream_equals_replay_for_closed_windows(spark, data_root):
    from cardsentry.plans import streams, tables
    from cardsentry.sources import logs

    folder = f"{data_root}/odd"
    cols = ["type", "msg", "customerId", "transactionId", "alertTs"]
    got = multiset(streams.log_stream_alerts(spark, folder), cols)
    lines = logs.transaction_log_rows(logs.parse_transaction_lines(read_table(spark, folder, "txn_log_lines")))
    last = lines.agg(F.max("transactionTs")).first()[0]
    closed = tables.log_replay_alerts(spark, folder).where(
        ~((F.col("type") == "EXCESSIVE_TRANSACTIONS") & (F.col("alertTs") > last))
    )
    assert got == multiset(closed, cols)


def test_late_rows_are_judged_by_earlier_batches(spark, scratch):
    batches = [[("a", 1000), ("a", 20000)], [("b", 2000)], [("c", 70000)], [("d", 10000)]]
    seq, chunks = 0, []
    for rows in batches:
        chunk = []
        for customer, ts in rows:
            chunk.append(dict(seq=seq, customerId=customer, transactionTs=ts))
            seq += 1
        chunks.append(transactions(spark, chunk))
    land(chunks, f"{scratch}/in")
    q = jobs.late_transactions(stream(spark, f"{scratch}/in", CARD_TRANSACTIONS), 15, f"{scratch}/out", f"{scratch}/ck")
    jobs.await_all(q)
    late = {r["customerId"]: (r["window_end"], r["watermark_ms"]) for r in spark.read.parquet(f"{scratch}/out/late").collect()}
    assert late == {"d": (15000, 20000)}


def test_keyed_state_runs_with_the_default_state_store(spark, data_root):
    from cardsentry.plans import streams, tables

    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(jobs.STATE_STORE)
    spark.conf.set(jobs.STATE_STORE, default)
    try:
        live = streams.scam_alerts_stream(spark, f"{data_root}/sf0.001")
        assert spark.conf.get(jobs.STATE_STORE) == default
        assert live.count() == tables.scam_alerts(spark, f"{data_root}/sf0.001").count() > 0
    finally:
        spark.conf.set(jobs.STATE_STORE, before)
