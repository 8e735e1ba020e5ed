"""Streaming jobs over a folder of stored tables, run until caught up.

Each function streams the stored tables (every file once), runs the streaming job
with an ``availableNow`` trigger into a fresh folder under the shared folder, and
returns what the sink holds.  The checkpoint stays next to the output, so the same
query can be resumed on new files.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import profiles as profiles_ops
from cardsentry.operators import registry_table
from cardsentry.schemas import ALERT, ALERT_RECORD, SEQ_ALERT
from cardsentry.session import new_run_dir
from cardsentry.settings import DEPLOYED, RuleSettings
from cardsentry.sources.tables import read_table
from cardsentry.streaming import jobs
from cardsentry.streaming.sources import table_stream
from cardsentry.streaming.stateful import EXPIRY_EVENT

#: Stored rows that a job with state per customer takes in one micro-batch.
BATCH_ROWS = 20_000_000

# Stored transactions that the locked-card job takes in one micro-batch.  The locks all come with
# the first, so the cut does not change its alerts.
BATCH_BYTES = 16 << 30


def _read_sink(spark: SparkSession, path: str, schema, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))


def _stream(spark: SparkSession, folder: str, name: str, batch_bytes: int | None = None) -> DataFrame:
    return table_stream(spark, folder, name, batch_bytes)


def in_arrival_order(
    spark: SparkSession, folder: str, name: str, run: str, batch_rows: int = BATCH_ROWS
) -> Iterator[DataFrame]:
    """A stored table as streams of about ``batch_rows`` rows each, by ascending seq.

    Files of a stored table need not follow arrival order, which the state of a customer depends on.  A table
    with more rows is therefore cut at quantiles of seq.  Its parts land under ``run`` one by one; a job
    run on each stream in turn, with the same checkpoint, resumes with the next part.
    """
    rows = read_table(spark, folder, name)
    parts = -(-rows.count() // batch_rows)
    if parts <= 1:
        yield _stream(spark, folder, name)
        return
    shares = [i / parts for i in range(1, parts)]
    cuts = sorted(set(rows.agg(F.percentile_approx("seq", shares, 20 * parts)).first()[0]))
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = rows if low is None else rows.where(F.col("seq") > low)
        (part if high is None else part.where(F.col("seq") <= high)).write.mode("append").parquet(f"{run}/{name}")
        yield spark.readStream.schema(rows.schema).parquet(f"{run}/{name}")


def _ingest(spark: SparkSession, folder: str, name: str, kind: str) -> DataFrame:
    run = new_run_dir(spark, f"{kind}-ingest")
    jobs.await_all(jobs.decode_to_table(_stream(spark, folder, name), kind, f"{run}/decoded", f"{run}/checkpoint"))
    return jobs.decoded_table(spark, f"{run}/decoded", kind)


def transaction_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the transaction message stream into a transactions table (bad messages to rejects)."""
    return _ingest(spark, folder, "txn_messages", "transactions")


def lock_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the lock message stream into a locks table stamped with arrival time."""
    return _ingest(spark, folder, "lock_messages", "locks")


def window_counts_stream(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    """Per-customer tumbling-window counts, each window emitted once it closes."""
    run = new_run_dir(spark, "window-counts")
    q = jobs.window_counts(_stream(spark, folder, "card_transactions"), settings.window_s, f"{run}/out", f"{run}/checkpoint")
    jobs.await_all(q)
    return spark.read.parquet(f"{run}/out").select(
        "customerId", "window_start", "window_end", "txn_count", "first_transaction_id"
    )


def excessive_alerts_stream(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    """EXCESSIVE_TRANSACTIONS alerts, each emitted once when event time passes the window's end."""
    run = new_run_dir(spark, "excessive-stream")
    q = jobs.excessive_alerts(
        _stream(spark, folder, "card_transactions"), settings.window_s, settings.min_count, f"{run}/out",
        f"{run}/checkpoint",
    )
    jobs.await_all(q)
    return _read_sink(spark, f"{run}/out", ALERT)


def scam_alerts_stream(
    spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """SCAM alerts from per-customer state on the transaction stream, in bounded micro-batches."""
    run = new_run_dir(spark, "scam-stream")
    for part in in_arrival_order(spark, folder, "card_transactions", run, batch_rows):
        jobs.await_all(jobs.scam_alerts(part, settings, f"{run}/out", f"{run}/checkpoint"))
    return _read_sink(spark, f"{run}/out", SEQ_ALERT)


def locked_card_alerts_stream(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """LOCKED_CARD alerts of the transaction stream against the lock stream (per-card state)."""
    run = new_run_dir(spark, "locked-stream")
    q = jobs.locked_card_alerts(
        _stream(spark, folder, "card_transactions", batch_bytes), _stream(spark, folder, "card_locks"), f"{run}/out",
        f"{run}/checkpoint",
    )
    jobs.await_all(q)
    return _read_sink(spark, f"{run}/out", SEQ_ALERT)


def locked_card_stream_static(spark: SparkSession, folder: str) -> DataFrame:
    """LOCKED_CARD alerts of the transaction stream against the lock table as it is at start."""
    run = new_run_dir(spark, "locked-static")
    q = jobs.locked_card_alerts_static(
        _stream(spark, folder, "card_transactions"), read_table(spark, folder, "card_locks"), f"{run}/out",
        f"{run}/checkpoint",
    )
    jobs.await_all(q)
    return _read_sink(spark, f"{run}/out", SEQ_ALERT)


def locked_card_registry_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The registry table kept current from the lock stream by per-batch upserts."""
    run = new_run_dir(spark, "registry-stream")
    q = jobs.registry_upserts(_stream(spark, folder, "card_locks"), f"{run}/registry", f"{run}/checkpoint")
    jobs.await_all(q)
    return registry_table.read_registry(spark, f"{run}/registry")


def locked_card_registry_upsert(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Merge the lock table into a registry table in ``batches`` ascending seq ranges.

    The ranges split the seq span evenly; the registry after the last merge is the
    result.
    """
    locks = read_table(spark, folder, "card_locks")
    lo, hi = locks.agg(F.min("seq"), F.max("seq")).first()
    path = f"{new_run_dir(spark, 'registry')}/registry"
    if lo is None:
        return registry_table.read_registry(spark, path)
    width = (hi - lo) // batches + 1
    for i in range(batches):
        start, stop = lo + i * width, lo + (i + 1) * width
        registry_table.merge_batch(spark, path, locks.where((F.col("seq") >= start) & (F.col("seq") < stop)))
    return registry_table.read_registry(spark, path)


def fraud_alerts_stream_job(
    spark: SparkSession, folder: str, profile: str = "deployed", batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """The live job on the message streams under a settings profile; returns the alert records.

    Two stages: each stream is decoded once into a table partitioned by outcome (the
    rejected partition is the rejects output), then the three rules run as a stream
    over the good rows.  Run continuously, all three queries run side by side; here
    the locks are decoded first, and then each part of the transactions goes through both stages.
    """
    resolved = profiles_ops.resolve_profiles(read_table(spark, folder, "job_settings"))
    settings = profiles_ops.settings_for_profile(resolved, profile)
    run = new_run_dir(spark, "fraud-stream")
    decode = lambda stream, kind: jobs.decode_to_table(stream, kind, f"{run}/decoded/{kind}", f"{run}/checkpoint/decode-{kind}")
    waiting = [decode(_stream(spark, folder, "lock_messages"), "locks")]
    for part in in_arrival_order(spark, folder, "txn_messages", run, batch_rows):
        jobs.await_all(*waiting, decode(part, "transactions"))
        waiting = []
        q = jobs.fraud_alerts(
            jobs.decoded_stream(spark, f"{run}/decoded/transactions", "transactions"),
            jobs.decoded_stream(spark, f"{run}/decoded/locks", "locks"),
            settings,
            f"{run}/alerts",
            f"{run}/checkpoint/alerts",
        )
        jobs.await_all(q)
    return _read_sink(spark, f"{run}/alerts", ALERT_RECORD)


def broker_alerts_job(
    spark: SparkSession, job_settings: DataFrame, work: str, options: dict[str, str], profile: str = "deployed", archive: str | None = None
) -> DataFrame | None:
    """The live job between the broker streams that a settings profile names, run until caught up.

    Fails before any stream is opened when the profile is absent or invalid.  Run again with the same
    ``work`` folder, it resumes where it stopped.  ``archive`` is a folder of archived broker records
    to use in place of a broker; the alert records are then returned with their stream's name.
    """
    settings = profiles_ops.settings_for_profile(profiles_ops.resolve_profiles(job_settings), profile)
    jobs.await_all(*jobs.broker_alerts(spark, settings, work, f"{work}/checkpoint", options, archive=archive))
    if archive is None:
        return None
    alerts = spark.read.schema("partition_key string, value string, topic string").option("basePath", f"{work}/alerts").parquet(f"{work}/alerts")
    return alerts.select(F.lit(settings.alerts_stream).alias("stream"), "partition_key", "value")


def log_stream_alerts(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    """The three rules on the transaction and lock log files as they land."""
    run = new_run_dir(spark, "log-stream")
    queries = jobs.log_alerts(
        _stream(spark, folder, "txn_log_lines"),
        _stream(spark, folder, "lock_log_lines"),
        settings,
        f"{run}/alerts",
        f"{run}/rejects",
        f"{run}/checkpoint",
    )
    jobs.await_all(*queries)
    return _read_sink(spark, f"{run}/alerts", ALERT)


def log_shipping_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ship the log files into the message streams, one JSON message per accepted line."""
    run = new_run_dir(spark, "log-shipping")
    queries = jobs.ship_logs(
        _stream(spark, folder, "txn_log_lines"),
        _stream(spark, folder, "lock_log_lines"),
        f"{run}/messages",
        f"{run}/rejects",
        f"{run}/checkpoint",
    )
    jobs.await_all(*queries)
    return spark.read.parquet(f"{run}/messages").select("stream", "file_name", "line_no", "payload")


def scam_expiry_stream(
    spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED, linger_s: float | None = None
) -> DataFrame:
    """The wall-clock small-then-large rule: SCAM alerts and timer disarms of the transaction stream.

    The query runs on a processing-time trigger until the stream is caught up, then
    for ``linger_s`` more seconds (unset: the rule's time limit and some more, so that every
    timer fires), and is stopped.
    """
    run = new_run_dir(spark, "scam-expiry")
    q = jobs.scam_expiry(
        _stream(spark, folder, "card_transactions"), settings, f"{run}/out", f"{run}/checkpoint",
        trigger={"processingTime": "1 second"},
    )
    jobs.stop_when_caught_up(q, settings.time_s + 5.0 if linger_s is None else linger_s)
    return _read_sink(spark, f"{run}/out", EXPIRY_EVENT)
