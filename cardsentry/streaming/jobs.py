"""Streaming jobs: each starts a query over given streams and writes to given folders.

Every job keeps a checkpoint, so a stopped or failed query resumes where it left
off.  File sinks commit each micro-batch once; jobs writing more than one output
use ``foreachBatch`` and overwrite a folder named after the batch id, so a batch
replayed after a failure replaces its own output instead of adding to it.

``trigger`` is passed to ``DataStreamWriter.trigger``: ``{"availableNow": True}``
(the default) processes what is there and stops; ``{"processingTime": "10 seconds"}``
runs continuously.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from cardsentry.operators import registry_table
from cardsentry.schemas import CARD_LOCKS, CARD_TRANSACTIONS
from cardsentry.operators.skew import epoch_floor
from cardsentry.session import RECOMMENDED_CONF
from cardsentry.settings import RuleSettings
from cardsentry.sources import logs, messages
from cardsentry.sources.sinks import alert_records
from cardsentry.streaming import rules as stream_rules
from cardsentry.streaming.sources import broker_messages, broker_topic
from cardsentry.streaming.stateful import EXPIRY_EVENT, SmallThenLargeWallClock

AVAILABLE_NOW = {"availableNow": True}


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _keyed_state(spark: SparkSession) -> Iterator[None]:
    """Let a query that starts in this block keep its state in RocksDB, which keyed state needs.

    A running query keeps the provider it started with, so the caller's setting returns at once.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _start(
    df: DataFrame, path: str | None, checkpoint: str, trigger: dict | None, fmt: str = "parquet", options: dict | None = None
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("append")
        .format(fmt)
        .options(**(options or {}))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    with _keyed_state(df.sparkSession):
        return writer.start(path)


def _for_each_batch(df: DataFrame, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def window_counts(
    transactions: DataFrame, window_s: int, out: str, checkpoint: str, trigger: dict | None = None,
    order: Sequence[str] = stream_rules.SEQ_ORDER,
) -> StreamingQuery:
    return _start(stream_rules.window_counts_stream(transactions, window_s, order), out, checkpoint, trigger)


def excessive_alerts(
    transactions: DataFrame, window_s: int, min_count: int, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    return _start(stream_rules.excessive_alerts_stream(transactions, window_s, min_count), out, checkpoint, trigger)


def scam_alerts(
    transactions: DataFrame, settings: RuleSettings, out: str, checkpoint: str, trigger: dict | None = None,
    clock: str = "transactionTs",
) -> StreamingQuery:
    alerts = stream_rules.scam_alerts_stream(
        transactions, settings.small_amount, settings.large_amount, settings.time_s, clock=clock
    )
    return _start(alerts, out, checkpoint, trigger)


def locked_card_alerts(
    transactions: DataFrame, locks: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    return _start(stream_rules.locked_card_alerts_stream(transactions, locks), out, checkpoint, trigger)


def locked_card_alerts_static(
    transactions: DataFrame, locks: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    return _start(stream_rules.locked_card_stream_static(transactions, locks), out, checkpoint, trigger)


def registry_upserts(locks: DataFrame, registry: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the registry table current: each micro-batch is merged as version = batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        registry_table.write_version(batch.sparkSession, registry, batch, batch_id)

    return _for_each_batch(locks, handle, checkpoint, trigger)


def late_transactions(
    transactions: DataFrame, window_s: int, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Record transactions whose tumbling window had closed before their micro-batch.

    A window count still adds late rows in the batch right after its watermark moved, so a
    batch is judged by the largest transactionTs of all batches before the previous one; a
    row is late when its window ends at or before that.  Output ``out/late`` holds the
    late rows, ``out/marks`` the watermark after each batch.
    """
    size = int(window_s) * 1000
    late_dir, marks_dir = f"{out}/late", f"{out}/marks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = None
        try:
            previous = (
                spark.read.parquet(marks_dir)
                .where(F.col("batch_id") < batch_id - 1)
                .agg(F.max("watermark_ms"))
                .first()[0]
            )
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
        window_end = epoch_floor("transactionTs", size) + size
        late = batch.select(
            "seq", "customerId", "transactionId", "transactionTs", window_end.alias("window_end"),
            F.lit(previous).cast("long").alias("watermark_ms"),
        ).where(F.col("window_end") <= F.col("watermark_ms"))
        _write_batch(late, late_dir, batch_id)
        mark = batch.agg(F.max("transactionTs").alias("m")).select(
            F.greatest(F.col("m"), F.lit(previous).cast("long")).alias("watermark_ms")
        )
        _write_batch(mark, marks_dir, batch_id)

    return _for_each_batch(transactions, handle, checkpoint, trigger)


def scam_expiry(
    transactions: DataFrame, settings: RuleSettings, out: str, checkpoint: str, trigger: dict | None = None,
    order: Sequence[str] = stream_rules.SEQ_ORDER,
) -> StreamingQuery:
    """The small-then-large rule with a wall-clock time limit enforced by processing-time timers.

    Writes SCAM alerts and EXPIRED events (an armed customer disarmed by its timer).
    Runs continuously, so pass a processing-time trigger.
    """
    cols = list(dict.fromkeys([*order, "seq", "customerId", "transactionId", "amount"]))
    processor = SmallThenLargeWallClock(settings.small_amount, settings.large_amount, settings.time_s * 1000, order)
    events = (
        transactions.select(*cols, stream_rules.state_bucket("customerId"))
        .groupBy("_bucket")
        .transformWithStateInPandas(processor, EXPIRY_EVENT, "Append", "ProcessingTime")
    )
    return _start(events, out, checkpoint, trigger or {"processingTime": "1 second"})


_DECODED = {
    "transactions": (
        messages.decode_transaction_messages,
        ["seq", "transactionTs", "transactionId", "cardNumber", "customerId", "atmId", "amount", "arrivalMs"],
        CARD_TRANSACTIONS,
    ),
    "locks": (messages.decode_lock_messages, ["seq", "cardNumber", "customerId", "lockedAtMs"], CARD_LOCKS),
}


def decode_to_table(
    raw_messages: DataFrame, kind: str, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Decode a message stream once into a table partitioned by outcome.

    ``table/outcome=good`` holds the typed rows, ``table/outcome=rejected`` the seq and
    payload of messages that could not be decoded.  The file sink commits each batch
    once, so the table can itself be read as a stream.  ``kind`` is "transactions" or
    "locks" (timed by arrival).  Nothing is deduplicated: a re-delivered message is another row.
    """
    decode, columns, _ = _DECODED[kind]
    decoded = decode(raw_messages)
    rejected = F.col("rejected")
    staged = decoded.select(
        "seq",
        *[F.when(~rejected, F.col(c)).alias(c) for c in columns if c != "seq"],
        F.when(rejected, F.col("payload")).alias("payload"),
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("good")).alias("outcome"),
    )
    return (
        staged.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("outcome")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(table)
    )


def _stored_schema(kind: str) -> StructType:
    return StructType([*_DECODED[kind][2].fields, StructField("payload", StringType()), StructField("outcome", StringType())])


def decoded_stream(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """The good rows of a table written by decode_to_table, as a stream in its layout."""
    stored = spark.readStream.schema(_stored_schema(kind)).parquet(table)
    return stored.where(F.col("outcome") == "good").select(*_DECODED[kind][1])


def decoded_table(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """The good rows that decode_to_table has written so far."""
    stored = spark.read.schema(_stored_schema(kind)).parquet(table)
    return stored.where(F.col("outcome") == "good").select(*_DECODED[kind][1])


def rejected_table(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """seq and payload of the messages that decode_to_table could not decode."""
    stored = spark.read.schema(_stored_schema(kind)).parquet(table)
    return stored.where(F.col("outcome") == "rejected").select("seq", "payload")


def fraud_alerts(
    transactions: DataFrame,
    locks: DataFrame,
    settings: RuleSettings,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    sink_format: str = "parquet",
    sink_options: dict[str, str] | None = None,
) -> StreamingQuery:
    """The live rules: apply the three rules to decoded streams and append keyed alert records.

    Refuses to start on invalid settings.  Locks apply from their arrival time.  Fed by
    decode_to_table, each message is decoded once however many rules read it.

    ``out`` is a folder, or the alert stream's name when ``sink_format`` is "kafka";
    ``sink_options`` go to the sink, such as the broker's servers.
    """
    settings.validate()
    alerts = stream_rules.all_alerts_stream(transactions, locks, settings)
    records = alert_records(alerts)
    if sink_format == "kafka":
        # Broker sinks take the record key and value as ``key`` and ``value``.
        records = records.select(F.col("partition_key").alias("key"), "value")
        return _start(records, None, checkpoint, trigger, sink_format, {"topic": out} | (sink_options or {}))
    return _start(records, out, checkpoint, trigger, sink_format, sink_options)


def broker_alerts(
    spark: SparkSession,
    settings: RuleSettings,
    work: str,
    checkpoint: str,
    broker_options: dict[str, str],
    trigger: dict | None = None,
    archive: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery, StreamingQuery]:
    """The live job between broker streams, which the settings name.

    Both input streams are decoded into tables under ``work`` (undecodable messages into those
    tables' rejected part); the three rules read those and send their alerts to the alert stream.
    ``broker_options`` (servers, security) go to the sources and the sink.  With ``archive``, a folder
    of archived broker records takes the broker's place and the alerts go to ``work/alerts``, as
    records with their topic.  Returns the two decoding queries and the rules' query, which
    starts when both inputs are decoded if ``trigger`` is the default one.
    """
    settings.validate()
    decoding = []
    for kind, name in (("transactions", settings.transactions_stream), ("locks", settings.locks_stream)):
        # The rules' query can only watch a folder that exists.
        spark.createDataFrame([], _stored_schema(kind)).write.mode("append").partitionBy("outcome").parquet(f"{work}/{kind}")
        records = broker_topic(spark, name, broker_options, archive)
        decoding.append(decode_to_table(broker_messages(records), kind, f"{work}/{kind}", f"{checkpoint}/{kind}", trigger))
    if trigger is None:
        await_all(*decoding)
    decoded = (decoded_stream(spark, f"{work}/{kind}", kind) for kind in ("transactions", "locks"))
    if archive is None:
        sink = (settings.alerts_stream, f"{checkpoint}/alerts", trigger, "kafka", {k: v for k, v in broker_options.items() if k.startswith("kafka.")})
    else:
        sink = (f"{work}/alerts/topic={quote(settings.alerts_stream, safe='')}", f"{checkpoint}/alerts", trigger)
    return *decoding, fraud_alerts(*decoded, settings, *sink)


def log_alerts(
    transaction_lines: DataFrame,
    lock_lines: DataFrame,
    settings: RuleSettings,
    out: str,
    rejects: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """The three rules on completed log files as they land, without a broker.

    Lock lines carry no time: a lock applies to its card from the micro-batch that
    reads it on.  Transactions are ordered by transactionTs, file name and line.
    """
    settings.validate()
    tx_parsed = logs.parse_transaction_lines(transaction_lines)
    lock_parsed = logs.parse_lock_lines(lock_lines)
    locks = logs.lock_log_rows(lock_parsed).select(
        "cardNumber", "customerId", F.lit(None).cast("long").alias("lockedAtMs")
    )
    order = ("transactionTs", "file_name", "line_no")
    alerts = stream_rules.all_alerts_stream(logs.transaction_log_rows(tx_parsed), locks, settings, order=order)
    alert_query = _start(alerts, out, f"{checkpoint}/alerts", trigger)
    bad = logs.rejected_lines(tx_parsed).unionByName(logs.rejected_lines(lock_parsed))
    reject_query = _start(bad, rejects, f"{checkpoint}/rejects", trigger)
    return alert_query, reject_query


def ship_logs(
    transaction_lines: DataFrame,
    lock_lines: DataFrame,
    out: str,
    rejects: str,
    checkpoint: str,
    transactions_stream: str = "transactions",
    locks_stream: str = "locked-cards",
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Ship completed log files into the message streams, one JSON message per line.

    Files are picked by name per stream; a line with the wrong field count is
    rejected.  Each line is shipped once across restarts.
    """
    tx = logs.log_line_messages(
        transaction_lines.where(F.col("file_name").rlike(logs.TRANSACTION_LOG_NAME)), logs.TRANSACTION_LINE_FIELDS
    ).withColumn("stream", F.lit(transactions_stream))
    lk = logs.log_line_messages(
        lock_lines.where(F.col("file_name").rlike(logs.LOCK_LOG_NAME)), logs.LOCK_LINE_FIELDS
    ).withColumn("stream", F.lit(locks_stream))
    both = tx.unionByName(lk)
    shipped = both.where(~F.col("rejected")).select("stream", "file_name", "line_no", "payload")
    bad = both.where(F.col("rejected")).select("stream", "file_name", "line_no", "line")
    return (
        _start(shipped, out, f"{checkpoint}/messages", trigger),
        _start(bad, rejects, f"{checkpoint}/rejects", trigger),
    )


def stop_when_caught_up(query: StreamingQuery, linger_s: float = 0.0) -> None:
    """Stop a continuously triggered query once its sources are drained.

    Caught up means that the last batch read no rows and no new data is waiting, which also holds
    for a source without any rows.  The query then runs ``linger_s`` seconds longer (so processing-time
    timers can fire) and is stopped between two batches.
    """
    try:
        while True:
            if query.exception() is not None:
                raise query.exception()
            progress = query.recentProgress
            idle = bool(progress) and progress[-1]["numInputRows"] == 0
            if idle and not query.status["isDataAvailable"]:
                break
            time.sleep(0.2)
        if linger_s:
            time.sleep(linger_s)
        while query.status["isTriggerActive"]:
            time.sleep(0.05)
    finally:
        query.stop()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for bounded queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err

