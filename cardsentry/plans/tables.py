"""Batch jobs over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``card_transactions``, ``card_locks``, ``txn_messages``, ``lock_messages``,
``txn_log_lines``, ``lock_log_lines``, ``job_settings``) and returns the job's
result as a DataFrame.  Jobs whose product is a stored table or text files also
write it, under a fresh folder in the cluster's shared folder unless given a path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from cardsentry.functions.render import (
    lock_log_line,
    transaction_export_line,
    transaction_log_line,
    transaction_message_payload,
    transaction_text as transaction_text_column,
)
from cardsentry.operators import profiles as profiles_ops
from cardsentry.operators import backtest, daily, groups, investigation, missed, reports, rules
from cardsentry.schemas import ALERT, CARD_LOCKS, CARD_TRANSACTIONS, LOG_LINES
from cardsentry.session import new_run_dir
from cardsentry.settings import DEPLOYED, RuleSettings
from cardsentry.sources import logs, messages, sinks
from cardsentry.sources.tables import read_table, spread

LOG_ORDER = ("transactionTs", "file_name", "line_no")


def _extend(schema: StructType, *fields: tuple[str, str]) -> StructType:
    """A copy of ``schema`` with extra nullable fields given as DDL type names."""
    out = StructType(list(schema.fields))
    for name, dtype in fields:
        out = out.add(name, _parse_type(dtype))
    return out


def _parse_type(name: str):
    return {"bigint": LongType(), "integer": IntegerType(), "string": StringType()}[name]


def _tx(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_transactions")


def _locks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_locks")


# ---------------------------------------------------------------- rules on history


def locked_card_registry(spark: SparkSession, folder: str) -> DataFrame:
    """One row per locked card: earliest lock time, last lock's customer and seq, lock count."""
    return rules.locked_card_registry(_locks(spark, folder))


def locked_card_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """LOCKED_CARD alerts for transactions at or after their card's lock."""
    return rules.locked_card_alerts(_tx(spark, folder), _locks(spark, folder))


def locked_card_blocklist_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """LOCKED_CARD alerts for every transaction on a card that was ever locked, whatever the lock time."""
    return rules.locked_card_alerts(_tx(spark, folder), _locks(spark, folder), respect_lock_time=False)


def customer_window_counts(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    """Transactions per customer and tumbling window (deployed window length by default)."""
    return rules.customer_window_counts(_tx(spark, folder), settings.window_s)


def excessive_alerts(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    """EXCESSIVE_TRANSACTIONS alerts of every window, the last one included."""
    return rules.excessive_alerts(_tx(spark, folder), settings.window_s, settings.min_count)


def scam_alerts(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    """SCAM alerts in arrival order, gaps measured in event time."""
    return rules.scam_alerts(_tx(spark, folder), settings.small_amount, settings.large_amount, settings.time_s)


def scam_alerts_arrival_clock(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    """SCAM alerts with gaps measured in arrival time, as a live system sees them."""
    return rules.scam_alerts(
        _tx(spark, folder), settings.small_amount, settings.large_amount, settings.time_s, clock="arrivalMs"
    )


def all_alerts(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    """The three rules' alerts together, duplicates kept."""
    return rules.all_alerts(_tx(spark, folder), _locks(spark, folder), settings)


# ---------------------------------------------------------------- reports


def customer_alert_summary(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    return reports.customer_alert_summary(all_alerts(spark, folder, settings))


def alert_counts_by_hour(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    return reports.alert_counts_by_hour(all_alerts(spark, folder, settings))


def atm_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.atm_alert_counts(_tx(spark, folder), _locks(spark, folder))


def locked_card_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return reports.locked_card_exposure(_tx(spark, folder), _locks(spark, folder))


def lock_customer_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lock_customer_mismatch(_locks(spark, folder), _tx(spark, folder))


def redelivered_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.redelivered_transactions(_tx(spark, folder))


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.arrival_delay_quantiles(_tx(spark, folder))


def decode_quality_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.decode_quality_by_hour(read_table(spark, folder, "txn_messages"))


def excessive_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return reports.excessive_threshold_sweep(_tx(spark, folder))


def scam_pair_details(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    return reports.scam_pair_details(_tx(spark, folder), settings)


def rule_overlap_report(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    """Per customer and day, transactions flagged by each rule and by two or more rules."""
    return reports.rule_overlap_report(_tx(spark, folder), _locks(spark, folder), settings)


def excessive_edge_misses(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    """Bursts that reach the excessive-transactions count but are split by a window edge."""
    return missed.excessive_edge_misses(_tx(spark, folder), settings.window_s, settings.min_count)


def scam_near_misses(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    """Small-then-large pairs that fail the rule only by the time limit or only by the amount."""
    return missed.scam_near_misses(_tx(spark, folder), settings)


def redelivery_alert_impact(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    """Alerts that exist, repeat or go missing only because transactions were re-delivered."""
    return missed.redelivery_alert_impact(_tx(spark, folder), _locks(spark, folder), settings)


def lock_to_first_alert_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per locked card, the time from the lock and from its message to the first alert."""
    return investigation.lock_to_first_alert_latency(_tx(spark, folder), read_table(spark, folder, "lock_deliveries"))


def compromised_atm_report(spark: SparkSession, folder: str) -> DataFrame:
    """ATMs by the share of their cards that were locked later.

    The pairs of ATM and card are stored once, as both the overall share and the ATMs' need them.
    """
    path = new_run_dir(spark, "atm-cards")
    uses = investigation.cards_before_lock(_tx(spark, folder), _locks(spark, folder))
    uses.write.parquet(path)
    return investigation.compromised_atm_report(spark.read.schema(uses.schema).parquet(path))


def card_at_two_atms(spark: SparkSession, folder: str, limit_ms: int = 60_000) -> DataFrame:
    """Uses of a card shortly after its last use at another ATM."""
    return investigation.card_at_two_atms(_tx(spark, folder), limit_ms)


def settings_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Every settings profile typed, with defaults, and whether it is valid."""
    return profiles_ops.resolve_profiles(read_table(spark, folder, "job_settings"))


def profile_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per rule under every valid settings profile."""
    valid = profiles_ops.valid_profiles(settings_resolution(spark, folder))
    return reports.profile_alert_counts(_tx(spark, folder), _locks(spark, folder), valid)


def linked_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who share cards, directly or through others, with their groups' alerts."""
    return groups.linked_customer_groups(_tx(spark, folder), _locks(spark, folder), all_alerts(spark, folder))


def rule_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """How well the alerts of every valid settings profile foresee card locks.

    The profiles' alerts and the customers' locked cards are stored once, as several figures need them.
    """
    path = new_run_dir(spark, "rule-backtest")
    valid = profiles_ops.valid_profiles(settings_resolution(spark, folder))
    tx = _tx(spark, folder)
    parts = {"alerts": reports.profile_alerts(tx, valid), "locks": backtest.customer_locks(tx, _locks(spark, folder))}
    for name, part in parts.items():
        part.write.parquet(f"{path}/{name}")
    stored = {name: spark.read.schema(part.schema).parquet(f"{path}/{name}") for name, part in parts.items()}
    return backtest.rule_backtest(tx, stored["alerts"], stored["locks"], valid)


# ---------------------------------------------------------------- renders and encoders


def transaction_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction in the text form quoted by LOCKED_CARD alerts."""
    return _tx(spark, folder).select("seq", transaction_text_column().alias("text"))


def _render(df: DataFrame, line, spark: SparkSession, name: str, output: str | None) -> DataFrame:
    rendered = df.select("seq", line.alias("line"))
    sinks.write_text_lines(rendered, output or new_run_dir(spark, name))
    return rendered


def transaction_log_render(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Transactions as transaction log lines (customer before card), also written as text files."""
    return _render(_tx(spark, folder), transaction_log_line(), spark, "transaction-log", output)


def lock_log_render(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Locks as lock log lines (the lock time is not part of the layout), also written as text files."""
    return _render(_locks(spark, folder), lock_log_line(), spark, "lock-log", output)


def transaction_csv_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Transactions in the export layout (card before customer), also written as text files."""
    return _render(_tx(spark, folder), transaction_export_line(), spark, "transaction-export", output)


def transaction_message_encode(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Transactions as stream messages (JSON, string values, nulls left out), appended to a message folder."""
    encoded = _tx(spark, folder).select("seq", transaction_message_payload().alias("payload"))
    encoded.write.mode("append").parquet(output or new_run_dir(spark, "transaction-messages"))
    return encoded


def alert_sink_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """All alerts (deployed settings) as keyed JSON records, appended to the alert folder."""
    records = sinks.alert_records(all_alerts(spark, folder))
    path = output or new_run_dir(spark, "alert-records")
    records.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- decoding jobs


def transaction_log_scan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse transaction log lines; good rows and rejected lines are written in one pass.

    Returns the good rows as stored.
    """
    parsed = logs.parse_transaction_lines(read_table(spark, folder, "txn_log_lines"))
    path = output or new_run_dir(spark, "transaction-log-scan")
    good = ["file_name", "line_no", *logs.TRANSACTION_LINE_FIELDS]
    sinks.write_split(parsed, path, good, ["file_name", "line_no", "line"])
    schema = _extend(
        LOG_LINES,
        ("transactionTs", "bigint"),
        ("transactionId", "string"),
        ("customerId", "string"),
        ("cardNumber", "string"),
        ("atmId", "string"),
        ("amount", "integer"),
    )
    return sinks.read_outcome(spark, path, schema, "good", good)


def lock_log_scan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse lock log lines; good rows and rejected lines are written in one pass."""
    parsed = logs.parse_lock_lines(read_table(spark, folder, "lock_log_lines"))
    path = output or new_run_dir(spark, "lock-log-scan")
    good = ["file_name", "line_no", *logs.LOCK_LINE_FIELDS]
    sinks.write_split(parsed, path, good, ["file_name", "line_no", "line"])
    schema = _extend(LOG_LINES, ("customerId", "string"), ("cardNumber", "string"))
    return sinks.read_outcome(spark, path, schema, "good", good)


_DECODED_TX = ["seq", "transactionTs", "transactionId", "cardNumber", "customerId", "atmId", "amount", "arrivalMs"]
_DECODED_LOCK = ["seq", "cardNumber", "customerId", "lockedAtMs"]


def transaction_decode_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decode transaction messages: typed rows to the transactions table, bad messages to rejects."""
    decoded = messages.decode_transaction_messages(spread(read_table(spark, folder, "txn_messages")))
    path = output or new_run_dir(spark, "transaction-decode")
    sinks.write_split(decoded, path, _DECODED_TX, ["seq", "payload"])
    schema = _extend(CARD_TRANSACTIONS, ("payload", "string"))
    return sinks.read_outcome(spark, path, schema, "good", _DECODED_TX)


def lock_decode_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decode lock messages (timed by arrival): lock rows to the locks table, bad messages to rejects."""
    decoded = messages.decode_lock_messages(read_table(spark, folder, "lock_messages"))
    path = output or new_run_dir(spark, "lock-decode")
    sinks.write_split(decoded, path, _DECODED_LOCK, ["seq", "payload"])
    schema = _extend(CARD_LOCKS, ("payload", "string"))
    return sinks.read_outcome(spark, path, schema, "good", _DECODED_LOCK)


# ---------------------------------------------------------------- whole jobs


def fraud_alerts_table_job(
    spark: SparkSession, folder: str, profile: str = "deployed", output: str | None = None
) -> DataFrame:
    """The batch job: resolve a settings profile, apply the three rules, write one alert table.

    Fails with ValueError, writing nothing, when the profile is absent or invalid.
    """
    settings = profiles_ops.settings_for_profile(settings_resolution(spark, folder), profile)
    alerts = rules.all_alerts(_tx(spark, folder), _locks(spark, folder), settings)
    path = output or new_run_dir(spark, f"alerts-{profile}")
    sinks.write_table(alerts, path)
    return spark.read.schema(ALERT).parquet(path)


def alert_case_job(
    spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED, output: str | None = None
) -> DataFrame:
    """Alerts joined into cases with the transactions around them, written as a case table."""
    alerts = all_alerts(spark, folder, settings)
    path = output or new_run_dir(spark, "alert-cases")
    cases = investigation.alert_cases(alerts)
    cases.write.parquet(f"{path}/alerts")
    stored = spark.read.schema(cases.schema).parquet(f"{path}/alerts")
    found = investigation.cases_with_transactions(stored, _tx(spark, folder))
    sinks.write_table(found, f"{path}/cases")
    return spark.read.schema(found.schema).parquet(f"{path}/cases")


def daily_alerts_job(
    spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED, output: str | None = None
) -> DataFrame:
    """The alert table after one run for each day on which transactions or locks arrived.

    Locks come from ``lock_deliveries``; one that arrives late still alerts on transactions
    that were handled before.  A scheduler would call ``daily.run_day`` once a day.
    """
    tx, locks = _tx(spark, folder), read_table(spark, folder, "lock_deliveries")
    path = output or new_run_dir(spark, "daily-alerts")
    previous = None
    for day in daily.arrival_days(tx, locks):
        daily.run_day(tx, locks, path, day, settings, previous)
        previous = day
    return daily.read_alerts(spark, path)


def message_backfill_alerts(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    """Alerts recomputed from the stored stream messages, each lock applying from its arrival.

    Decoded transactions are staged once as Parquet in the shared folder, so the three
    rules read typed columns instead of each decoding the JSON again.
    """
    staged = f"{new_run_dir(spark, 'backfill')}/transactions"
    decoded = messages.decode_transaction_messages(spread(read_table(spark, folder, "txn_messages")))
    messages.decoded_transactions(decoded).write.parquet(staged)
    tx = spark.read.schema(CARD_TRANSACTIONS).parquet(staged)
    locks = messages.decoded_locks(messages.decode_lock_messages(read_table(spark, folder, "lock_messages")))
    return rules.all_alerts(tx, locks, settings)


def log_replay_alerts(spark: SparkSession, folder: str, settings: RuleSettings = DEPLOYED) -> DataFrame:
    """Alerts of a past period replayed from raw log lines.

    Lock lines carry no time, so a lock covers every transaction of its card.
    Transactions are ordered by transactionTs, file_name, line_no.
    """
    tx = logs.transaction_log_rows(logs.parse_transaction_lines(read_table(spark, folder, "txn_log_lines")))
    locks = logs.lock_log_rows(logs.parse_lock_lines(read_table(spark, folder, "lock_log_lines"))).select(
        "cardNumber", "customerId", F.lit(None).cast("long").alias("lockedAtMs")
    )
    return rules.all_alerts(tx, locks, settings, order=LOG_ORDER)
