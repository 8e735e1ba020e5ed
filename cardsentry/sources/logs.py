"""Delimited log files: reading them as lines and parsing the lines.

Transaction log line: ``transactionTs;transactionId;customerId;cardNumber;atmId;amount``
Lock log line:        ``customerId;cardNumber``

Lines are split at every ``;`` with no quoting and no trimming.  A line with the
wrong number of fields, or a time or amount that is not an optional ``-`` followed
by ASCII digits within range, is rejected rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.numbers import strict_int, strict_long

TRANSACTION_LOG_GLOB = "transactions*.log"
LOCK_LOG_GLOB = "locked-cards*.log"

# Log file names the two streams pick up, matched against the last path component.
TRANSACTION_LOG_NAME = r"(^|/)transactions[^/]*\.log$"
LOCK_LOG_NAME = r"(^|/)locked-cards[^/]*\.log$"

TRANSACTION_LINE_FIELDS = ("transactionTs", "transactionId", "customerId", "cardNumber", "atmId", "amount")
LOCK_LINE_FIELDS = ("customerId", "cardNumber")


def split_fields(line: str = "line"):
    """All ``;``-separated fields of a line, empty ones and trailing ones kept."""
    return F.split(F.col(line), ";", -1)


def file_lines(files: DataFrame) -> DataFrame:
    """Turn whole-file rows (``file_name``, ``value``) into one row per line with its 1-based number.

    A final newline ends the last line rather than starting an empty one; carriage
    returns stay part of the line.
    """
    parts = F.split(F.col("value"), "\n", -1)
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select("file_name", F.posexplode(parts).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def read_log_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Lines of the completed log files under ``folder`` whose names match ``glob``.

    Each file is read whole (``wholetext``) so lines keep their numbers; log files are
    rotated per gateway and hour, which bounds the size of one row.
    """
    files = (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_name"), "value")
    )
    return file_lines(files)


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Parse transaction log lines; adds the six typed fields and ``rejected``.

    Text fields keep their exact text, an empty field being an empty string.
    """
    f = F.col("_fields")
    checked = lines.select("*", split_fields().alias("_fields")).select(
        *lines.columns, "_fields", strict_long(F.get(f, 0)).alias("_ts"), strict_int(F.get(f, 5)).alias("_amount")
    )
    good = (F.size(f) == 6) & F.col("_ts").isNotNull() & F.col("_amount").isNotNull()
    # Filters are not pushed below a generator, where they would repeat the parse.
    fields = F.struct(
        F.when(good, F.col("_ts")).alias("transactionTs"),
        F.when(good, F.get(f, 1)).alias("transactionId"),
        F.when(good, F.get(f, 2)).alias("customerId"),
        F.when(good, F.get(f, 3)).alias("cardNumber"),
        F.when(good, F.get(f, 4)).alias("atmId"),
        F.when(good, F.col("_amount")).alias("amount"),
        (~good).alias("rejected"),
    )
    return checked.select(*lines.columns, F.inline(F.array(fields)))


def parse_lock_lines(lines: DataFrame) -> DataFrame:
    """Parse lock log lines (exactly two fields); adds customerId, cardNumber and ``rejected``."""
    f = split_fields()
    good = F.size(f) == 2
    return lines.select(
        "*",
        F.when(good, F.get(f, 0)).alias("customerId"),
        F.when(good, F.get(f, 1)).alias("cardNumber"),
        (~good).alias("rejected"),
    )


def transaction_log_rows(parsed: DataFrame) -> DataFrame:
    """Good rows of parse_transaction_lines, as (file_name, line_no, six fields)."""
    return parsed.where(~F.col("rejected")).select("file_name", "line_no", *TRANSACTION_LINE_FIELDS)


def lock_log_rows(parsed: DataFrame) -> DataFrame:
    """Good rows of parse_lock_lines, as (file_name, line_no, customerId, cardNumber)."""
    return parsed.where(~F.col("rejected")).select("file_name", "line_no", *LOCK_LINE_FIELDS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Bad lines of either parser, with where they came from."""
    return parsed.where(F.col("rejected")).select("file_name", "line_no", "line")


def log_line_messages(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Turn log lines into JSON messages, one string field per ``;`` field, in log order.

    Lines with another number of fields are marked ``rejected``.  Values are not
    checked; the decoder of the receiving stream does that.
    """
    f = split_fields()
    good = F.size(f) == len(fields)
    payload = F.to_json(
        F.struct(*[F.get(f, i).alias(name) for i, name in enumerate(fields)]),
        {"ignoreNullFields": "false"},
    )
    return lines.select("*", F.when(good, payload).alias("payload"), (~good).alias("rejected"))
