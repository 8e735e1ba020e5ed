"""Writing results: text lines, tables, and a good/rejected split in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardsentry.functions.alerts import alert_partition_key, alert_value_json


def write_text_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (no header, no quoting), as text files under ``path``."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def write_split(parsed: DataFrame, path: str, good_columns: list[str], rejected_columns: list[str]) -> None:
    """Write good and rejected rows of a parse in a single pass over the input.

    Rows go to ``path/outcome=good`` or ``path/outcome=rejected``.  A column that only
    one outcome needs is nulled on the other, so each row is stored once.
    """
    rejected = F.col("rejected")
    projected = []
    for c in dict.fromkeys(good_columns + rejected_columns):
        if c in good_columns and c in rejected_columns:
            projected.append(F.col(c))
        elif c in good_columns:
            projected.append(F.when(~rejected, F.col(c)).alias(c))
        else:
            projected.append(F.when(rejected, F.col(c)).alias(c))
    outcome = F.when(rejected, F.lit("rejected")).otherwise(F.lit("good")).alias("outcome")
    parsed.select(*projected, outcome).write.mode("errorifexists").partitionBy("outcome").parquet(path)


def read_outcome(spark: SparkSession, path: str, schema: StructType, outcome: str, columns: list[str]) -> DataFrame:
    """Read the ``good`` or ``rejected`` rows written by write_split (empty if there are none)."""
    full = StructType(list(schema.fields) + [StructField("outcome", StringType(), True)])
    return spark.read.schema(full).parquet(path).where(F.col("outcome") == outcome).select(*columns)


def alert_records(alerts: DataFrame) -> DataFrame:
    """Alerts as the keyed records of the alert stream: (partition_key, value JSON)."""
    return alerts.select(
        alert_partition_key("type", "msg").alias("partition_key"),
        alert_value_json("type", "msg").alias("value"),
    )

