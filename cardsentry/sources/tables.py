"""Reading the stored tables of a folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` with its fixed schema (Parquet pushdown and pruning apply)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Repartition round-robin when ``df`` arrives in fewer splits than the cluster has cores.

    For CPU-heavy per-row work (JSON decoding) on an input stored as a few large row
    groups.  An input already split at least that finely is returned unchanged, so on
    large tables this adds nothing.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def card_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_transactions")


def card_locks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_locks")
