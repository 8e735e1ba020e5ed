"""The locked-card registry as a stored table, updated by merging batches of locks.

Cards are dealt by a hash into buckets.  A merge reads and rewrites only the buckets that its
batch touches, as ``path/version=N/bucket=B``, and then notes those under ``path/committed``; the
registry is the newest committed version of every bucket.  A reader thus always sees a complete
registry, and a replayed merge simply rewrites the same version.  The merge is idempotent:
earliest lock time and last-lock-by-seq do not change when the same locks are merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cardsentry.operators.rules import earliest_lock_time

REGISTRY = StructType(
    [
        StructField("cardNumber", StringType()),
        StructField("lockedAtMs", LongType()),
        StructField("customerId", StringType()),
        StructField("last_seq", LongType()),
    ]
)
#: Fixed for the life of a table.
BUCKETS = 256


def _reduce(rows: DataFrame, *keys: str) -> DataFrame:
    last = F.max(F.struct(F.col("last_seq"), F.col("customerId")))
    return rows.groupBy(*keys, "cardNumber").agg(
        earliest_lock_time().alias("lockedAtMs"),
        last.getField("customerId").alias("customerId"),
        last.getField("last_seq").alias("last_seq"),
    )


def registry_rows(locks: DataFrame) -> DataFrame:
    """A batch of lock events in registry layout (null cards dropped), one row per card."""
    rows = locks.where(F.col("cardNumber").isNotNull()).select(
        "cardNumber", "lockedAtMs", "customerId", F.col("seq").alias("last_seq")
    )
    return _reduce(rows)


def _committed(spark: SparkSession, path: str) -> DataFrame | None:
    """Noted merges (version, bucket; a null bucket notes a merge without locks), or None."""
    try:
        return spark.read.schema("version long, bucket int").parquet(f"{path}/committed")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def _newest(spark: SparkSession, path: str, below: int | None = None) -> dict[int, int]:
    """bucket -> its newest committed version (before ``below``); at most BUCKETS entries."""
    noted = _committed(spark, path)
    if noted is None:
        return {}
    if below is not None:
        noted = noted.where(F.col("version") < below)
    rows = noted.where("bucket IS NOT NULL").groupBy("bucket").agg(F.max("version").alias("version")).collect()
    return {r["bucket"]: r["version"] for r in rows}


def _read_buckets(spark: SparkSession, path: str, versions: dict[int, int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], REGISTRY)
    return spark.read.schema(REGISTRY).parquet(*(f"{path}/version={v}/bucket={b}" for b, v in sorted(versions.items())))


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The latest committed registry; empty when none was written."""
    return _read_buckets(spark, path, _newest(spark, path))


def write_version(spark: SparkSession, path: str, locks: DataFrame, version: int) -> None:
    """Merge ``locks`` into the registry as of the versions below ``version``, as that version.

    Re-running it for the same version and locks writes the same rows, which is what
    makes a replayed micro-batch harmless.
    """
    bucket = F.pmod(F.xxhash64("cardNumber"), F.lit(BUCKETS)).cast("int").alias("bucket")
    batch = registry_rows(locks)
    touched = [r[0] for r in batch.select(bucket).distinct().collect()]
    if touched:
        before = {b: v for b, v in _newest(spark, path, version).items() if b in touched}
        merged = _reduce(_read_buckets(spark, path, before).unionByName(batch).select("*", bucket), "bucket")
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/version={version}")
    notes = spark.createDataFrame([(version, b) for b in touched or [None]], "version long, bucket int")
    notes.coalesce(1).write.mode("append").parquet(f"{path}/committed")


def merge_batch(spark: SparkSession, path: str, locks: DataFrame) -> int:
    """Merge one batch of locks as the next version, creating the table when absent."""
    noted = _committed(spark, path)
    newest = None if noted is None else noted.agg(F.max("version")).first()[0]
    version = 0 if newest is None else newest + 1
    write_version(spark, path, locks, version)
    return version
